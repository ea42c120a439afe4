"""Language-model scores: word counts by hand, and laws that the model must obey."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import lm_scoring
from tessera.llm.textscan import BASE, WHITE_SPACE, RangeHasher, find_words, mixed, word_bytes
from tessera.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def by_hand(docs, trained):
    counts = Counter(t for key, text in docs if trained(key) for t in tokens(text))
    total = sum(counts.values())
    return {key: (len(own := tokens(text)), sum(counts[t] > 0 for t in own),
                  sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)) for key, text in docs}


def compare(scored, expected):
    rows = {r.doc_id: r for r in scored.collect()}
    assert rows.keys() == expected.keys()
    for key, (n, known, base) in expected.items():
        r = rows[key]
        assert (r.n_tokens, r.n_known) == (n, known)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    return rows


def test_whole_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    rows = compare(lm_scoring.score_texts(docs, "doc_id % 3 != 0"),
                   by_hand(docs.collect(), lambda key: key % 3 != 0))
    ordinary = np.median([r.bits_per_byte for r in rows.values() if not r.train])
    odd = docs.limit(1).selectExpr("-3L AS doc_id", "'qzx vvkj wqqx jxzzq kkxq' AS text")
    again = lm_scoring.score_texts(docs.unionByName(odd), "doc_id % 3 != 0").filter("doc_id = -3").first()
    assert again.bits_per_byte > 1.5 * ordinary


def test_odd_rows_and_no_training(spark):
    rows = [(1, None), (2, ""), (3, "A a b\x0bB\n"), (4, "word " * 5000), (5, "x" * 50_000), (6, "é\xa0É")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS hash")
    compare(lm_scoring.score_texts(docs, "doc_id < 4"), by_hand(rows, lambda key: key < 4))
    compare(lm_scoring.score_texts(docs, "false"), by_hand(rows, lambda key: False))
    assert lm_scoring.score_texts(docs.limit(0), "true").count() == 0


def test_every_byte_of_a_long_unseen_word_costs(spark):
    # Made-up words of random letters.
    letters = np.random.default_rng(5).choice(list("abcdefghijklmnopqrstuvwxyz"), 20_000)
    rows = [(0, "some words to learn from " * 20), (1, "".join(letters[:1000])), (2, "".join(letters))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, "doc_id = 0").collect()}
    assert found[2].score < 15 * found[1].score
    assert found[2].bits_per_byte > 3


def test_order_of_words_counts_and_white_space_does_not(spark):
    # Made-up sentences.
    told = "the old boat lay near the harbour and the crew slept"
    rows = [(i, told) for i in range(5)] + [(5, told), (6, " ".join(sorted(told.split()))), (7, told.replace(" ", " \n\t "))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, "doc_id < 5").collect()}
    assert found[5].score > found[6].score + 5
    assert found[7].bits_per_byte == pytest.approx(found[5].bits_per_byte)
    assert found[5].base_score == pytest.approx(found[6].base_score)


def test_words_that_followed_each_other_are_likely(spark):
    # Made-up words.
    texts = ["a b a c a b a", "a b a", "a c a", "a d a", "a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, "doc_id = 0").collect()}
    assert found[1] > found[2] > found[3] and found[1] > found[4]
    assert sum(10 ** v for v in found.values()) < 1


def small_model(texts, rows):
    """A model whose tables hold the given texts, counted in this process."""
    random = np.random.default_rng(1)
    model = lm_scoring.MixingModel(lm_scoring.ByteCode(np.bincount(np.frombuffer(texts, np.uint8), minlength=256)), 16)
    model.tables = random.integers(0, 4096, (lm_scoring.CONTEXTS, 1 << 16)).astype(np.uint16)
    model.weights = random.uniform(0, 0.6, model.weights.shape)
    model.hits = random.integers(0, 90, model.hits.shape).astype(float)
    data = np.frombuffer(b"".join(rows), np.uint8)
    offsets = np.append(0, np.cumsum([len(r) for r in rows]))
    return model, lm_scoring.coded_rows(data, offsets, find_words(data, offsets, word_bytes(WHITE_SPACE)))


def test_all_texts_share_at_most_all_probability():
    short = [b""] + [bytes([a]) for a in range(256) if a not in WHITE_SPACE]
    pairs = [bytes([a, b]) for a in range(256) for b in range(256) if a not in WHITE_SPACE and b not in WHITE_SPACE]
    model, rows = small_model(b"the then than", short + pairs)
    mass = (10 ** model.log10_prob(rows, np.zeros(len(short + pairs), bool), model.costs())).sum()
    assert 0 < mass <= 1 + 1e-9


def test_score_equals_a_plain_loop_over_bits():
    texts = [b"the boat  lay near", b"", b" near the\nboat"]
    trained = np.array([False, False, True])
    model, rows = small_model(b"the boat lay near", texts)
    expected = []
    for text, own in zip(texts, trained):
        coded = b"".join(w + b" " for w in text.split()) + b" "
        assert bytes(rows.stream[rows.row == len(expected)]) == coded
        total, word, before = 0.0, 0, 0
        hashes = RangeHasher(np.frombuffer(coded, np.uint8))
        for at, byte in enumerate(coded):
            heads = [int(mixed(np.array([int.from_bytes(coded[max(at - n, 0):at][::-1], "little") + 1], np.uint64) * BASE)[0])
                     for n in (2, 4)]
            heads = [h >> 48 for h in heads + [int(hashes(np.array([s]), np.array([at]))[0]) for s in (word, before)]]
            first = model.code.first[byte]
            for node, bit in zip(model.code.node[first:first + model.code.length[byte]],
                                 model.code.bit[first:first + model.code.length[byte]]):
                votes, seen = [], []
                for table, head in zip(model.tables, heads):
                    zero, one = (lm_scoring.LEVELS[v] for v in divmod(int(table[head ^ int(model.spread[node])]), 64))
                    if own:
                        zero, one = max(zero - (bit == 0), 0), max(one - (bit == 1), 0)
                    votes.append(math.log((one + 0.2) / (zero + 0.2)))
                    seen.append(sum(zero + one >= limit for limit in (0.5, 3.5, 40)))
                gate = seen[3] * 4 + seen[2]
                mixture = sum(w * v for w, v in zip(model.weights[:, gate], votes))
                step = min(max(int((mixture + 12) * 8), 0), 191)
                plain = 1 / (1 + math.exp(12 - (step + 0.5) / 8))
                zeros, ones = model.hits[:, gate * 192 + step]
                p = (ones + 50 * plain) / (zeros + ones + 50)
                total += math.log10(p if bit else 1 - p)
            if byte == 32:
                word, before = at + 1, word
        expected.append(total)
    assert model.log10_prob(rows, trained, model.costs()) == pytest.approx(expected, rel=1e-3)


def test_mixer_learns_from_training_texts(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").selectExpr("text AS _text")
    model = lm_scoring.learn_model(docs)
    assert np.abs(model.weights - 0.35).max() > 0.01 and model.hits.sum() > 1000


def test_every_training_text_teaches_the_mixer(spark):
    # Made-up sentences.
    texts = [f"boat {i} lay near the harbour of {i * 7}" for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "_text string").repartition(3)
    model = lm_scoring.learn_model(docs)
    code = model.tables.value.code
    bits = sum(int(code.length[list((t + "  ").encode())].sum()) for t in texts)
    assert model.hits.sum() == pytest.approx(bits)


def test_texts_are_coded_in_small_blocks():
    texts = pa.RecordBatch.from_pydict({"_text": ["some words " * 20_000] * 6})
    sizes = [len(data) for _, data, _, _ in lm_scoring._rows([texts])]
    assert sum(sizes) == 6 * 220_000 and max(sizes) <= 1 << 19
