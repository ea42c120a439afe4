"""Language models: probabilities that sum to one, held-out accuracy and odd rows."""

import numpy as np

from tessera.llm import language_id
from tessera.sources.tables import read_table


def test_distributions_sum_to_one():
    texts = [b"banana bandana", b"abba cabana"]
    counts = [np.unique(language_id.grams(np.frombuffer(t, np.uint8), np.array([0, len(t)]), 4)[0],
                        return_counts=True) for t in texts]
    models = language_id.CharacterModels(["x", "y"])
    models.fit(counts)
    letters = np.arange(models.alphabet, dtype=np.uint64)
    for context in ("ban", "aba", "zzz", "  b"):
        packed = np.uint64(sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context)))
        mass = np.exp2(models.log2_prob(packed | letters, 4).astype(float)).sum(axis=0)
        assert np.allclose(mass, 1, atol=1e-4)


def test_symbols_beyond_16_bits_are_no_letters():
    texts = [t.encode() for t in ("😀🎉 😀", "𐐷𠀀", "a😀b")]
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert language_id.grams(data, np.cumsum([0, *map(len, texts)]), 4)[2].tolist() == [0, 2, 2]


def test_held_out_accuracy(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows = language_id.document_languages(spark, small_dir).join(docs, "doc_id").filter("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark, small_dir):
    models = language_id.learn_languages(read_table(spark, small_dir, "documents"))
    rows = [(1, None), (2, ""), (3, "12 .. 34"), (4, "漢字漢字かな交じり文" * 40), (5, "the and of to was " * 20_000),
            (5, "the and of to was"), (6, "𐐷𐐷𐐷 😀")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS lang")
    found = [(r.doc_id, r.lang_pred, r.accepted) for r in language_id.identify_language(docs, models).collect()]
    assert sorted(found)[:3] == [(1, "und", False), (2, "und", False), (3, "und", False)]
    assert dict((k, a) for k, _, a in found)[4] is False
    assert [f for f in found if f[0] == 5] == [(5, "en", True)] * 2
    assert sorted(r.doc_id for r in language_id.keep_identified(docs, models).collect())[:2] == [5, 5]
    assert language_id.identify_language(docs.limit(0), models).count() == 0
    nothing = language_id.learn_languages(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}
