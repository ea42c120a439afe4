"""Alignment of two tokenizers against a plain loop over documents."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.alignment import (align_tokenizers, byte_letters, document_alignment, link_counts,
                                   score_links)
from tessera.llm.tokens import tokenizer_file
from tessera.sources.tables import read_table, write_table

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Made-up texts: scripts, runs of white space, control characters, special tokens as plain text.
TEXTS = [None, "", " ", "a", "A plain sentence, with words.", "  two  spaces \n\n and\tlines \r\n", "naïve café — “quoted”",
         "日本語のテキスト と english", "🙂🙃 é ﬁ ​", "<|endoftext|> <s> </s> <unk> <0x0A>", "the ▁ mark", "aaaa" * 500,
         "x" + " " * 70 + "y", "A plain sentence, with words.", "ab\x00cd", "१२३ ١٢٣", "long" * 9000, "end "]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """All columns, document by document and token by token."""
    first = Tokenizer.from_file(tokenizer_file(A))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    letters = byte_letters()

    def piece(i: int) -> bytes:
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    grouped = []
    for text in texts:
        groups = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
            b = [(i, piece(i)) for i in second.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                while a:
                    left, right = [a.pop(0)], [b.pop(0)]
                    while (n := sum(len(x) for _, x in left)) != (m := sum(len(x) for _, x in right)):
                        left.append(a.pop(0)) if n < m else right.append(b.pop(0))
                    groups.append(([i for i, _ in left], [i for i, _ in right]))
        grouped.append(groups)
    links = []
    for groups in grouped:
        found = Counter()
        for left, right in groups:
            for (i, n), (j, m) in ((x, y) for x in Counter(left).items() for y in Counter(right).items()):
                found[i, j] += n * m
        links.append(found)
    docs = Counter(link for found in links for link in found)
    most = {}
    for (i, _), n in docs.items():
        most[i] = max(n, most.get(i, 0))
    out = []
    for groups, found in zip(grouped, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(found.values()),
                    sum(n for k, n in found.items() if docs[k] == most[k[0]]),
                    sum(n * docs[k] for k, n in found.items()),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


def test_documents_match_a_plain_loop(spark, small_dir):
    docs = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, small_dir).collect()}
    assert found == dict(zip(docs, plain_alignment(list(docs.values()))))


@pytest.mark.parametrize("parts", [1, 5])
def test_odd_texts_and_repeated_keys(spark, scratch, parts):
    rows = [(i // 2 if i else None, t, "other") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(parts)
    aligned = write_table(align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B)), f"{scratch}/aligned")
    found = score_links(aligned, link_counts(aligned)).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    expected = plain_alignment(TEXTS)
    assert (Counter((r.doc_id, *(r[c] for c in columns)) for r in found)
            == Counter((k, *e[:6]) for (k, _, _), e in zip(rows, expected)))
    digests = Counter(hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else ""
                      for r in aligned.filter("block_links is null").collect())
    assert digests == Counter(e[6] for e in expected)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = write_table(align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B)), f"{scratch}/aligned")
    assert score_links(aligned, link_counts(aligned)).count() == 0
