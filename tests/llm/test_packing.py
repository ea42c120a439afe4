"""Packed sequences give back every document exactly."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.tokens import tokenizer_file
from tessera.sources.tables import read_table

PATH = tokenizer_file("word_bpe_49k.json")


def expected_ids(texts, end_id=2):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [e.ids + [end_id] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(pieces, docs, capacity):
    """Every id lies in one piece, and every sequence is gapless and not too long; returns the padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for row, ids in zip(docs, expected_ids([r.text for r in docs])):
        own = sorted(by_doc.pop(row.doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert not by_doc
    total = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        total += sum(p.length for p in own)
        assert sum(p.length for p in own) <= capacity
    return 1 - total / (capacity * len(by_sequence)) if by_sequence else 0


def test_whole_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    pieces = packing.pack_documents(docs, PATH, 2).collect()
    assert check(pieces, docs.collect(), 4096) < 0.05
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in packing.document_packing(spark, small_dir).collect()}
    assert sums == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}


def test_odd_rows_and_many_small_tasks(spark):
    rows = [(1, None), (2, ""), (3, "word " * 3000), (4, "a\tb c  d\n\n"), (5, " \n "), (None, "x")]
    rows += [(10 + i, "one two three " * (i % 17)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids")
    pieces = packing.pack_documents(docs.repartition(5), PATH, 2, capacity=64, slots=4).collect()
    assert check(pieces, docs.collect(), 64) < 0.2
    assert packing.pack_documents(docs.limit(0), PATH, 2).count() == 0
