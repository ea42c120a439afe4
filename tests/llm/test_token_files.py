"""Token files give back exactly what was encoded."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import token_files, tokens
from tessera.llm.textscan import blocks
from tessera.llm.tokens import BatchEncoder, tokenizer_file
from tessera.sources.tables import read_table

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module", params=NAMES)
def encoder(request):
    with open(tokenizer_file(request.param), encoding="utf-8") as source:
        return BatchEncoder(source.read())


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab Z.,'!s\n\t \x1cé́ß漢1?")), max_size=6))
def test_pieces_encode_like_whole_texts(encoder, texts):
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    for _, data, offsets in blocks([batch]):
        ids, at = encoder.encode(data, offsets)
        got = [ids[a:b].tolist() for a, b in zip(at, at[1:])]
        assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def _encoded(encoder, texts):
    for _, data, offsets in blocks([pa.RecordBatch.from_pydict({"text": texts})]):
        ids, at = encoder.encode(data, offsets)
        yield from (ids[a:b].tolist() for a, b in zip(at, at[1:]))


def test_more_words_than_are_remembered(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_PIECES", 3)
    for texts in (["one two three four", "five"], ["six", "one seven"], ["eight"], ["two six"]):
        assert list(_encoded(encoder, texts)) == [
            encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_regular_words_are_told_apart(encoder):
    # Made-up words, each the other with a and b swapped, whose polynomial hashes are equal.
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    assert list(_encoded(encoder, [one, other])) == [
        encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in (one, other)]


@given(st.integers(1, 32), st.data())
def test_bit_packing_round_trip(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1))), np.uint32)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert token_files.unpack_bits(packed, bits, len(ids)).tolist() == ids.tolist()


def test_random_access_across_blocks():
    random = np.random.default_rng(5)
    docs = [random.integers(0, 5000, n) for n in (0, 3, 70_000, 1, 140_000, 0)]
    sink = io.BytesIO()
    file = token_files.TokenFileWriter(sink, 5000)
    for doc in docs:
        file.add(doc.astype(np.uint32), np.array([0, len(doc)]))
    file.close(pa.array([None, *range(5)], pa.int64()))
    back = token_files.TokenFile(pa.BufferReader(sink.getvalue()))
    assert back.bits == 13
    assert all((back.ids(i, i + 1) == doc).all() for i, doc in enumerate(docs))


def test_whole_table(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(NAMES[0]))
    tokenizer.encode_special_tokens = True
    before, expected = 0, []
    for row in read_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        expected.append((row.doc_id, before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        before += len(ids)
    assert sorted(map(tuple, token_files.document_token_files(spark, small_dir).collect())) == expected


def test_odd_rows(spark, scratch):
    docs = spark.createDataFrame([(2, "b"), (None, "n"), (1, None), (2, "a"), (3, "")],
                                 "doc_id long, text string").selectExpr("*", "9 AS start", "9 AS part")
    files = token_files.write_token_files(docs, scratch + "/some", tokenizer_file(NAMES[0]), 0)
    got = [(r.doc_id, r.start, len(r.ids)) for r in token_files.read_token_files(files, scratch).collect()]
    assert sorted(got, key=lambda r: r[1]) == [(None, 0, 8), (1, 2, 4), (2, 3, 8), (2, 5, 8), (3, 7, 4)]
    none = token_files.write_token_files(docs.limit(0), scratch + "/none", tokenizer_file(NAMES[0]), 0)
    assert token_files.read_token_files(none, scratch).count() == 0
