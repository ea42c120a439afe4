"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes: the text with one space before it.  Where a
token of either side ends at the same byte, so does a group; a group holds the
tokens of both sides that stand for the same stretch of text.  Ids that share a
group are linked, and links are counted over the whole corpus, which tells how
to carry embeddings or labels from one vocabulary to the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textscan import blocks
from tessera.llm.tokens import BatchEncoder, IdStore, share_tokenizer, tokenizer_file
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table, write_table

#: Bytes of text that are aligned at a time, and whose links share one dictionary.
ALIGNED_BYTES, DICTIONARY_BYTES = 1 << 20, 8 << 20

#: A link is one number: the id of the first tokenizer above these bits, that of the second below.
SECOND_BITS = 32


class Spelling(NamedTuple):
    """The bytes of all entries of a vocabulary, one after another."""

    data: np.ndarray
    begin: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, entries: list[bytes]) -> Spelling:
        size = np.array([len(e) for e in entries], np.int64)
        return cls(np.frombuffer(b"".join(entries), np.uint8), np.cumsum(size) - size, size)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        before = np.cumsum(size) - size
        return self.data[np.repeat(self.begin[ids] - before, size) + np.arange(int(size.sum()))]


def byte_letters() -> dict[str, int]:
    """The characters that stand for single bytes in byte-level vocabularies.

    Bytes that Latin-1 prints stand for themselves, the others follow from U+0100 on.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PairEncoder(BatchEncoder):
    """A byte-level tokenizer (side a) and a SentencePiece model (side b) that remember the same pieces of text.

    The space that the model puts before a text must already be there.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece

        super().__init__(byte_level, special_as_text=True)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.space, *line_feed = self.model.encode("\n")
        if len(line_feed) != 1:
            raise ValueError("the model must have a piece for the line feed")
        letters = byte_letters()
        first = [b""] * self.tokenizer.get_vocab_size()
        for entry, i in self.tokenizer.get_vocab().items():
            first[i] = bytes(letters[c] for c in entry) if letters.keys() >= set(entry) else entry.encode()
        second = [self._piece_bytes(i) for i in range(self.model.get_piece_size())]
        self.spelling = Spelling.of(first), Spelling.of(second)
        entries = self.spelling[1]
        if len(self._pieces(entries.data, np.append(entries.begin, len(entries.data)))) != len(second):
            raise ValueError("the model has entries that cross from one piece of text into the next")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        super()._forget()
        self.second = IdStore()

    def _learn(self, pieces: list[str]) -> None:
        super()._learn(pieces)
        # The model puts a space before each text.  It stands for that of the piece, or goes with a line feed.
        coded = self.model.encode([p[1:] if p[0] == " " else "\n" + p for p in pieces], num_threads=1)
        self.second.add([(ids or [self.space]) if p[0] == " " else ids[2:] for p, ids in zip(pieces, coded)])

    def encode_both(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side the ids of all texts, and the ``n + 1`` offsets of the texts in them."""
        known = self._known_pieces(data, offsets)
        return [self.store.take(*known), self.second.take(*known)]


@lru_cache(maxsize=1)
def _pair_encoder(byte_level: str, pieces: bytes) -> PairEncoder:
    return PairEncoder(byte_level, pieces)


class Tokens(NamedTuple):
    """Tokens of one side of a block: ids, byte ranges and the row of each."""

    id: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that is not empty."""
    filled = np.diff(offsets) > 0
    return (np.insert(data, offsets[:-1][filled], 32),
            offsets + np.concatenate([[0], np.cumsum(filled)]))


def _same_bytes(spelling: Spelling, ids: np.ndarray, ends: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which rows the ids spell exactly."""
    size = np.concatenate([[0], np.cumsum(spelling.size[ids])])[ends]
    length = np.diff(offsets)
    same = np.diff(size) == length
    spelled = spelling(ids[np.repeat(same, np.diff(ends))])
    differs = np.flatnonzero(spelled != data[np.repeat(same, length)])
    if len(differs):
        rows = np.flatnonzero(same)
        same[rows[np.searchsorted(np.cumsum(length[rows]), differs, "right")]] = False
    return same


def _tokens(spelling: Spelling, ids: np.ndarray, ends: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> Tokens:
    row = np.repeat(np.arange(len(keep)), np.diff(ends))
    kept = keep[row]
    ids, row = ids[kept].astype(np.int64), row[kept]
    size = spelling.size[ids]
    skipped = np.cumsum(np.where(keep, 0, np.diff(offsets)))
    start = np.cumsum(size) - size + skipped[row]
    return Tokens(ids, start, start + size, row)


def tokenize_both(encoder: PairEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[Tokens, Tokens]:
    """The tokens of both sides; rows that either side does not spell exactly have none."""
    data, offsets = _spaced(data, offsets)
    sides = list(zip(encoder.spelling, encoder.encode_both(data, offsets)))
    keep = np.logical_and.reduce([_same_bytes(spelling, *coded, data, offsets) for spelling, coded in sides])
    a, b = (_tokens(spelling, *coded, keep, offsets) for spelling, coded in sides)
    return a, b


def overlapping_tokens(a: Tokens, b: Tokens) -> pd.DataFrame:
    """All pairs of numbers (``a``, ``b``) of tokens that share bytes.

    Of two tokens that overlap, one covers the first byte of the other.  So the
    token starts of each side look for the covering token of the other side.
    Positions count through all documents, and both sides have a token at the first
    byte of each, so the key that joins them also keeps documents apart.
    """
    left = pd.DataFrame({"at": a.start, "a": np.arange(len(a.id))})
    right = pd.DataFrame({"at": b.start, "b": np.arange(len(b.id))})
    covered = pd.merge_asof(left, right, on="at")
    covering = pd.merge_asof(right, left, on="at")
    covering = covering[a.start[covering["a"]] < b.start]
    return pd.concat([covered[["a", "b"]], covering[["a", "b"]]], ignore_index=True)


def token_groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token; groups end where overlapping tokens end together."""
    pairs = overlapping_tokens(a, b)
    left, right = pairs["a"].to_numpy(), pairs["b"].to_numpy()
    together = a.end[left] == b.end[right]
    groups = []
    for side, last in ((a, left[together]), (b, right[together])):
        ends = np.zeros(len(side.id), np.int64)
        ends[last] = 1
        groups.append(np.cumsum(ends) - ends)
    return groups[0], groups[1]


def written_groups(a: Tokens, b: Tokens, groups: tuple[np.ndarray, np.ndarray],
                   n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's groups as text, ``a1,a2|b1;a3|b2,b3``, in one buffer with ``n_rows + 1`` offsets."""
    n_groups = int(groups[0][-1]) + 1 if len(groups[0]) else 0
    in_group = [np.bincount(g, minlength=n_groups) for g in groups]
    before = [np.cumsum(n) - n for n in in_group]
    at_a = np.arange(len(a.id)) + before[1][groups[0]]
    at_b = np.arange(len(b.id)) + (before[0] + in_group[0])[groups[1]]
    n = len(a.id) + len(b.id)
    ids, row, mark = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, ord(","), np.uint8)
    ids[at_a], ids[at_b] = a.id, b.id
    row[at_a], row[at_b] = a.row, b.row
    mark[before[0] + before[1] + in_group[0] - 1] = ord("|")
    mark[before[0] + before[1] + in_group[0] + in_group[1] - 1] = ord(";")
    mark[np.flatnonzero(np.diff(row, append=n_rows))] = 0
    digits, width = _decimals(1 << int(ids.max(initial=0)).bit_length())
    text = digits[ids]
    text[:, -1] = mark
    size = np.bincount(row, width[ids] + (mark > 0), n_rows).astype(np.int64)
    return text[text > 0], np.concatenate([[0], np.cumsum(size)])


@lru_cache(maxsize=4)
def _decimals(limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers below ``limit``, with zero bytes after them, and how many they are."""
    written = np.arange(limit).astype(f"S{len(str(limit)) + 1}")
    return written.view(np.uint8).reshape(limit, -1), np.char.str_len(written)


def _counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in order, and how often each occurs, or the sum of its ``times``."""
    if times is None:
        # Merging is quick here: most keys come in order.
        keys = np.sort(keys, kind="stable")
    else:
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    if times is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def linked_ids(a: Tokens, b: Tokens, groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, link and number of occurrences of every pair of ids that share a group.

    A group's tokens are counted by id first, so a long group of few ids stays small.
    """
    bits = [int(side.id.max(initial=0)).bit_length() for side in (a, b)]
    (key_a, times_a), (key_b, times_b) = (_counted(g << n | side.id) for g, n, side in zip(groups, bits, (a, b)))
    group_a, group_b = key_a >> bits[0], key_b >> bits[1]
    id_a, id_b = key_a - (group_a << bits[0]), key_b - (group_b << bits[1])
    kinds = np.bincount(group_b)
    row_of_group = a.row[np.flatnonzero(np.diff(groups[0], prepend=-1))]
    partners = kinds[group_a]
    left = np.repeat(np.arange(len(group_a)), partners)
    first = (np.cumsum(kinds) - kinds)[group_a]
    right = np.arange(len(left)) + np.repeat(first - (np.cumsum(partners) - partners), partners)
    pair = (row_of_group[group_a] << bits[0] | id_a)[left] << bits[1] | id_b[right]
    pair, times = _counted(pair, times_a[left] * times_b[right])
    first_ids = pair >> bits[1]
    row = first_ids >> bits[0]
    return row, (first_ids - (row << bits[0])) << SECOND_BITS | (pair - (first_ids << bits[1])), times


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)]).cast(pa.string())


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (side a) and a SentencePiece model (side b).

    One row per document: ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups`` (the ids as text, ``a1,a2|b1;a3|b2,b3``), ``links`` (distinct pairs of
    ids that share a group) and ``times`` (how often each does).  Null and empty
    texts, and those that a tokenizer does not spell back exactly, have no
    tokens.  Each row counts for itself, also where keys are null or repeated.

    After the documents of a stretch of ``DICTIONARY_BYTES`` comes one more row with
    their ``block_links`` and ``block_docs`` (documents that hold each link), all
    other columns null; documents and dictionary share the number ``block``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    first = share_tokenizer(spark, byte_level)
    with open(pieces, "rb") as source:
        second = spark.sparkContext.broadcast(source.read())
    key_type = docs.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _pair_encoder(first.value, second.value)
        block, size, seen, key_kind = TaskContext.get().partitionId() << 32, 0, [], None

        def dictionary() -> pa.RecordBatch:
            links, n_docs = _counted(np.concatenate(seen))
            whole = np.array([0, len(links)])
            empty = [pa.nulls(1, t) for t in (key_kind, *(pa.int64(),) * 3, pa.string(), *(pa.list_(pa.int64()),) * 2)]
            return pa.RecordBatch.from_arrays([pa.array([block]), *empty, _lists(links, whole), _lists(n_docs, whole)],
                                              names)

        names = ["block", key, "n_a", "n_b", "n_groups", "groups", "links", "times", "block_links", "block_docs"]
        for rows, data, offsets in blocks(batches, "_text", ALIGNED_BYTES):
            n, key_kind = rows.num_rows, rows.column(key).type
            a, b = tokenize_both(encoder, data, offsets)
            groups = token_groups(a, b)
            row, link, times = linked_ids(a, b, groups)
            ends = np.searchsorted(row, np.arange(n + 1))
            row_of_group = a.row[np.flatnonzero(np.diff(groups[0], prepend=-1))]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, block)), rows.column(key),
                *(pa.array(np.bincount(r, minlength=n), pa.int64()) for r in (a.row, b.row, row_of_group)),
                _strings(*written_groups(a, b, groups, n)), _lists(link, ends), _lists(times, ends),
                *(pa.nulls(n, pa.list_(pa.int64())),) * 2], names)
            seen.append(link)
            size += len(data)
            if size >= DICTIONARY_BYTES:
                yield dictionary()
                block, size, seen = block + 1, 0, []
        if seen:
            yield dictionary()

    lists = ", ".join(f"{c} array<long>" for c in ("links", "times", "block_links", "block_docs"))
    return docs.select(key, F.col(text).alias("_text")).mapInArrow(
        align, f"block long, `{key}` {key_type}, n_a long, n_b long, n_groups long, groups string, {lists}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each link (``n_docs``), and the most that any link of its first id has (``most``)."""
    counted = (aligned.select(F.explode(F.arrays_zip("block_links", "block_docs")).alias("x"))
               .groupBy(F.col("x.block_links").alias("link")).agg(F.sum("x.block_docs").alias("n_docs")))
    first_id = Window.partitionBy(F.shiftright("link", SECOND_BITS))
    return counted.withColumn("most", F.max("n_docs").over(first_id))


def score_links(aligned: DataFrame, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add up what the corpus says about each document's links.

    ``aligned`` is a stored result of :func:`align_tokenizers`, ``counts`` one of
    :func:`link_counts`.  Adds ``n_links`` (pairs of occurrences), ``n_best`` (those
    whose link is the most frequent of its first id, ties included) and
    ``count_sum`` (the counts of all).  Each dictionary fetches its counts once and
    then meets its documents, so no document's links are joined one by one.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    wanted = aligned.select(F.col("block").alias("dictionary"), F.explode("block_links").alias("link"))
    answers = wanted.join(counts, "link")
    kept = [c for c in aligned.columns if c not in ("links", "times", "block_links", "block_docs", "groups")]
    documents = aligned.filter(F.col("block_links").isNull()).select(*kept, "links", "times")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(kept).schema]

    def add_up(docs: pa.Table, found: pa.Table) -> pa.Table:
        links, times = (docs[c].combine_chunks() for c in ("links", "times"))
        ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        link, times = links.flatten().to_numpy(), times.flatten().to_numpy()
        order = np.argsort(found["link"].to_numpy())
        at = order[np.searchsorted(found["link"].to_numpy(), link, sorter=order)] if len(link) else link
        n_docs, most = (found[c].to_numpy()[at] for c in ("n_docs", "most"))
        out = docs.select(kept)
        for name, values in (("n_links", times), ("n_best", times * (n_docs == most)), ("count_sum", times * n_docs)):
            sums = np.concatenate([[0], np.cumsum(values)])[ends]
            out = out.append_column(name, pa.array(np.diff(sums), pa.int64()))
        return out

    return documents.groupBy("block").cogroup(answers.groupBy("dictionary")).applyInArrow(
        add_up, ", ".join([*fields, "n_links long", "n_best long", "count_sum long"])).drop("block")


def document_alignment(spark: SparkSession, tables_dir: str, byte_level: str | None = None,
                       pieces: str | None = None) -> DataFrame:
    """Align the tokens of all documents and count their links over the corpus."""
    folder = new_run_dir(spark, "alignment")
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"),
                               byte_level or tokenizer_file("byte_bpe_50k.json"),
                               pieces or tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = write_table(aligned.withColumn("groups_sha256", digest).drop("groups"), f"{folder}/aligned")
    counts = write_table(link_counts(stored), f"{folder}/counts")
    return score_links(stored, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
