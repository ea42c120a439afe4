"""Removal of passages that occur more than once in a corpus, wherever they lie.

Sorting all suffixes of a large corpus would move it many times over, though few
suffixes matter.  So the work is split.  Every string of the given length has an
anchor: the position in it whose following bytes have the smallest hash.  Equal
strings have equal anchors, so only texts around anchors that occur repeatedly
can hold a repeated string, and they can be compared aligned at the anchor.

Where whole surroundings are equal, counting them is enough.  The others, mostly
at the ends of passages, are sorted column by column: each round inserts one
symbol of every text before those seen so far, and updates the texts' order (the
Burrows-Wheeler order of the collection) and the length that neighbours in it
have in common.  Two texts have a string in common where neighbours agree far
enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textscan import BASE, RangeHasher, blocks, mixed
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table, write_table

ANCHOR_BYTES = 40
#: Longest stretch whose anchors are found at a time; positions in it fit in 24 bits.
STRETCH = 1 << 23
#: Surroundings that are sorted together.
BATCH = 20_000


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes.

    Returns, for each anchor, the first and the last start of the strings that
    have it, the anchor's position, and the row that holds it.
    """
    width = length - ANCHOR_BYTES + 1
    parts = []
    hashes = RangeHasher(data)
    for begin in range(0, max(0, len(data) - length + 1), STRETCH):
        at = np.arange(begin, min(len(data) - ANCHOR_BYTES + 1, begin + STRETCH + width - 1))
        low = mixed(hashes.raw(at, at + ANCHOR_BYTES)) & ~np.uint64((1 << 24) - 1) | (at - begin).astype(np.uint64)
        span = 1
        while span < width:  # the smallest of ``span`` values from each position on
            step = min(span, width - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        parts.append((low & np.uint64((1 << 24) - 1)).astype(np.int64) + begin)
    anchor = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    start = np.arange(len(anchor))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = start + length <= offsets[row + 1]
    start, anchor, row = start[inside], anchor[inside], row[inside]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    return start[first], start[last], anchor[first], row[first]


def repeated_starts(group: np.ndarray, texts: list[bytes], back: np.ndarray, length: int) -> np.ndarray:
    """Which strings of aligned texts occur in another text of the same group, by text and start.

    ``back`` tells how many bytes of a text lie before the anchor.  Groups must
    be numbered in ascending order.
    """
    before = int(back.max())
    size = np.array([len(t) for t in texts])
    columns = before + int((size - back).max())
    # A symbol beyond all bytes stands where a text has none.
    table = np.full((len(texts), columns), 256, np.int64)
    place = np.repeat(before - back, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    table[np.repeat(np.arange(len(texts)), size), place] = np.frombuffer(b"".join(texts), np.uint8)
    table = np.ascontiguousarray(table.T)

    order = np.arange(len(texts))
    until = np.full(len(texts) + 1, columns)  # the column where a text stops agreeing with the one before it
    until[:-1][np.append(True, group[1:] != group[:-1])] = 0
    found = np.zeros((before + 1, len(texts)), bool)
    for column in range(columns - 1, -1, -1):
        key = group[order] * 257 + table[column][order]
        to = np.argsort(key, kind="stable")
        order, key = order[to], key[to]
        ends = np.stack([to[:-1] + 1, to[1:] + 1], axis=1).ravel()
        agree = np.minimum.reduceat(until, ends)[::2] if len(ends) else ends
        until[1:-1] = np.where(key[1:] == key[:-1], agree, column)
        until[0] = column
        if column <= before:
            match = np.flatnonzero(until[1:-1] >= column + length)
            found[column, order[match]] = found[column, order[match + 1]] = True
    start = np.arange(before + 1) - (before - back)[:, None]
    return found.T & (start >= 0) & (start <= (size - length)[:, None])


def _cut(data: np.ndarray, spans: np.ndarray) -> tuple[bytes, int]:
    """What is left of some bytes without the (start, end) spans, and the number of separate spans."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.subtract.at(edges, spans[:, 1], 1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone].tobytes(), int((gone & ~np.append(False, gone[:-1])).sum())


def remove_repeated_passages(docs: DataFrame, length: int = 200, text: str = "text",
                             key: str = "doc_id") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which occurs elsewhere too.

    Texts are UTF-8 bytes; a string may occur in other rows or again in the same
    one, also overlapping itself.  What repeats is judged before anything is
    removed.  Returns ``key``, ``kept`` (binary, since a passage may begin within
    a character), ``n_bytes``, ``n_removed`` and ``n_spans``.  Null texts count as
    empty.  Rows must have different keys; rows without a key stay whole.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"length must exceed {ANCHOR_BYTES}")
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    read = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "_text"):
            first, last, anchor, row = find_anchors(data, offsets, length)
            hashes = RangeHasher(data)
            around = mixed(hashes(first, last + length) + (anchor - first).astype(np.uint64) * BASE)
            numbers = [first - offsets[row], last - offsets[row] + length, anchor - first]
            yield pa.RecordBatch.from_arrays([
                rows.column("_id").take(pa.array(row)), *[pa.array(n, pa.int32()) for n in numbers],
                pa.array(hashes(anchor, anchor + ANCHOR_BYTES).view(np.int64)), pa.array(around.view(np.int64))],
                ["_id", "low", "high", "back", "anchor", "around"])

    found = read.filter(F.col("_id").isNotNull()).mapInArrow(
        anchors, f"_id {kind}, low int, high int, back int, anchor long, around long")
    repeated = (found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("least"),
                                            F.max("around").alias("most")).filter("n > 1")
                .select("anchor", (F.col("least") != F.col("most")).alias("differ")))
    candidates = write_table(found.join(repeated, "anchor"), new_run_dir(spark, "repeated-anchors"))

    kinds = write_table(
        candidates.filter("differ").groupBy("anchor", "around")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", "low", "high", "back")).alias("one")),
        new_run_dir(spark, "surroundings"))
    whole = candidates.filter("not differ").select("_id", "low", "high").unionByName(
        candidates.filter("differ").join(kinds.filter("n > 1").select("anchor", "around"), ["anchor", "around"])
        .select("_id", "low", "high"))

    # Of equal surroundings, one is compared with those that differ from it.
    wanted = kinds.groupBy(F.col("one._id").alias("_of")).agg(F.collect_list(
        F.struct("anchor", "n", "one.low", "one.high", "one.back")).alias("cuts"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "_text"):
            cuts = rows.column("cuts")
            row = np.repeat(np.arange(rows.num_rows), pa.compute.list_value_length(cuts).to_numpy())
            flat = cuts.flatten()
            low, high = (flat.field(c).to_numpy() + offsets[row] for c in ("low", "high"))
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                rows.column("_id").take(pa.array(row)), *[flat.field(c) for c in ("anchor", "n", "low", "back")],
                pa.array([raw[a:b] for a, b in zip(low, high)], pa.binary())],
                ["_id", "anchor", "n", "low", "back", "body"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BATCH:
                table = pa.Table.from_batches(waiting).combine_chunks()
                anchor = table["anchor"].to_numpy()
                whole_groups = int(np.searchsorted(anchor, anchor[-1]))  # the last one may go on
                if whole_groups:
                    yield sort(table.slice(0, whole_groups))
                waiting = table.slice(whole_groups).combine_chunks().to_batches()
        if waiting:
            yield sort(pa.Table.from_batches(waiting))

    def sort(table: pa.Table) -> pa.RecordBatch:
        _, group = np.unique(table["anchor"].to_numpy(), return_inverse=True)
        back, low = table["back"].to_numpy().astype(np.int64), table["low"].to_numpy()
        starts = repeated_starts(group, table["body"].to_pylist(), back, length)
        starts[table["n"].to_numpy() > 1] = False  # these are repeated as a whole
        edge = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1]
        shift = low[row] - (back.max() - back[row])
        return pa.RecordBatch.from_arrays([
            table["_id"].combine_chunks().take(pa.array(row)), pa.array(begin + shift, pa.int32()),
            pa.array(end - 1 + length + shift, pa.int32())], ["_id", "low", "high"])

    ends = (read.join(wanted, F.col("_id") == F.col("_of")).select("_id", "_text", "cuts")
            .mapInArrow(surroundings, f"_id {kind}, anchor long, n long, low int, back int, body binary")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, f"_id {kind}, low int, high int"))
    spans = (write_table(whole.unionByName(ends), new_run_dir(spark, "repeated-spans"))
             .groupBy(F.col("_id").alias("_of")).agg(F.collect_list(F.struct("low", "high")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "_text"):
            kept, n_spans = [], []
            spans = rows.column("spans")
            for i in range(rows.num_rows):
                body = data[offsets[i]:offsets[i + 1]]
                if spans[i].is_valid:
                    own = spans[i].values
                    left, n = _cut(body, np.stack([own.field("low").to_numpy(), own.field("high").to_numpy()], axis=1))
                else:
                    left, n = body.tobytes(), 0
                kept.append(left)
                n_spans.append(n)
            size = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([
                rows.column("_id"), pa.array(kept, pa.binary()), pa.array(size, pa.int64()),
                pa.array(size - np.array([len(k) for k in kept]), pa.int64()), pa.array(n_spans, pa.int64())],
                [key, "kept", "n_bytes", "n_removed", "n_spans"])

    return (read.join(spans, F.col("_id") == F.col("_of"), "left").select("_id", "_text", "spans")
            .mapInArrow(cut, f"`{key}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere too."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
