"""Benchmark decontamination: find and remove passages of test items in documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import ROW, with_row_ids
from tessera.llm.textscan import (RangeHasher, blocks, find_words, lower_ascii, word_bytes,
                                  word_run_hashes)
from tessera.session import ship_package
from tessera.sources.tables import read_table

WINDOW_WORDS = 10

#: Benchmark text that one pass over the documents looks for; larger benchmarks take more passes.
MAX_PASS_BYTES = 4 << 20

#: All ASCII characters except letters and digits.
NOT_IN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass
class Windows:
    """The windows of test items that one pass looks for."""

    hashes: dict[int, np.ndarray]  # sorted, by number of words
    items: dict[bytes, tuple[str, ...]]  # window in normalised form -> items that hold it


def item_windows(items: Iterable[tuple[str | None, str | None]], window: int) -> Windows:
    """All runs of ``window`` words of each item; a shorter item is one window."""
    table = word_bytes(NOT_IN_WORDS)
    found: dict[bytes, set[str]] = {}
    hashes: dict[int, set[int]] = {}
    for name, text in items:
        data = lower_ascii(np.frombuffer((text or "").encode(), np.uint8))
        words = find_words(data, np.array([0, len(data)]), table)
        length = min(window, len(words.start))
        if not length:
            continue
        values, first = word_run_hashes(RangeHasher(data)(words.start, words.end), words.row, length)
        hashes.setdefault(length, set()).update(values.tolist())
        raw = data.tobytes()
        parts = [raw[a:b] for a, b in zip(words.start, words.end)]
        for i in first.tolist():
            names = found.setdefault(b" ".join(parts[i:i + length]), set())
            if name is not None:
                names.add(name)
    return Windows({n: np.array(sorted(v), np.uint64) for n, v in hashes.items()},
                   {w: tuple(sorted(names)) for w, names in found.items()})


def _member(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def _scan(windows: Windows, key: str, text: str):
    table = word_bytes(NOT_IN_WORDS)
    # A small table of hash prefixes turns nearly all windows away before the binary search.
    maybe = {}
    for length, values in windows.hashes.items():
        maybe[length] = np.zeros(1 << 20, bool)
        maybe[length][values >> np.uint64(44)] = True

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, text):
            raw_data = data
            data = lower_ascii(data)
            words = find_words(data, offsets, table)
            hashes = RangeHasher(data)(words.start, words.end)
            edges = np.zeros(len(words.start) + 1, np.int64)
            items: list[set[str]] = [set() for _ in range(rows.num_rows)]
            raw = None
            for length, wanted in windows.hashes.items():
                values, first = word_run_hashes(hashes, words.row, length)
                likely = np.flatnonzero(maybe[length][values >> np.uint64(44)])
                likely = likely[_member(wanted, values[likely])]
                for i in first[likely].tolist():
                    raw = data.tobytes() if raw is None else raw
                    names = windows.items.get(b" ".join(
                        raw[a:b] for a, b in zip(words.start[i:i + length], words.end[i:i + length])))
                    if names is not None:
                        edges[i] += 1
                        edges[i + length] -= 1
                        items[words.row[i]].update(names)
            hit = np.cumsum(edges[:-1]) > 0
            n_rows = rows.num_rows
            spans: list[list[int]] = [[] for _ in range(n_rows)]
            if hit.any():
                joined = np.zeros(len(hit), bool)  # the word continues the span of the one before it
                joined[1:] = hit[1:] & hit[:-1] & (words.row[1:] == words.row[:-1])
                begin = np.flatnonzero(hit & ~joined)
                end = np.flatnonzero(hit & ~np.append(joined[1:], False))
                for a, b in zip(begin, end):
                    row = words.row[a]
                    spans[row] += [int(words.start[a] - offsets[row]), int(words.end[b] - offsets[row])]
            yield pa.RecordBatch.from_arrays([
                rows.column(key),
                pa.array(np.bincount(words.row, minlength=n_rows), pa.int64()),
                pa.array(np.bincount(words.row[hit], minlength=n_rows), pa.int64()),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.int64())),
                pa.array([_without(raw_data[offsets[i]:offsets[i + 1]], s) for i, s in enumerate(spans)],
                         pa.string()),
            ], [key, "n_words", "n_hit", "items", "spans", "clean_text"])

    return scan


def _without(data: np.ndarray, spans: list[int]) -> str | None:
    """The text without its spans, or null where nothing is removed."""
    if not spans:
        return None
    cuts = [0, *spans, len(data)]
    return b"".join(data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                       item_text: str = "text", item_key: str = "item_id",
                       window: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of each document that belong to passages of test items.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    in lower case (A to Z only).  Every run of ``window`` words of an item is a
    window, and an item with fewer words is one window as a whole.  Each task
    holds the windows' hashes, tests all runs of words of its documents against
    them and compares the words themselves where a hash agrees.

    Returns per row ``key``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``items`` (names of the items with an occurring window),
    ``spans`` (start and end bytes of the hit passages, in turn) and
    ``clean_text`` (the text without them; null if nothing was found).  Null and
    empty texts have no words.  Items without a key still mark words; repeated
    items count once.  An empty benchmark finds nothing.

    One pass takes at most ``MAX_PASS_BYTES`` of benchmark text.  What several
    passes find is merged by row, which needs ``key`` to be unique.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_key).cast("string").alias("name"), F.col(item_text).alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = -(-size // MAX_PASS_BYTES) or 1
    key_type = docs.schema[key].dataType.simpleString()
    schema = (f"`{key}` {key_type}, n_words long, n_hit long, items array<string>, "
              "spans array<long>, clean_text string")
    read = docs.select(key, F.col(text).alias("_text"))
    if passes == 1:
        windows = item_windows(((r.name, r.body) for r in items.toLocalIterator()), window)
        return read.mapInArrow(_scan(windows, key, "_text"), schema)

    found = []
    for i in range(passes):
        part = items.filter(F.pmod(F.xxhash64("name", "body"), F.lit(passes)) == i)
        windows = item_windows(((r.name, r.body) for r in part.toLocalIterator()), window)
        found.append(read.mapInArrow(_scan(windows, key, "_text"), schema)
                     .select(key, F.col("items").alias("found"), F.col("spans").alias("_spans")))
    both = found[0]
    for more in found[1:]:
        both = both.unionByName(more)
    merged = both.filter(F.size("_spans") > 0).groupBy(key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("items"),
        F.collect_list("_spans").alias("_found"))
    return read.join(merged, key, "left").mapInArrow(_merge_passes(key), schema)


def _merge_passes(key: str):
    """Join the spans that several passes found in a text."""
    table = word_bytes(NOT_IN_WORDS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "_text"):
            words = find_words(data, offsets, table)
            edges = np.zeros(len(data) + 1, np.int64)
            for i, found in enumerate(rows.column("_found").to_pylist()):
                for spans in found or []:
                    edges[offsets[i] + np.array(spans[::2])] += 1
                    np.subtract.at(edges, offsets[i] + np.array(spans[1::2]), 1)
            hit = np.cumsum(edges)[words.start] > 0
            spans = [[] for _ in range(rows.num_rows)]
            for row, start, end, is_hit, after in zip(words.row, words.start, words.end, hit,
                                                      np.append(False, hit[:-1])):
                if is_hit:
                    at = offsets[row]
                    if after and spans[row]:
                        spans[row][-1] = int(end - at)
                    else:
                        spans[row] += [int(start - at), int(end - at)]
            n_rows = rows.num_rows
            yield pa.RecordBatch.from_arrays([
                rows.column(key),
                pa.array(np.bincount(words.row, minlength=n_rows), pa.int64()),
                pa.array(np.bincount(words.row[hit], minlength=n_rows), pa.int64()),
                pa.array([x or [] for x in rows.column("items").to_pylist()], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.int64())),
                pa.array([_without(data[offsets[i]:offsets[i + 1]], s) for i, s in enumerate(spans)],
                         pa.string()),
            ], [key, "n_words", "n_hit", "items", "spans", "clean_text"])

    return merge


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                         max_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages of test items.

    A document loses the passages found in it; one of whose words more than
    ``max_share`` belong to such passages is left out as a whole.  All columns
    are kept, and documents without a finding come back unchanged.  Repeated and
    missing keys do no harm.  ``docs`` is read twice, see ``rows.with_row_ids``.
    """
    rows = with_row_ids(docs, key)
    found = (find_contamination(rows, benchmark, text, ROW).filter("n_hit > 0")
             .select(ROW, F.col("clean_text").alias("_clean"),
                     (F.col("n_hit") > max_share * F.col("n_words")).alias("_drop")))
    return (rows.join(found, ROW, "left").filter(~F.coalesce("_drop", F.lit(False)))
            .withColumn(text, F.coalesce("_clean", text)).select(docs.columns))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and from which."""
    found = find_contamination(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
