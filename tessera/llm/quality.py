"""Quality of texts, learned from labelled examples by boosted trees.

Trees see statistics of the text alone: how words, lines and kinds of characters
are distributed, and how much of it repeats.  Statistics are gathered in one scan
of all texts; learning and scoring use only those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textscan import WHITE_SPACE, RangeHasher, blocks, find_words, word_bytes, word_run_hashes
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table, write_table

#: Labelled rows to learn from, about; of more, those with the lowest hashes of their keys are taken.
SAMPLE_ROWS = 50_000

#: Trees, decisions from root to leaf, share of each tree's advice that is taken, intervals per statistic.
TREES, DEPTH, RATE, BINS = 150, 4, 0.1, 64

#: Weight that pulls leaves to zero, and the least weight of rows in a leaf.
PULL, LEAST_WEIGHT = 1.0, 2.0

_IN_WORD = word_bytes(WHITE_SPACE)
_IN_LINE = word_bytes(b"\n\r")

STATISTICS = ["log_bytes", "log_words", "log_lines", "word_bytes", "longest_word", "line_words",
              "lower", "upper", "digits", "space", "stops", "symbols", "control", "beyond_ascii", "byte_entropy",
              "words_without_letters", "words_ending_in_symbols", "capital_words", "distinct_words",
              "commonest_word", "same_as_last_word", "distinct_pairs", "distinct_fives", "distinct_lines"]


def _kinds_of_bytes() -> np.ndarray:
    """0 lower, 1 upper, 2 digit, 3 white space, 4 sentence marks, 5 symbols, 6 control, 7 beyond ASCII."""
    kind = np.full(256, 5, np.int64)
    kind[:32], kind[127], kind[128:] = 6, 6, 7
    for i, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                 WHITE_SPACE, b".,;:!?'\"-()")):
        kind[np.frombuffer(members, np.uint8)] = i
    return kind


_KIND = _kinds_of_bytes()


def _share_of_distinct(values: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, distinct values and the count of the commonest, both as shares of all."""
    kind, _ = pd.factorize(values)
    _, first, count = np.unique(row * (len(values) + 1) + kind, return_index=True, return_counts=True)
    most = np.zeros(n)
    np.maximum.at(most, row[first], count)
    total = np.maximum(np.bincount(row, minlength=n), 1)
    return np.bincount(row[first], minlength=n) / total, most / total


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a block; shares of nothing are 0."""
    n, size = len(offsets) - 1, np.diff(offsets)
    row_of_byte = np.repeat(np.arange(n), size)
    counts = np.bincount(row_of_byte * 256 + data, minlength=n * 256).reshape(n, 256)
    share = counts / np.maximum(size, 1)[:, None]
    kinds = np.stack([share[:, _KIND == k].sum(axis=1) for k in range(8)], axis=1)
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)

    words, lines = find_words(data, offsets, _IN_WORD), find_words(data, offsets, _IN_LINE)
    hasher = RangeHasher(data)
    word, line = (hasher(x.start, x.end) if len(x.start) else np.zeros(0, np.uint64) for x in (words, lines))
    n_words, n_lines = (np.bincount(x.row, minlength=n) for x in (words, lines))
    per_word = 1 / np.maximum(n_words, 1)
    length = words.end - words.start
    longest = np.zeros(n)
    np.maximum.at(longest, words.row, length)
    letters = np.concatenate([[0], np.cumsum(np.isin(_KIND[data], (0, 1, 7)))])
    first, last = (_KIND[data[at]] for at in (words.start, words.end - 1))

    def words_that(hold: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, hold, n) * per_word

    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (words.row[1:] == words.row[:-1])
    distinct_words, commonest = _share_of_distinct(word, words.row, n)
    runs = []
    for k in (2, 5):
        hashes, begin = word_run_hashes(word, words.row, k)
        runs.append(_share_of_distinct(hashes, words.row[begin], n)[0])
    return np.column_stack([
        np.log1p(size), np.log1p(n_words), np.log1p(n_lines), words_that(length), np.log1p(longest),
        n_words / np.maximum(n_lines, 1), kinds, entropy,
        words_that(letters[words.end] == letters[words.start]), words_that(last == 5), words_that(first == 1),
        distinct_words, commonest, words_that(same), *runs, _share_of_distinct(line, lines.row, n)[0],
    ]).astype(np.float32)


class Trees(NamedTuple):
    """Boosted trees as arrays: one row per tree, inner nodes in breadth-first order, then leaves."""

    base: float
    statistic: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1; all rows go down a tree together."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for statistic, limit, leaf in zip(self.statistic, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(limit):
                node = 2 * node + 1 + (rows[every, statistic[node]] > limit[node])
            total += leaf[node - len(limit)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE,
              bins: int = BINS) -> Trees:
    """Fit trees one after another, each to what the ones before it got wrong.

    A statistic is cut at quantiles; sums of gradients per interval then give the
    gain of every possible cut at once.  Without rows, every text scores one half.
    """
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) if n else rows[:, j]
            for j in range(width)]
    code = np.stack([np.searchsorted(c, rows[:, j]) for j, c in enumerate(cuts)], axis=1)
    limits = np.full((width, bins), np.inf, np.float32)
    for j, c in enumerate(cuts):
        limits[j, :len(c)] = c
    good = labels.sum()
    model = Trees(float(np.log((good + 0.5) / (n - good + 0.5))), np.zeros((trees, 2 ** depth - 1), np.int64),
                  np.full((trees, 2 ** depth - 1), np.inf, np.float32), np.zeros((trees, 2 ** depth)))
    total, every = np.full(n, model.base), np.arange(n)
    for t in range(trees):
        guess = 1 / (1 + np.exp(-total))
        wrong, weight = labels - guess, guess * (1 - guess)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            n_nodes = 2 ** level
            cell = ((node[:, None] * width + np.arange(width)) * bins + code).ravel()
            below = [np.cumsum(np.bincount(cell, np.repeat(x, width), n_nodes * width * bins)
                               .reshape(n_nodes, width, bins), axis=2) for x in (wrong, weight)]
            above = [x[:, :, -1:] - x for x in below]
            gain = sum(g * g / (h + PULL) for g, h in (below, above))
            gain -= below[0][:, :, -1:] ** 2 / (below[1][:, :, -1:] + PULL)
            gain[np.minimum(below[1], above[1]) < LEAST_WEIGHT] = 0
            best = gain.reshape(n_nodes, -1).argmax(axis=1)
            split = gain.reshape(n_nodes, -1)[np.arange(n_nodes), best] > 1e-9
            at = slice(n_nodes - 1, 2 * n_nodes - 1)
            statistic, place = np.divmod(best, bins)
            model.statistic[t, at] = statistic
            model.limit[t, at] = np.where(split, limits[statistic, place], np.inf)
            node = 2 * node + (rows[every, statistic[node]] > model.limit[t, at][node])
        sums = [np.bincount(node, x, 2 ** depth) for x in (wrong, weight)]
        model.leaf[t] = rate * sums[0] / (sums[1] + PULL)
        total += model.leaf[t][node]
    return model


def describe_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``statistics`` of every whole text, one row per row; null counts as empty."""
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "_text"):
            found = text_statistics(data, offsets)
            ends = np.arange(rows.num_rows + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], [key, "statistics"])

    return docs.select(key, F.col(text).alias("_text")).mapInArrow(
        describe, f"`{key}` {docs.schema[key].dataType.simpleString()}, statistics array<float>")


def learn_quality(described: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                  sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit trees to the labelled rows of a result of :func:`describe_texts`.

    Null labels and keys are left out; a repeated key counts as often as it occurs.
    At most about ``sample_rows`` rows of numbers come to the driver.
    """
    known = described.join(labels.filter(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label")),
                           key)
    share = min(1.0, sample_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64(key), F.lit(1 << 20))
    sample = known.filter(place < share * (1 << 20)).orderBy(key, "_label").select("statistics", "_label").toArrow()
    rows = sample["statistics"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_trees(rows.reshape(-1, len(STATISTICS)), sample["_label"].to_numpy())


def score_quality(described: DataFrame, model: Trees, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``, the probability of label 1, for every row."""
    spark = described.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*shared.value)
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(trees.score(rows.reshape(batch.num_rows, len(STATISTICS))))], [key, "score"])

    return described.select(key, "statistics").mapInArrow(
        score, f"`{key}` {described.schema[key].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by the labels of three quarters of them, told apart by a hash of the key."""
    described = write_table(describe_texts(read_table(spark, tables_dir, "documents")),
                            f"{new_run_dir(spark, 'quality')}/statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_quality(described.filter(~held_out), read_table(spark, tables_dir, "labels"))
    return score_quality(described, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
