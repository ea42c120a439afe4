"""Texts with nearly the same word n-grams, found exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.rows import ROW, with_row_ids, without_rows
from tessera.llm.textscan import (BASE, MIX, WHITE_SPACE, RangeHasher, blocks, find_words, lower_ascii, mixed,
                                  word_bytes, word_run_hashes)
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table, write_table

#: Texts of a family that one task joins; larger families are joined in pairs of such parts.
PART_TEXTS = 4000

#: Numbers that outline a set: how many of its elements fall into each of so many classes.
OUTLINE = 48

#: Size of the table of popular n-grams, as a power of two.
POPULAR_BITS = 19


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of all texts, as hashes, and the offsets of the texts in them.

    A text with fewer words has its whole sequence of words as its only n-gram.
    """
    data = lower_ascii(data)
    words = find_words(data, offsets, word_bytes(WHITE_SPACE))
    hashes = RangeHasher(data)(words.start, words.end)
    found, first = word_run_hashes(hashes, words.row, n)
    rows = [words.row[first]]
    parts = [found]
    counts = np.bincount(words.row, minlength=len(offsets) - 1)
    for length in range(1, n):
        few = counts[words.row] == length
        found, first = word_run_hashes(hashes[few], words.row[few], length)
        parts.append(found + np.uint64(length))
        rows.append(words.row[few][first])
    values, row = np.concatenate(parts), np.concatenate(rows)
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(offsets)))


class SizeBands:
    """Ranges of set sizes such that similar sets lie in the same or in adjacent ranges.

    Two sets with a Jaccard similarity of ``percent`` / 100 differ in few elements.
    If all n-grams are dealt by hash into more classes than that, the two sets
    agree in at least one class.  ``classes[k]`` is the number of classes for
    pairs whose smaller set lies in range ``k``.  It leaves ``spare[k]`` classes
    more than needed, so two similar sets agree in one that is not empty, unless
    both have more empty classes than that.  Only such sets need a signature for
    their empty classes, which would else bring many unlike sets together.
    """

    def __init__(self, percent: int, largest: int = 1 << 31):
        self.begins, classes = [1], []
        while self.begins[-1] <= largest:
            self.begins.append(self.begins[-1] * 100 // percent + 1)
            top = self.begins[-1] - 1
            classes.append((top + top * 100 // percent) * (100 - percent) // (100 + percent) + 1)
        # Where there is one class only, none but equal sets are similar.
        self.spare = np.array([0, *(2 + c // 20 for c in classes)])
        self.classes = np.array([0, *(c + 2 + c // 20 if c > 1 else 0 for c in classes)])

    def signatures(self, values: np.ndarray, offsets: np.ndarray,
                   ignored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each set's classes, for its own range and the one below, and the sets' offsets.

        Elements for which ``ignored`` is true are left out of all classes; that
        only makes two sets differ less.
        """
        size = np.diff(offsets)
        band = np.searchsorted(self.begins, size, "right") - 1
        row = np.repeat(np.arange(len(size)), size)[~ignored]
        values = values[~ignored]
        found, owners = [], []
        for of in (np.where(size > 0, band + 1, 0), np.where(size > 0, band, 0)):
            count = self.classes[of]
            begin = np.append(0, np.cumsum(count))
            use = count[row] > 0
            place = begin[row[use]] + (values[use] % count[row[use]].astype(np.uint64)).astype(np.int64)
            sums = np.zeros(begin[-1], np.uint64)
            np.add.at(sums, place, mixed(values[use] * BASE))
            empty = np.bincount(place, minlength=len(sums)) == 0
            owner = np.repeat(np.arange(len(size)), count)
            many = np.bincount(owner[empty], minlength=len(size)) > self.spare[of]
            keep = ~empty | many[owner]
            label = (of[owner] << 32 | np.arange(len(sums)) - begin[owner]).astype(np.uint64)
            found.append(mixed(sums * MIX + mixed(label * BASE))[keep])
            owners.append(owner[keep])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(offsets)))


def popular_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """A table that marks, by the top bits of their hashes, the n-grams that very many texts have."""
    shift = np.uint64(64 - POPULAR_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << POPULAR_BITS, np.int64)
        for _, data, offsets in blocks(batches, "_text"):
            found += np.bincount(ngram_sets(data, offsets, words)[0] >> shift, minlength=len(found))
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots])], ["slot", "n"])

    total = docs.select("_text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    total = total.toArrow()
    counts = np.zeros(1 << POPULAR_BITS)
    counts[total["slot"].to_numpy()] = total["n"].to_numpy()
    usual = np.median(counts)
    return counts > usual + 6 * np.sqrt(usual) + 8


class PrefixTree:
    """Sets as paths of elements, the most frequent first, so that similar sets share long paths."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(times), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
        cuts = np.cumsum([len(s) for s in sets])[:-1]
        paths = [np.sort(p) for p in np.split(rank[which], cuts)]
        self.order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.size = np.array([len(p) for p in self.paths])
        self.elements = len(times)
        self.outline = np.stack([np.bincount(p % OUTLINE, minlength=OUTLINE) for p in self.paths]).astype(np.int32)
        self.root = np.arange(len(paths), dtype=np.int64)
        self.shared = [self._common(a, b) for a, b in zip(self.paths, self.paths[1:])]
        self.tree = self._node(0, len(paths), 0)

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    def _node(self, low: int, high: int, depth: int) -> tuple:
        """A node: its sets, their least and largest size, the path from its parent and its children."""
        end = len(self.paths[low]) if high - low == 1 else min(self.shared[low:high - 1])
        children, begin = [], low
        if high - low > 1:
            for i in range(low, high - 1):
                if self.shared[i] == end:
                    children.append((begin, i + 1))
                    begin = i + 1
            children.append((begin, high))
        size = self.size[low:high]
        return low, high, int(size.min()), int(size.max()), self.paths[low][depth:end], end, children, {}

    def link(self) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect all sets which any similar pairs connect."""
        links = []
        has = np.zeros(self.elements, bool)
        for x, path in enumerate(self.paths):
            # Two outlines differ by no more than the sets do, so most sets need no visit at all.
            differ = np.abs(self.outline[x + 1:] - self.outline[x]).sum(axis=1) * (100 + self.percent)
            near = (differ <= (self.size[x + 1:] + len(path)) * (100 - self.percent)) & (self.root[x + 1:] != self.root[x])
            if not near.any():
                continue
            until = np.append(np.zeros(x + 1, np.int64), np.append(0, np.cumsum(near)))
            has[path] = True
            todo = [(self.tree, 0)]
            while todo:
                (low, high, least, most, edge, depth, children, known), overlap = todo.pop()
                if until[high] == until[low] or (self.root[max(low, x):high] == self.root[x]).all():
                    continue  # nothing near here, or all connected already
                overlap += int(has[edge].sum())
                reach = overlap + min(len(path) - overlap, most - depth)
                if (100 + self.percent) * reach < self.percent * (len(path) + least):
                    continue
                if high - low == 1:
                    links.append((self.order[x], self.order[low]))
                    old, new = self.root[low], self.root[x]
                    self.root[self.root == old] = new
                    continue
                for a, b in children:
                    if a not in known:
                        known[a] = self._node(a, b, depth)
                    todo.append((known[a], overlap))
            has[path] = False
        return links


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """Link texts whose sets of word n-grams have a Jaccard similarity of ``percent`` / 100.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case.  Texts that could be similar have some signature in common (see
    :class:`SizeBands`) and so belong to one family.  Each family is joined
    exactly in a prefix tree.  Returns per row ``key``, ``n_ngrams`` and
    ``component``: the smallest key that links lead to.  Null and empty texts
    have no n-grams, and their rows stand alone.  Rows must have different keys;
    rows without a key stand alone too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    bands = SizeBands(percent)
    read = docs.select(key, F.col(text).alias("_text"))
    # Boilerplate would give unlike texts common signatures.
    popular = popular_ngrams(read, words)

    def names(values: np.ndarray, at: np.ndarray) -> pa.Array:
        """A hash of each set as a whole."""
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values), out=sums[1:])
        return pa.array(mixed(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64) * MIX).view(np.int64))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "_text"):
            values, at = ngram_sets(data, offsets, words)
            yield pa.RecordBatch.from_arrays([rows.column(key), pa.array(np.diff(at), pa.int64()), names(values, at)],
                                             [key, "n_ngrams", "name"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches, "_text"):
            values, at = ngram_sets(data, offsets, words)
            signatures, begin = bands.signatures(values, at, popular[values >> np.uint64(64 - POPULAR_BITS)])
            yield pa.RecordBatch.from_arrays(
                [names(values, at), pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(signatures.view(np.int64)))],
                ["name", "signatures"])

    sets = write_table(read.mapInArrow(summarise, f"`{key}` {kind}, n_ngrams long, name long"), new_run_dir(spark, "ngram-sets"))

    # Signatures take as much room as the texts.  They go straight to where they are compared and are never stored.
    signed = read.select("_text").mapInArrow(sign, "name long, signatures array<long>")
    # Neighbours in the list of a signature are enough to connect all that have it.
    before = F.lag("name").over(Window.partitionBy("signature").orderBy("name"))
    edges = (signed.select("name", F.explode("signatures").alias("signature"))
             .withColumn("before", before).filter("before != name")
             .select(F.col("before").alias("a"), F.col("name").alias("b")).distinct())
    family = write_table(connected_components(edges), new_run_dir(spark, "families"))

    # One text stands for all that have the same set.
    first = sets.filter("n_ngrams > 0").groupBy("name").agg(F.min(key).alias("_first"))
    first = write_table(first, new_run_dir(spark, "distinct-sets"))
    members = family.join(first, family["node"] == first["name"]).select("name", "component", "_first")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / PART_TEXTS).alias("parts"))
    part = F.pmod(F.xxhash64("name"), F.col("parts"))
    # A family of several parts is joined for every pair of them; most have one part.
    pairs = F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, part) AS low, greatest(p, part) AS high))")
    placed = (members.join(sizes, "component").withColumn("part", part)
              .select("name", "component", "_first", F.explode(pairs).alias("pair")))
    bodies = placed.join(read, placed["_first"] == read[key]).select("name", "component", "pair", "_text")

    def join(family_texts: pa.Table) -> pa.Table:
        names = family_texts["name"].to_pylist()
        texts: list[np.ndarray] = []
        for _, data, offsets in blocks(family_texts.select(["_text"]).to_batches(), "_text"):
            values, at = ngram_sets(data, offsets, words)
            texts += np.split(values, at[1:-1])
        found = PrefixTree(texts, percent).link()
        return pa.table({"a": pa.array([names[a] for a, _ in found], pa.int64()),
                         "b": pa.array([names[b] for _, b in found], pa.int64())})

    links = bodies.groupBy("component", "pair").applyInArrow(join, "a long, b long")
    linked = write_table(connected_components(links), new_run_dir(spark, "linked-sets"))
    lowest = (first.join(linked, first["name"] == linked["node"], "left")
              .select("name", "_first", F.coalesce("component", "name").alias("component")))
    lowest = write_table(lowest, new_run_dir(spark, "set-components"))
    least = lowest.groupBy("component").agg(F.min("_first").alias("_least"))
    named = write_table(lowest.join(least, "component").select("name", "_least"), new_run_dir(spark, "set-keys"))
    own = F.when(F.col("n_ngrams") > 0, F.col("name"))
    return (sets.select(key, "n_ngrams", own.alias("_name")).join(named, F.col("_name") == named["name"], "left")
            .select(key, "n_ngrams", F.when(F.col(key).isNotNull(), F.coalesce("_least", key)).alias("component")))


def keep_one_of_similar(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                        percent: int = 80) -> DataFrame:
    """``docs`` with one row, that with the smallest key, of each group of similar texts.

    A missing key counts as the smallest; repeated keys do no harm.  ``docs`` is read
    several times, see ``rows.with_row_ids``.
    """
    rows = with_row_ids(docs, key)
    return without_rows(rows, similar_texts(rows, text, ROW, words, percent).filter(F.col("component") != F.col(ROW)))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    found = similar_texts(read_table(spark, tables_dir, "documents"), words=3, percent=90)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))
