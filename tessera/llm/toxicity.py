"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import NOT_IN_WORDS
from tessera.llm.textscan import BASE, RangeHasher, blocks, find_words, lower_ascii, mixed, word_bytes
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: Labelled texts of each class that the index may hold.
SAMPLE_DOCS = 2000
#: What a term needs to count as one that tells the classes apart, and how much more such a term weighs.
LEAST_Z = 5.0
LEAST_DOCS = 5
EMPHASIS = 6.0
NEIGHBOURS = 15
#: Terms in the most examples, which are multiplied as a matrix, and texts searched at a time.
DENSE_TERMS = 2048
TEXTS = 256
BEGINNINGS = (4, 5, 7)
#: Bytes from which on a word is so rare that texts sharing it are likely copies.
RARE_WORD_BYTES = 10
LEAST_RARE_WORDS = 8


class Terms(NamedTuple):
    """Terms of some texts: hash, row and byte range of each."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_terms(data: np.ndarray, offsets: np.ndarray) -> Terms:
    """The terms of all texts: words, and the beginnings of longer words.

    Beginnings (of ``BEGINNINGS`` characters) let inflected forms and compounds
    of a word meet in one term.
    """
    data = lower_ascii(data)
    words = find_words(data, offsets, word_bytes(NOT_IN_WORDS))
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(characters, words.start)
    characters = np.append(characters, [len(data)] * (max(BEGINNINGS) + 1))
    hashes, parts = RangeHasher(data), [(words.row, words.start, words.end)]
    for length in BEGINNINGS:
        end = characters[first + length]
        longer = np.flatnonzero(end < words.end)
        parts.append((words.row[longer], words.start[longer], end[longer]))
    row, start, end = map(np.concatenate, zip(*parts))
    return Terms(hashes(start, end), row, start, end)


@dataclass
class Neighbours:
    """An inverted index over the TF-IDF vectors of examples.

    Examples with equal vectors form one entry with a number for each class.
    """

    terms: np.ndarray  # sorted hashes
    words: dict[int, str]  # the terms that tell the classes apart
    weight: np.ndarray  # of each term
    begin: np.ndarray  # where the terms of each entry begin, and the end of the last
    term: np.ndarray
    value: np.ndarray  # of each of these terms; an entry has unit length
    toxic: np.ndarray
    clean: np.ndarray
    examples: list[object]  # a key for each entry
    background: float  # share of toxic texts, and the score where no example has a term of the text
    weights: tuple[float, float] = (1.0, 1.0)  # labelled rows that a toxic and a clean example stand for

    @cached_property
    def postings(self) -> tuple[np.ndarray, ...]:
        """For each term the entries that hold it and its values there; the most frequent terms as a matrix."""
        order = np.argsort(self.term, kind="stable")
        entry = np.repeat(np.arange(len(self.toxic)), np.diff(self.begin))[order]
        term, value = self.term[order], self.value[order]
        first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        often = np.argsort(-np.diff(first), kind="stable")[:DENSE_TERMS]
        column = np.full(len(self.terms), -1)
        column[often] = np.arange(len(often))
        matrix = np.zeros((len(often), len(self.toxic)), np.float32)
        inside = np.flatnonzero(column[term] >= 0)
        matrix[column[term[inside]], entry[inside]] = value[inside]
        return first, entry, value, column, matrix

    def _cosines(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Cosines of ``n`` texts to all entries, to about six digits."""
        first, entry, values, column, matrix = self.postings
        texts = np.zeros((n, len(matrix)), np.float32)
        often = column[term] >= 0
        texts[row[often], column[term[often]]] = value[often]
        row, term, value = row[~often], term[~often], value[~often]
        length = first[term + 1] - first[term]
        at = np.repeat(first[term] - np.cumsum(length) + length, length) + np.arange(length.sum())
        rare = np.bincount(np.repeat(row, length) * len(self.toxic) + entry[at], values[at] * np.repeat(value, length),
                           n * len(self.toxic))
        return texts @ matrix + rare.reshape(n, -1)

    def search(self, row: np.ndarray, term: np.ndarray, times: np.ndarray, n: int) -> Iterator[tuple[float, int, float]]:
        """For each of ``n`` texts its score, its nearest entry (or -1) and the cosine to that.

        ``row`` ascends and tells which text holds ``term``, so many ``times``.
        """
        value = (1 + np.log(times)) * self.weight[term]
        value = value / np.sqrt(np.bincount(row, value**2, n))[row]
        cut = np.searchsorted(row, np.arange(n + 1))
        text = np.zeros(len(self.terms))
        for start in range(0, n, TEXTS):
            end = min(start + TEXTS, n)
            own = slice(cut[start], cut[end])
            cosines = self._cosines(row[own] - start, term[own], value[own], end - start)
            for i, about in enumerate(cosines, start):
                # Each entry takes a place at least; the nearest are then compared exactly.
                last = np.partition(about, -NEIGHBOURS)[-NEIGHBOURS] if len(about) > NEIGHBOURS else 0
                near = np.flatnonzero((about > 0) & (about >= last - 1e-5))
                if not len(near):
                    yield self.background, -1, 0.0
                    continue
                mine = slice(cut[i], cut[i + 1])
                text[term[mine]] = value[mine]
                exact = np.array([text[self.term[a:b]] @ self.value[a:b]
                                  for a, b in zip(self.begin[near], self.begin[near + 1])]).round(9)
                text[term[mine]] = 0
                yield self._vote(near, exact), int(near[exact.argmax()]), float(exact.max())

    def _vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """The share of toxic votes; examples at the same distance share the places that are left."""
        _, level = np.unique(-cosine, return_inverse=True)
        alike = np.bincount(level, (self.toxic + self.clean)[near])
        taken = np.clip(NEIGHBOURS - (np.cumsum(alike) - alike), 0, alike)
        nearness = (taken / alike)[level] / (1.02 - cosine)
        # The places go to examples; how many rows an example stands for counts only in its vote.
        toxic, clean = nearness @ self.toxic[near] * self.weights[0], nearness @ self.clean[near] * self.weights[1]
        return float(toxic / (toxic + clean))


def _in_space(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are terms, and which terms they are."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = np.flatnonzero(terms[at] == hashes)
    return known, at[known]


def learn_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", key: str = "doc_id",
                   label: str = "toxic") -> Neighbours:
    """Build the index of labelled examples.

    ``labelled`` has ``key`` and ``label`` (1 or 0; other rows are passed over).
    Of each class, the ``SAMPLE_DOCS`` texts whose keys have the
    smallest hashes become examples.  Their vectors have all their terms; the
    inverse document frequencies come from all of ``docs``, and terms that tell
    the classes apart weigh more.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = labelled.filter(F.col(label).isin(0, 1)).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.xxhash64(key).alias("hash"))
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    # Each task keeps the smallest hashes of its own rows, so no class is sorted in one place.
    toxic, clean = (rows.filter(F.col("label") == value).orderBy("hash", "key").limit(SAMPLE_DOCS) for value in (1, 0))
    chosen = toxic.unionByName(clean)
    # Only the few chosen keys meet the texts.
    sample = (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("body"))
              .join(F.broadcast(chosen), "key").orderBy("hash", "key").collect())
    is_toxic = np.array([r.label == 1 for r in sample], bool)
    bodies = [r.body.encode() for r in sample]

    counts, names, texts = [], {}, set()
    in_docs = {True: Counter(), False: Counter()}
    for body, toxic in zip(bodies, is_toxic):
        found = text_terms(np.frombuffer(body, np.uint8), np.array([0, len(body)]))
        kinds, first, times = np.unique(found.hash, return_index=True, return_counts=True)
        counts.append((kinds, times))
        # Edited copies of a text share one of two random long words; they are one witness, not many.
        rare = np.unique(found.hash[found.end - found.start >= RARE_WORD_BYTES])
        likeness = {int(rare.min()), int(mixed(rare * BASE).min())} if len(rare) >= LEAST_RARE_WORDS else set()
        if not likeness & texts:
            in_docs[bool(toxic)].update(kinds.tolist())
        texts |= likeness
        for kind, i in zip(kinds.tolist(), first):
            names.setdefault(kind, body[found.start[i]:found.end[i]])
    n_toxic, n_clean = max(1, is_toxic.sum()), max(1, (~is_toxic).sum())

    def z(term: int) -> float:
        a, b = in_docs[True][term], in_docs[False][term]
        share = (a + b) / (n_toxic + n_clean)
        return abs(a / n_toxic - b / n_clean) / max(1e-9, (share * (1 - share) * (1 / n_toxic + 1 / n_clean)) ** 0.5)

    terms = np.array(sorted(names), np.uint64)
    strength = np.array([z(t) if in_docs[True][t] + in_docs[False][t] >= LEAST_DOCS else 0 for t in terms.tolist()])
    strength = np.where(strength >= LEAST_Z, strength, 0)
    total, frequency = document_frequencies(docs, terms, text)
    weight = (np.log((1 + total) / (1 + frequency)) + 1) * (1 + EMPHASIS * strength)

    entries: dict[bytes, list] = {}
    for row, (kinds, times) in zip(sample, counts):
        if len(kinds):
            entry = entries.setdefault(kinds.tobytes() + times.tobytes(), [kinds, times, 0, 0, row.key])
            entry[2 if row.label else 3] += 1
    found, values = [np.zeros(0, np.int64)], [np.zeros(0)]
    for kinds, times, *_ in entries.values():
        found.append(np.searchsorted(terms, kinds))
        value = (1 + np.log(times)) * weight[found[-1]]
        values.append(value / np.linalg.norm(value))
    toxic, clean = (np.array([e[k] for e in entries.values()], float) for k in (2, 3))
    return Neighbours(
        terms, {int(i): names[int(terms[i])].decode("utf-8", "replace").lower() for i in np.flatnonzero(strength)},
        weight, np.cumsum([len(f) for f in found]), np.concatenate(found), np.concatenate(values), toxic, clean,
        [e[4] for e in entries.values()], sizes.get(1, 0) / max(1, sum(sizes.values())),
        # Votes count as if all labelled rows had been drawn.
        (sizes.get(1, 0) / n_toxic, sizes.get(0, 0) / n_clean))


def document_frequencies(docs: DataFrame, terms: np.ndarray, text: str = "text") -> tuple[int, np.ndarray]:
    """The number of all texts, and of those that hold each term."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(terms) + 1, np.int64), 0
        for rows, data, offsets in blocks(batches, "_text"):
            hashes, row, *_ = text_terms(data, offsets)
            known, which = _in_space(terms, hashes)
            found += np.bincount(np.unique(row[known] * (len(terms) + 1) + which) % (len(terms) + 1),
                                 minlength=len(terms) + 1)
            n += rows.num_rows
        found[-1] = n
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "n"])

    counted = (docs.select(F.col(text).alias("_text")).mapInArrow(scan, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(len(terms) + 1)
    out[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return int(out[-1]), out[:-1]


def score_toxicity(docs: DataFrame, index: Neighbours, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score each text by the votes of its nearest examples, nearer ones more.

    The search compares each text with all examples that share a term with it.
    Examples at equal distance from a text vote in equal parts.  Returns ``key``, ``score`` (0 to 1), and as evidence
    ``nearest`` (the key of the nearest example, as text), ``cosine`` and the
    ``terms`` found that tell the classes apart.  Null and empty texts and those
    without a term of any example get the share of toxic examples.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        marked = np.zeros(len(own.terms), bool)
        marked[list(own.words)] = True
        for rows, data, offsets in blocks(batches, "_text"):
            n = rows.num_rows
            hashes, row, *_ = text_terms(data, offsets)
            known, which = _in_space(own.terms, hashes)
            size = max(1, len(own.terms))
            pairs, times = np.unique(row[known] * size + which, return_counts=True)
            row, which = pairs // size, pairs % size
            score, entries, cosine = zip(*own.search(row, which, times, n))
            nearest = [None if entry < 0 else str(own.examples[entry]) for entry in entries]
            words: list[list[str]] = [[] for _ in range(n)]
            for i in np.flatnonzero(marked[which]).tolist():
                words[row[i]].append(own.words[int(which[i])])
            yield pa.RecordBatch.from_arrays([
                rows.column(key), pa.array(score), pa.array(nearest, pa.string()), pa.array(cosine),
                pa.array(words, pa.list_(pa.string()))], [key, "score", "nearest", "cosine", "terms"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).alias("_text")).mapInArrow(
        scan, f"`{key}` {kind}, score double, nearest string, cosine double, terms array<string>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    index = learn_toxicity(docs, labels)
    return score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "nearest", "cosine", "terms")
