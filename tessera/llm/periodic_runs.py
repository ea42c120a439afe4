"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a period, repeated at least ``POWER`` times,
that cannot be made longer on either side.  Boilerplate loops, stuck generators
and copied table rows all show as runs; one round of each is enough to keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textscan import WHITE_SPACE, RangeHasher, Words, blocks, find_words, word_bytes
from tessera.session import ship_package

#: How often a run repeats its first words at least, and the words that it has at least.
POWER = 4
LEAST_WORDS = 6

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Automaton(NamedTuple):
    """The suffix automaton of a word sequence; state 1 is the empty string, 0 stands for none."""

    link: list[int]
    length: list[int]
    prefix: list[int]

    @classmethod
    def of(cls, words: list[int]) -> Automaton:
        link, length, follow, prefix = [0, 0], [0, 0], [{}, {}], []
        last = 1
        for word in words:
            state, current = last, len(length)
            length.append(length[last] + 1)
            follow.append({})
            link.append(1)
            while state and word not in follow[state]:
                follow[state][word] = current
                state = link[state]
            if state:
                target = follow[state][word]
                if length[target] != length[state] + 1:
                    copy = len(length)
                    length.append(length[state] + 1)
                    follow.append(follow[target].copy())
                    link.append(link[target])
                    link[target] = copy
                    while state and follow[state].get(word) == target:
                        follow[state][word] = copy
                        state = link[state]
                    target = copy
                link[current] = target
            prefix.append(current)
            last = current
        return cls(link, length, prefix)


class LastEnds:
    """Where the strings of each state ended last, kept on paths of the tree of suffix links.

    This is a link-cut tree: states whose strings ended last at the same word form
    a path, held in a splay tree ordered by depth.  Only the root of a splay tree
    carries that position.
    """

    def __init__(self, link: list[int]):
        self.up = link.copy()
        self.shorter, self.longer, self.end = ([0] * len(link) for _ in range(3))

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, shorter, longer, end = self.up, self.shorter, self.longer, self.end
        while True:
            p = up[x]
            if not p or (shorter[p] != x and longer[p] != x):
                return
            g = up[p]
            inner = g and (shorter[g] == p or longer[g] == p)
            if inner:
                # Two steps: the parent first if all three lie in one line, else x twice.
                turns = (p, x) if (shorter[g] == p) == (shorter[p] == x) else (x, x)
            else:
                turns = (x,)
            for y in turns:
                p = up[y]
                g = up[p]
                if shorter[p] == y:
                    child = shorter[p] = longer[y]
                    longer[y] = p
                else:
                    child = longer[p] = shorter[y]
                    shorter[y] = p
                if child:
                    up[child] = p
                if g:
                    if shorter[g] == p:
                        shorter[g] = y
                    elif longer[g] == p:
                        longer[g] = y
                up[p], up[y] = y, g
                end[y] = end[p]

    def access(self, state: int, now: int) -> list[tuple[int, int]]:
        """Let all suffixes of ``state`` end at ``now``.

        Returns the path's segments as they were: the position where its strings
        ended last, and the state with the longest of them.
        """
        up, longer, end = self.up, self.longer, self.end
        segments, below, x = [], 0, state
        while x:
            self._splay(x)
            before, rest = end[x], longer[x]
            if rest:
                end[rest] = before
            if before:
                segments.append((before, x))
            longer[x] = below
            below, x = x, up[x]
        end[below] = now
        self._splay(state)
        return segments


def find_runs(words: list[int], power: int = POWER, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a word sequence, by start and period.

    When a word is appended, each suffix that occurred before ended last some
    distance earlier.  If it is longer than that distance, text and its shifted copy
    overlap: a repetition whose period is the distance.  Following words only
    lengthen the run that begins at the same place.
    """
    automaton = Automaton.of(words)
    ends = LastEnds(automaton.link)
    found: dict[tuple[int, int], int] = {}
    for now, state in enumerate(automaton.prefix, 1):
        for before, longest in ends.access(state, now):
            period, common = now - before, automaton.length[longest]
            if common >= (power - 1) * period and common + period >= least:
                found[now - common - period, period] = common + period
    return sorted((start, length, period) for (start, period), length in found.items())


def recurring_stretches(words: np.ndarray, row: np.ndarray, power: int = POWER,
                        least: int = LEAST_WORDS) -> list[np.ndarray]:
    """The stretches of words that can hold runs; each is an array of positions.

    Every word of a run occurs ``power`` times in it.  So words that are rarer in
    their stretch cut it, which makes others rare in what is left.  This goes on
    while it removes much; what stays is searched in full.
    """
    at, stretch = np.arange(len(words)), row
    while len(at):
        kind, kinds = pd.factorize(stretch * (int(words.max()) + 1) + words[at])
        keep = np.bincount(kind, minlength=len(kinds))[kind] >= power
        kept, old = at[keep], stretch[keep]
        new = np.cumsum((np.diff(kept, prepend=-2) != 1) | (np.diff(old, prepend=-1) != 0)) - 1
        large = np.bincount(new)[new] >= least if len(new) else np.zeros(0, bool)
        removed = len(at) - int(large.sum())
        at, stretch = kept[large], new[large]
        if removed <= len(at) // 8:
            break
    return np.split(at, np.flatnonzero(np.diff(stretch)) + 1) if len(at) else []


def _joined(data: np.ndarray, words: Words, keep: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each row with one space between them, and the ``n_rows + 1`` offsets of the rows."""
    start, end, row = (x[keep] for x in words)
    spaced = np.diff(row, prepend=-1) == 0
    change = np.zeros(len(data) + 1, np.int8)
    change[start - spaced] = 1
    change[end] -= 1
    used = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = data.copy()
    data[start[spaced] - 1] = 32
    size = np.bincount(row, end - start + spaced, n_rows).astype(np.int64)
    return data[used], np.concatenate([[0], np.cumsum(size)])


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", power: int = POWER,
                  least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of each text and keep only the first round of each.

    Words are separated by ASCII white space.  Returns one row per document:
    ``key``, ``runs`` (array of ``start``, ``length`` and ``period``, counted in words
    from 0, by start and period) and ``collapsed``, the remaining words joined by
    single spaces.  A null or empty text has no runs and an empty ``collapsed``.
    Each row counts for itself, also where keys are null or repeated; other columns
    are not used.
    """
    ship_package(docs.sparkSession)
    in_word = word_bytes(WHITE_SPACE)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "_text"):
            words = find_words(data, offsets, in_word)
            kinds = pd.factorize(RangeHasher(data)(words.start, words.end))[0] if len(words.start) else words.start
            first_word = np.searchsorted(words.row, np.arange(rows.num_rows + 1))
            keep, runs = np.ones(len(kinds), bool), []
            for at in recurring_stretches(kinds, words.row, power, least):
                row = words.row[at[0]]
                for start, length, period in find_runs(kinds[at].tolist(), power, least):
                    keep[at[0] + start + period:at[0] + start + length] = False
                    runs.append((row, at[0] + start - first_word[row], length, period))
            found = np.array(runs, np.int64).reshape(-1, 4)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(found[:, 0], np.arange(rows.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], fields=list(_RUNS.value_type)))
            left, ends = _joined(data, words, keep, rows.num_rows)
            texts = pa.Array.from_buffers(pa.large_string(), rows.num_rows, [
                None, pa.py_buffer(ends), pa.py_buffer(left)])
            yield pa.RecordBatch.from_arrays([rows.column(key), lists, texts.cast(pa.string())],
                                             [key, "runs", "collapsed"])

    return docs.select(key, F.col(text).alias("_text")).mapInArrow(
        collapse, f"`{key}` {docs.schema[key].dataType.simpleString()}, "
                  "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most rounds, part of a round included; the first of equal ones."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def describe_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    found = collapse_runs(docs, text, key).withColumn("best", most_repeated(F.col("runs")))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
