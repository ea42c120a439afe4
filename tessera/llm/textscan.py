"""Vectorised scanning of text columns inside Arrow tasks.

Texts arrive as Arrow string columns, whose characters already lie in one
UTF-8 buffer.  The helpers here work on that buffer with NumPy, so no text is
turned into Python objects: they find words, hash byte ranges and hash runs of
words for all rows of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial hashes, and of the final mixing step.
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
MIX = np.uint64(0xFF51AFD7ED558CCD)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

#: Bytes of text handled at a time; temporary arrays take about a hundred times as much.
BLOCK_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of a block: byte ranges and the row that holds each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows of about ``max_bytes`` of text.

    Yields the rows, their UTF-8 bytes and the ``n + 1`` offsets of the rows in
    them.  Null texts count as empty.  A text longer than the limit comes alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        column = column.cast(pa.large_string()).fill_null("")
        _, where, data = column.buffers()
        offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
        everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), everything[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_bytes(separators: bytes) -> np.ndarray:
    """A table that marks the bytes that belong to words."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; none crosses from one row into the next."""
    if not len(data):
        return Words(*(np.zeros(0, np.int64),) * 3)
    inside = in_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= cut[1:-1] | ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= cut[1:-1] | ~inside[1:]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * MIX
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))

    def up(factor: np.uint64) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return up(BASE), up(inverse)


class RangeHasher:
    """Hashes of any byte ranges of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = max(BLOCK_BYTES + 1, len(data) + 1)
        if size > BLOCK_BYTES + 1:
            size = 1 << (size - 1).bit_length()
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self.raw(start, end) + (end - start).astype(np.uint64) * MIX)


def word_run_hashes(words: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words of a row, and where each run begins."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = words[:n].copy()
    for k in range(1, length):
        value = value * WORD_BASE + words[k:n + k]
    first = np.flatnonzero(row[:n] == row[length - 1:])
    return mixed(value[first]), first
