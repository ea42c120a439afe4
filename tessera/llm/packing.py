"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tessera.llm.textscan import blocks
from tessera.llm.tokens import share_tokenizer, shared_encoder, tokenizer_file
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Sequences that a task keeps open at a time.
OPEN_SEQUENCES = 32
#: Shortest piece that is cut off a document to fill a sequence up.
LEAST_CUT = 16
#: Tasks whose last open sequences are merged in one task.
MERGED_TASKS = 64


class Piece(NamedTuple):
    """A run of a document's tokens and its place in a sequence."""

    key: object
    start: int
    length: int
    doc_tokens: int
    sequence_id: int
    offset: int
    ids: bytes


class OpenSequences:
    """A fixed number of open sequences that take documents as they come.

    A piece goes where it leaves the least room.  Where it fits nowhere and no
    further sequence may be opened, the fullest one is filled up with the head
    of the piece, if the gap is worth a cut, and emitted.
    """

    def __init__(self, capacity: int, slots: int, first_id: int):
        self.capacity, self.slots, self.next_id = capacity, slots, first_id
        self.used: dict[int, int] = {}
        self.pieces: dict[int, list[Piece]] = {}

    def add(self, key: object, start: int, doc_tokens: int, ids: np.ndarray) -> Iterator[Piece]:
        """Place a run of tokens; yields the pieces of every sequence that this closes."""
        done = 0
        while done < len(ids):
            rest = len(ids) - done
            fits = [s for s, used in self.used.items() if used + rest <= self.capacity]
            if fits:
                chosen = max(fits, key=self.used.__getitem__)
            elif len(self.used) < self.slots or rest >= self.capacity:
                chosen, self.next_id = self.next_id, self.next_id + 1
                self.used[chosen], self.pieces[chosen] = 0, []
            else:
                chosen = max(self.used, key=self.used.__getitem__)
                if self.capacity - self.used[chosen] < LEAST_CUT:
                    yield from self.close(chosen)
                    continue
            take = min(rest, self.capacity - self.used[chosen])
            self.pieces[chosen].append(Piece(key, start + done, take, doc_tokens, chosen, self.used[chosen],
                                             ids[done:done + take].astype("<u4").tobytes()))
            done += take
            self.used[chosen] += take
            if self.used[chosen] == self.capacity:
                yield from self.close(chosen)

    def close(self, sequence: int) -> list[Piece]:
        del self.used[sequence]
        return self.pieces.pop(sequence)

    def rest(self) -> Iterator[Piece]:
        for sequence in list(self.used):
            yield from self.close(sequence)


def _first_id(round_: int) -> int:
    """Sequences of a task are numbered apart from those of all other tasks and of the other round."""
    return (round_ << 62) + (TaskContext.get().partitionId() << 32)


def _batch(pieces: list[Piece], schema: pa.Schema, is_open: bool) -> pa.RecordBatch:
    columns = list(zip(*pieces)) or [()] * len(Piece._fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip([*columns, (is_open,) * len(pieces)], schema)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id",
                   capacity: int = SEQUENCE_TOKENS, slots: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Each task tokenises its rows and packs them as they come, with ``slots``
    open sequences; memory does not grow with the input.  What stays open at the
    end is packed again, together with what other tasks left.

    Returns a row per piece: ``key``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens`` (of the whole document), ``sequence_id``,
    ``offset`` (in the sequence) and ``ids`` (unsigned 32-bit little-endian).
    Null and empty texts consist of the end id alone.  Rows with equal keys are
    packed like any others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = share_tokenizer(spark, tokenizer)
    arrow = pa.schema([(key, to_arrow_type(docs.schema[key].dataType)),
                       *[(name, pa.int64()) for name in Piece._fields[1:-1]],
                       ("ids", pa.binary()), ("open", pa.bool_())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        sequences = OpenSequences(capacity, slots, _first_id(0))
        for rows, data, offsets in blocks(batches, "_text"):
            ids, at = encoder.encode(data, offsets, end_id)
            done = []
            for name, a, b in zip(rows.column(key).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                done += sequences.add(name, 0, b - a, ids[a:b])
            yield _batch(done, arrow, False)
        yield _batch(list(sequences.rest()), arrow, True)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, slots, _first_id(1))
        for batch in batches:
            done = []
            for name, start, total, ids in zip(*(batch.column(c).to_pylist()
                                                 for c in (key, "start", "doc_tokens", "ids"))):
                done += sequences.add(name, start, total, np.frombuffer(ids, "<u4"))
            yield _batch(done, arrow, False)
        yield _batch(list(sequences.rest()), arrow, False)

    path = new_run_dir(spark, "packed-pieces")
    schema = from_arrow_schema(arrow)
    (docs.select(key, F.col(text).alias("_text")).mapInArrow(pack, schema)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)
    task = F.shiftright("sequence_id", 32)
    left = pieces.filter("open")
    groups = left.select(task).distinct().count() // MERGED_TASKS + 1
    merged = (left.repartition(groups, task).sortWithinPartitions(F.desc("length"), key, "start")
              .mapInArrow(merge, schema))
    return pieces.filter("not open").unionByName(merged).drop("open")


def document_packing(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"),
                         tokenizer or tokenizer_file("word_bpe_49k.json"))


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """The pieces of packed documents, with checksums in place of their ids."""
    pieces = pack_documents(docs, tokenizer, end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
