"""Tokenised corpora in bit-packed binary files.

A file holds the ids of many documents, one after another, each id in the
fewest bits that hold the vocabulary::

    "TSTK1\\n"  blocks of BLOCK_IDS packed ids  footer  footer length (8 bytes)  "TSTK1\\n"

The footer is an Arrow stream with the key of each document and the number of
ids before it in the file; its metadata give the bits per id and where each
block begins.  A reader therefore fetches and unpacks only the blocks it needs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textscan import blocks
from tessera.llm.tokens import share_tokenizer, shared_encoder, tokenizer_file
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table, write_table

MAGIC = b"TSTK1\n"
BLOCK_IDS = 1 << 16

#: Bytes of text that go into one file, about.
FILE_TEXT_BYTES = 64 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned ids below ``2 ** bits`` as a stream of ``bits`` bits each, lowest first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a stream that :func:`pack_bits` wrote."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits,
                                     bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


class TokenFileWriter:
    """Writes one file; documents are added in the order in which they shall lie there."""

    def __init__(self, target, vocabulary: int):
        self.target, self.bits = target, max(1, int(vocabulary - 1).bit_length())
        self.waiting, self.count, self.starts, self.begins = np.zeros(0, np.uint32), 0, [], []
        self.at = target.write(MAGIC)

    def add(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.starts.append(self.count + offsets[:-1])
        self.count += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        full = len(self.waiting) // BLOCK_IDS * BLOCK_IDS
        for i in range(0, full, BLOCK_IDS):
            self._block(self.waiting[i:i + BLOCK_IDS])
        self.waiting = self.waiting[full:]

    def _block(self, ids: np.ndarray) -> None:
        self.begins.append(self.at)
        self.at += self.target.write(pack_bits(ids, self.bits))

    def close(self, keys: pa.Array) -> None:
        if len(self.waiting):
            self._block(self.waiting)
        starts = np.concatenate(self.starts) if self.starts else np.zeros(0, np.int64)
        about = {"bits": self.bits, "ids": self.count, "blocks": [*self.begins, self.at]}
        table = pa.table({"key": keys, "start": pa.array(starts, pa.int64())}).replace_schema_metadata(
            {"layout": json.dumps(about)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        footer = sink.getvalue()
        self.target.write(footer)
        self.target.write(footer.size.to_bytes(8, "little") + MAGIC)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - len(MAGIC) - 8)
        tail = source.read()
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or cut off")
        length = int.from_bytes(tail[:8], "little")
        source.seek(size - len(MAGIC) - 8 - length)
        table = pa.ipc.open_stream(source.read(length)).read_all()
        about = json.loads(table.schema.metadata[b"layout"])
        self.keys, self.bits, self.blocks = table["key"], about["bits"], about["blocks"]
        self.starts = np.append(table["start"].to_numpy(), about["ids"])

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of the documents at positions ``first`` to ``last - 1``."""
        a, b = int(self.starts[first]), int(self.starts[last])
        if a == b:
            return np.zeros(0, np.uint32)
        low, high = a // BLOCK_IDS, (b - 1) // BLOCK_IDS
        self.source.seek(self.blocks[low])
        data = self.source.read(self.blocks[high + 1] - self.blocks[low])
        # A block fills whole bytes, since its number of ids is a multiple of eight.
        found = unpack_bits(data, self.bits, min((high + 1) * BLOCK_IDS, int(self.starts[-1])) - low * BLOCK_IDS)
        return found[a - low * BLOCK_IDS:b - low * BLOCK_IDS]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """Encode all texts and write their ids in ascending order of ``key``.

    Null and empty texts give only the end id.  Null keys come first, and rows
    with equal keys are ordered by their texts.  ``folder`` must be a place that
    all executors reach.  Every attempt of a task writes a new file, and only
    those of successful tasks enter the returned list of files: ``part`` (their
    order), ``path``, ``n_docs`` and ``n_ids``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = share_tokenizer(spark, tokenizer)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, size // FILE_TEXT_BYTES + 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex[:12]}.tok"
        encoder = shared_encoder(definition.value)
        keys, n_docs = [], 0
        with store.open_output_stream(path, compression=None) as target:
            file = TokenFileWriter(target, max(encoder.tokenizer.get_vocab_size(), end_id + 1))
            for rows, data, offsets in blocks(batches, "_text"):
                file.add(*encoder.encode(data, offsets, end_id))
                keys.append(rows.column(key))
                n_docs += rows.num_rows
            file.close(pa.chunked_array(keys) if keys else pa.array([], pa.int64()))
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [file.count]},
            pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = (docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
               .repartitionByRange(parts, key).sortWithinPartitions(key, "_text"))
    files = ordered.mapInArrow(write, "part int, path string, n_docs long, n_ids long")
    return write_table(files, f"{folder}/files.parquet", mode="errorifexists")


def read_token_files(files: DataFrame, folder: str, key_type: str = "long", key: str = "doc_id") -> DataFrame:
    """The documents of a list of files: ``key``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds unsigned
    32-bit little-endian integers.
    """
    spark = files.sparkSession
    ship_package(spark)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    n_files = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, ids_before in zip(*(batch.column(c).to_pylist() for c in ("path", "before"))):
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    first, n = 0, len(file.keys)
                    while first < n:
                        last = int(np.searchsorted(file.starts, file.starts[first] + 8 * BLOCK_IDS, "right")) - 1
                        last = min(max(last, first + 1), n)
                        ids = file.ids(first, last).astype("<u4")
                        offsets = (file.starts[first:last + 1] - file.starts[first]) * 4
                        column = pa.Array.from_buffers(pa.large_binary(), last - first, [
                            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays([
                            file.keys.slice(first, last - first).combine_chunks(),
                            pa.array(file.starts[first:last] + ids_before, pa.int64()),
                            column.cast(pa.binary())], [key, "start", "ids"])
                        first = last

    return listed.repartition(n_files, "path").mapInArrow(read, f"`{key}` {key_type}, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token files and list, from the files, what each document takes."""
    folder = new_run_dir(spark, "token-files")
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder,
                              tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(files, folder).select(
        "doc_id", "start", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
