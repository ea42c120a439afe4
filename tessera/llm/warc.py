"""Web archives (WARC 1.1) with dictionary-compressed records.

Each archive begins with a skippable frame that holds a Zstandard dictionary
built from its own records.  Every record is a frame of its own, compressed with
that dictionary, so a record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table, write_table

#: Magic number of the skippable frame in which readers of .warc.zst files look for a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records of an archive, from its beginning, that its dictionary is built from.
SAMPLE_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = re.compile(rb"<urn:page:(.*)>")


def make_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object,
                revisit: bool, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if key is None else key}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'\s+', '%20', url or '')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archive(target, records: Iterable[bytes]) -> int:
    """Write records to a binary stream; returns their number."""
    records = iter(records)
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        # Parts of even length make a sample that Zstandard accepts from few or very long records.
        parts = [r[i:i + 8192] for r in sample for i in range(0, len(r), 8192)]
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), parts)
        content = dictionary.as_bytes()
    except (zstandard.ZstdError, ValueError):
        dictionary, content = None, b""  # too little text for a dictionary
    target.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    count = 0
    for part in (sample, records):
        for record in part:
            target.write(compressor.compress(record))
            count += 1
    return count


def read_archive(source) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """The records of an archive: header fields in lower case, and the block."""
    if int.from_bytes(source.read(4), "little") != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    content = source.read(int.from_bytes(source.read(4), "little"))
    dictionary = zstandard.ZstdCompressionDict(content) if content else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary)
                               .stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b": ")
            fields[name.lower()] = value
        block = stream.read(int(fields[b"content-length"]))
        stream.read(4)
        yield fields, block


def write_archives(pages: DataFrame, folder: str, payload: str = "html", url: str = "url",
                   key: str = "page_id", least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page; pages with a payload seen before become revisits.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the page with
    the smallest key is stored and the others refer to it.  Null payloads count
    as empty, null URLs too.  Pages without a key are always stored.  Rows that
    repeat key and payload are each written.  Returns the archives: ``path`` and
    ``n_records``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(payload, F.lit(""))
    digests = pages.filter(F.octet_length(body) >= least_revisit_bytes).select(
        F.col(key).alias("_key"), F.unhex(F.sha1(body)).alias("_sha"))
    first = digests.groupBy("_sha").agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    first = write_table(first, new_run_dir(spark, "payload-groups"))
    revisits = digests.join(first, "_sha").filter("_key > _first").select("_key", "_sha", "_first").distinct()
    marked = (pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), body.alias("_body"),
                           F.unhex(F.sha1(body)).alias("_sha"))
              .join(revisits, ["_key", "_sha"], "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.zst"

        def records() -> Iterator[bytes]:
            for batch in batches:
                for name, address, text, sha, refers_to in zip(*(
                        batch.column(c) for c in ("_key", "_url", "_body", "_sha", "_first"))):
                    refers_to = refers_to.as_py()
                    yield make_record(name.as_py(), address.as_py(), text.as_py().encode(),
                                      base64.b32encode(sha.as_py()).decode(), refers_to,
                                      refers_to is not None, date)

        with store.open_output_stream(path, compression=None) as target:
            count = write_archive(target, records())
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    files = marked.mapInArrow(write, "path string, n_records long")
    return write_table(files, f"{folder}/files.parquet", mode="errorifexists")


def read_archives(files: DataFrame, folder: str, key: str = "page_id", key_type: str = "long") -> DataFrame:
    """The records of a list of archives.

    Returns ``key``, ``url``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` (computed anew where the payload is stored),
    ``record_type`` and ``refers_to``.
    """
    spark = files.sparkSession
    ship_package(spark)
    fields = pa.schema([("key", pa.string()), ("url", pa.string()), ("payload", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string())])

    def row(head: dict[bytes, bytes], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        name = _RECORD_ID.fullmatch(head[b"warc-record-id"])[1].decode() or None
        kind = head[b"warc-type"].decode()
        address = head[b"warc-target-uri"].decode()
        if kind == "revisit":
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            return (name, address, None, size, head[b"warc-payload-digest"].decode().removeprefix("sha1:"), kind,
                    _RECORD_ID.fullmatch(head[b"warc-refers-to"])[1].decode())
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return name, address, payload.decode("utf-8", "replace"), len(payload), digest, kind, None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_file(path) as source:
                    rows = []
                    for record in read_archive(source):
                        rows.append(row(*record))
                        if len(rows) == 256:
                            yield _table(rows, fields)
                            rows = []
                    if rows:
                        yield _table(rows, fields)

    n_files = max(1, files.count())
    found = files.select("path").repartition(n_files, "path").mapInArrow(
        read, "key string, url string, payload string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to string")
    return found.select(F.col("key").cast(key_type).alias(key), "url", "payload", "payload_bytes",
                        "payload_digest", "record_type", F.col("refers_to").cast(key_type).alias("refers_to"))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report, from the archives, how each page is stored."""
    folder = new_run_dir(spark, "page-archives")
    files = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to")
