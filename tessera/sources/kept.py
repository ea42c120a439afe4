"""Tables that stay and change: a load rewrites only the buckets that it touches.

The folder of such a table holds data folders and one small file per version,
which names the data folder of every bucket.  A change writes its buckets into a
new data folder and then creates the next version's file.  Readers see all of a
change or nothing of it, and of two writers that start from the same version the
second fails instead of undoing the first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

BUCKET = "bucket"

#: Former versions whose data stay, for readers that began before a change.
KEPT_VERSIONS = 2


class ConcurrentChange(RuntimeError):
    """Another writer has changed the table since this one read it."""


@dataclass(frozen=True)
class Version:
    """One state of a table: where each bucket lies, and the last stream batch taken in."""

    number: int = 0
    buckets: dict[int, str] = field(default_factory=dict)
    batch: int = -1


class KeptTable:
    """A table with columns ``schema`` in buckets that its writers choose."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._made: list[tuple[int, str]] = []

    def _at(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        fs, place = self._at(path)
        return [s.getPath().getName() for s in fs.listStatus(place)] if fs.exists(place) else []

    def current(self) -> Version:
        """The newest complete version."""
        numbers = sorted((int(n) for n in self._names(f"{self.path}/versions") if n.isdigit()), reverse=True)
        for number in numbers:
            text = self.spark.read.text(f"{self.path}/versions/{number}", wholetext=True).first()
            if text and text[0].endswith("}\n"):
                found = json.loads(text[0])
                return Version(number, {int(b): p for b, p in found["buckets"].items()}, found["batch"])
        return Version()

    def read(self, version: Version | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of those given."""
        held = (version or self.current()).buckets
        places = [f"{self.path}/data/{held[b]}/{BUCKET}={b}" for b in (held if buckets is None else buckets) if b in held]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*places) if places else self.spark.createDataFrame([], self.schema)

    def notes(self) -> list[dict]:
        """What each change noted about itself, oldest first."""
        folder = f"{self.path}/versions"
        if not self._names(folder):
            return []
        texts = self.spark.read.text(folder, wholetext=True).collect()
        versions = sorted((json.loads(r[0]) for r in texts if r[0].endswith("}\n")), key=lambda v: v["number"])
        return [v["note"] for v in versions if v["note"] is not None]

    def replace(self, rows: DataFrame, buckets: list[int], since: Version, batch: int | None = None,
                note: Callable[[DataFrame], dict] | None = None) -> Version:
        """Put ``rows``, which have a column ``bucket``, in the place of ``buckets``.

        ``since`` is the version that ``rows`` were made from.  ``batch`` notes the
        stream batch that the change takes in, so that a repeated batch can be told.
        ``note`` says, from the written rows, what :meth:`notes` keeps with the change.
        """
        folder = uuid.uuid4().hex
        rows.write.partitionBy(BUCKET).parquet(f"{self.path}/data/{folder}")
        written = [int(n.split("=")[1]) for n in self._names(f"{self.path}/data/{folder}") if n.startswith(BUCKET)]
        held = {b: p for b, p in since.buckets.items() if b not in buckets} | dict.fromkeys(written, folder)
        new = Version(since.number + 1, held, since.batch if batch is None else batch)
        noted = note(self.read(Version(0, dict.fromkeys(written, folder)))) if note else None
        text = json.dumps({"number": new.number, "buckets": held, "batch": new.batch, "note": noted}) + "\n"
        fs, place = self._at(f"{self.path}/versions/{new.number}")
        try:
            out = fs.create(place, False)
        except Py4JJavaError as error:
            if fs.exists(place):
                raise ConcurrentChange(f"version {new.number} of {self.path} exists already") from error
            raise
        out.write(bytearray(text.encode()))
        out.close()
        self._made.append((new.number, folder))
        self._drop_old(new)
        return new

    def _drop_old(self, new: Version) -> None:
        """Remove data that this object wrote and that no version of late uses."""
        used = set(new.buckets.values())
        for number, folder in self._made[:]:
            if folder not in used and number <= new.number - KEPT_VERSIONS - 1:
                fs, place = self._at(f"{self.path}/data/{folder}")
                fs.delete(place, True)
                self._made.remove((number, folder))
