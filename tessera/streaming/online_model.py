"""A linear model trained online, with its weights stored after every window.

The model takes one gradient step per window of event time, in time order:
``w <- w - step * mean over the window of (w.x - y) x``, from zeros, without
intercept.  A step needs only ``n`` and the triangular factor ``R`` of the window's
rows ``[X y]``, since ``R'R = [X y]'[X y]``.  Factors of parts of a window stack and
reduce to that of all, so executors sum up whatever arrives, late rows included,
and the sums stay in a table.

A step is also an affine map of the weights.  Executors multiply the maps of all
windows of a span; the driver only carries the weights from span to span, and
executors then walk the windows inside.  When rows arrive, the walk starts again
at the first span that they touch, so no earlier weights change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import small_frame
from tessera.session import ship_package
from tessera.sources.kept import BUCKET, KeptTable

#: Seconds of event time whose windows lie together and are walked in one task.
SPAN_SECONDS = 3600

SUMS = "window_start timestamp, n long, factor array<double>"
WEIGHTS = "window_start timestamp, n long, before array<double>, weights array<double>"


def _factor(rows: np.ndarray) -> np.ndarray:
    """The triangular factor: at most as many rows as columns, with the same products."""
    return np.linalg.qr(rows, mode="r") if len(rows) else rows


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    column = column.combine_chunks()
    ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
    values = column.flatten().to_numpy()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def _utc(times: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Times as Spark takes them back; they come in the session's time zone."""
    return times.cast(pa.timestamp("us", "UTC"))


def _sums_columns(windows, n, factors, spans) -> dict:
    return {"window_start": _utc(windows), "n": pa.array(n, pa.int64()),
            "factor": pa.array([f.ravel() for f in factors], pa.list_(pa.float64())), BUCKET: spans}


def window_sums(rows: DataFrame, period: str, dims: int) -> DataFrame:
    """Sums of the labelled ``rows`` of each window; some windows come in several parts.

    Windows that hold only unlabelled rows come too, with ``n`` = 0.
    """
    ship_package(rows.sparkSession)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("features").flatten().to_numpy().reshape(-1, dims)
            y = batch.column("label").to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.diff(batch.column("window_start").cast(pa.int64()).to_numpy(), prepend=-1))
            both, labelled = np.column_stack([x, y]), ~np.isnan(y)
            parts = [both[a:b][labelled[a:b]] for a, b in zip(first, np.append(first[1:], len(y)))]
            yield pa.RecordBatch.from_pydict(_sums_columns(
                batch.column("window_start").take(pa.array(first)), [len(p) for p in parts], map(_factor, parts),
                batch.column(BUCKET).take(pa.array(first))))

    start = F.window("received_at", period).start
    return (rows.select(start.alias("window_start"), "label", "features", span_of(start).alias(BUCKET))
            .sortWithinPartitions("window_start").mapInArrow(sum_up, f"{SUMS}, {BUCKET} int"))


def span_of(window_start: Column) -> Column:
    return F.floor(F.unix_seconds(window_start) / SPAN_SECONDS).cast("int")


def merge_sums(sums: DataFrame, dims: int) -> DataFrame:
    """One row per window."""

    def merge(parts: pa.Table) -> pa.Table:
        stacked = np.concatenate(_lists(parts["factor"])).reshape(-1, dims + 1)
        return pa.table(_sums_columns(parts["window_start"][:1], [sum(parts["n"].to_pylist())], [_factor(stacked)],
                                    parts[BUCKET][:1]))

    return sums.groupBy("window_start").applyInArrow(merge, f"{SUMS}, {BUCKET} int")


class OnlineModel:
    """The stored state of one model: the sums and the weights of every window."""

    def __init__(self, spark: SparkSession, folder: str, dims: int, step: float, period: str):
        self.spark, self.dims, self.step, self.period = spark, dims, step, period
        self.sums = KeptTable(spark, f"{folder}/sums", SUMS)
        self.stored = KeptTable(spark, f"{folder}/weights", WEIGHTS)

    def weights(self) -> DataFrame:
        """Per window its start, ``n``, and the weights ``before`` and after it (``weights``)."""
        return self.stored.read()

    def learn(self, rows: DataFrame, batch: int | None = None) -> None:
        """Take in ``rows`` (received_at, label, features) of any windows, late ones too.

        Null labels teach nothing.  With the number of a stream's ``batch``, a batch
        that was taken in before changes nothing.
        """
        known = self.sums.current()
        if batch is None or batch > known.batch:
            starts = rows.select(span_of(F.window("received_at", self.period).start).alias(BUCKET)).distinct()
            touched = [r[0] for r in starts.collect()]
            if not touched:
                return
            old = self.sums.read(known, touched).withColumn(BUCKET, span_of(F.col("window_start")))
            merged = merge_sums(old.unionByName(window_sums(rows, self.period, self.dims)), self.dims)
            known = self.sums.replace(merged, touched, known, batch)
            self._walk(known.buckets, min(touched), batch)
        elif self.stored.current().batch < batch:
            # The sums were stored, but a stop came before the weights were.
            self._walk(known.buckets, min(known.buckets), batch)

    def _walk(self, held: dict[int, str], first: int, batch: int | None) -> None:
        """Store the weights of all windows from span ``first`` on."""
        version = self.stored.current()
        spans = sorted(b for b in held if b >= first)
        earlier = [b for b in version.buckets if b < first]
        last = (self.stored.read(version, [max(earlier)]).orderBy(F.desc("window_start")).select("weights").first()
                if earlier else None)
        w = np.array(last[0]) if last else np.zeros(self.dims)
        sums = self.sums.read(buckets=spans).withColumn(BUCKET, span_of(F.col("window_start")))
        starts = [(spans[0], w.tolist())]
        if len(spans) > 1:
            maps = sums.filter(F.col(BUCKET) < spans[-1]).groupBy(BUCKET).applyInArrow(
                self._span_map(), f"{BUCKET} int, factor array<double>, shift array<double>").orderBy(BUCKET)
            for (_, factor, shift), following in zip(maps.toLocalIterator(), spans[1:]):
                w = np.array(factor).reshape(self.dims, self.dims) @ w + np.array(shift)
                starts.append((following, w.tolist()))
        begun = sums.join(small_frame(self.spark, starts, f"{BUCKET} int, start array<double>"), BUCKET)
        walked = begun.groupBy(BUCKET).applyInArrow(self._windows(), f"{WEIGHTS}, {BUCKET} int")
        self.stored.replace(walked, spans, version, batch)

    def _span_map(self):
        dims, step = self.dims, self.step

        def combine(windows: pa.Table) -> pa.Table:
            factor, shift = np.eye(dims), np.zeros(dims)
            for _, n, x, y in _in_order(windows, dims):
                if n:
                    factor = factor - step / n * (x.T @ (x @ factor))
                    shift = shift - step / n * (x.T @ (x @ shift - y))
            return pa.table({BUCKET: windows[BUCKET][:1], "factor": [factor.ravel()], "shift": [shift]})

        return combine

    def _windows(self):
        dims, step = self.dims, self.step

        def walk(windows: pa.Table) -> pa.Table:
            w, out = _lists(windows["start"][:1])[0], []
            for start, n, x, y in _in_order(windows, dims):
                after = w - step / n * (x.T @ (x @ w - y)) if n else w
                out.append((start, n, w, after))
                w = after
            starts, n, before, weights = zip(*out)
            return pa.table({"window_start": _utc(pa.array(starts, windows["window_start"].type)), "n": n,
                             "before": list(before), "weights": list(weights), BUCKET: windows[BUCKET]})

        return walk


def _in_order(windows: pa.Table, dims: int) -> Iterator[tuple]:
    """Start, ``n``, and the ``X`` and ``y`` parts of the factor of each window, in time order."""
    windows = windows.sort_by("window_start")
    for start, n, factor in zip(windows["window_start"], windows["n"].to_pylist(), _lists(windows["factor"])):
        factor = factor.reshape(-1, dims + 1)
        yield start, n, factor[:, :dims], factor[:, dims]
