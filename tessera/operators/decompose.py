"""Principal components and singular values of a tall matrix of array rows.

The matrix is ``n x d`` with d fixed (pixels) and n growing with the data.  All
that is needed of it is the triangular factor R of its QR decomposition, since
``R'R = X'X``.  Every task reduces its rows to such a factor, at most d rows high;
factors stack in small groups and reduce again until one is left.  A leading
column of ones makes its first row hold the column means, and the rest the
factor of the centred matrix, so rows are read once and never written centred.
The right singular vectors of that factor are the principal components.  Row
scores are computed back on the executors, so rows never leave their tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import array_sql
from tessera.session import ship_package


def centre(df: DataFrame, col: str, means: np.ndarray, out: str | None = None) -> DataFrame:
    """Subtract the column means from every row of an array column."""
    return df.withColumn(out or col, F.expr(
        f"zip_with({col}, {array_sql(means.tolist())}, (x, m) -> x - m)"))


#: Rows that a task takes before it reduces them, and factors whose rows go to one task.
ROWS_AT_ONCE, FAN_IN = 2048, 8
#: Rows that leave a task in one batch.
ROWS_OUT = 256


def _reduced(stacked: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(stacked), mode="r")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _array_column(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the triangular factor of all rows of a task."""
    waiting, rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            # A copy, so that the batch can go.
            waiting.append(_matrix(batch.column(0).slice(start, ROWS_AT_ONCE)).copy())
            rows += len(waiting[-1])
            if rows >= ROWS_AT_ONCE:
                waiting, rows = [_reduced(waiting)], 0
    if waiting:
        factor = _reduced(waiting)
        for start in range(0, len(factor), ROWS_OUT):
            yield pa.RecordBatch.from_arrays([_array_column(factor[start:start + ROWS_OUT])], ["x"])


def centred_factor(df: DataFrame, col: str) -> tuple[np.ndarray, np.ndarray]:
    """Column means of the array rows, and the triangular factor of the centred matrix.

    A factor is itself a small matrix with the same products, so its rows travel and
    are reduced like those of the data; a task never holds more than one factor and
    the rows that it takes next.
    """
    ship_package(df.sparkSession)
    source = df.select(F.concat(F.array(F.lit(1.0)), F.col(col)).alias("x"))
    factors, left = source.mapInArrow(_reduce_rows, "x array<double>"), source.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // FAN_IN)
        factors = factors.repartition(left).mapInArrow(_reduce_rows, "x array<double>")
    found = factors.toArrow()
    if not found.num_rows:
        raise ValueError("empty matrix")
    factor = _reduced([_matrix(found["x"].combine_chunks())])
    centred = factor[1:, 1:]
    # The first column holds the root of the number of rows; as many rows, up to the width, are returned.
    missing = min(round(factor[0, 0] ** 2), centred.shape[1]) - len(centred)
    return factor[0, 1:] / factor[0, 0], np.vstack([centred, np.zeros((max(0, missing), centred.shape[1]))])


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (lowest index on ties) is positive."""
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def singular_values(factor: np.ndarray, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Singular values (descending) and unit right singular vectors, one per column, of a factor.

    There are as many as the factor has rows, but at least ``least``, with zero values beyond the rank.
    """
    width = factor.shape[1]
    missing = max(0, min(least, width) - len(factor))
    _, values, vectors = np.linalg.svd(np.vstack([factor, np.zeros((missing, width))]), full_matrices=False)
    return values, vectors.T


def numerical_rank(values: np.ndarray, width: int) -> int:
    """Rank from the singular values, with a tolerance relative to the largest."""
    if values.size == 0 or values[0] <= 0:
        return 0
    return int(np.sum(values > values[0] * np.sqrt(width * np.finfo(np.float64).eps)))


def project(df: DataFrame, col: str, basis: np.ndarray, out: str = "scores",
            keep: tuple[str, ...] = ("path",), scale: np.ndarray | None = None,
            means: np.ndarray | None = None) -> DataFrame:
    """Row scores ``(x - means) . basis[:, j]`` (divided by ``scale[j]`` if given), per Arrow batch."""
    basis = np.asarray(basis, dtype=np.float64)
    divisor = None if scale is None else np.asarray(scale, dtype=np.float64)
    keep = list(keep)

    shift = 0.0 if means is None else means @ basis

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(col).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(basis))
            scores = x @ basis - shift
            if divisor is not None:
                scores = scores / divisor
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), _array_column(scores)], [*keep, out])

    ship_package(df.sparkSession)
    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keep)
    return df.select(*keep, col).mapInArrow(run, f"{schema}, {out} array<double>")


def spark_svd(df: DataFrame, col: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and sign-fixed right singular vectors from ``RowMatrix.computeSVD``.

    The solver makes many passes over the rows, so the converted rows are
    persisted for its duration.  They never pass through Python.
    """
    rows = MLUtils.convertVectorColumnsFromML(df.select(array_to_vector(col).alias("row")), "row")
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        svd = RowMatrix(rows).computeSVD(k, computeU=False)
        return np.asarray(svd.s.toArray()), fix_signs(svd.V.toArray())
    finally:
        rows.unpersist()
