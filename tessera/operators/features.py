"""Feature preparation: category indexes, one-hot blocks, scaling, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import array_sql, double_sql
from tessera.operators.numbering import number_in_order

def category_index(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with their index ``idx`` (code-point order) and row counts ``n``."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return number_in_order(counts, col, name="idx").select(col, F.col("idx").cast("int"), "n")


def one_hot(idx: Column, levels: int) -> Column:
    """1-of-n double array with the one at position ``idx``; no level is dropped."""
    return F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda i: F.when(i == idx, 1.0).otherwise(0.0))


def clip_negatives(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.greatest(x, F.lit(0.0)))


def column_moments(df: DataFrame, col: str, width: int) -> tuple[list[float], list[float]]:
    """Per-position mean and sample standard deviation of a fixed-width array column.

    One aggregation over vectors, whatever their width.  The deviation of fewer than two rows is 0.
    """
    summary = Summarizer.metrics("mean", "std").summary(array_to_vector(F.col(col)))
    row = df.select(summary.alias("s")).first()["s"] if not df.isEmpty() else None
    return (row["mean"].toArray().tolist(), row["std"].toArray().tolist()) if row else ([0.0] * width,) * 2


def standardize(df: DataFrame, col: str, width: int, out: str | None = None) -> DataFrame:
    """Z-score every position of ``col``: subtract the mean, divide by the sample deviation.

    A constant column (deviation 0) becomes 0.
    """
    return standardize_by(df, col, *column_moments(df, col, width), out)


def standardize_by(df: DataFrame, col: str, means: Sequence[float], stds: Sequence[float],
                   out: str | None = None) -> DataFrame:
    """Z-score every position of ``col`` by given means and deviations."""
    divisors = "array(" + ", ".join(double_sql(s) if s else "double(NULL)" for s in stds) + ")"
    return df.withColumn(out or col, F.expr(
        f"zip_with(zip_with({col}, {array_sql(means)}, (x, m) -> x - m), {divisors}, (x, s) -> coalesce(x / s, 0D))"))


def hash_unit(key: Column, seed: int) -> Column:
    """Uniform number in [0, 1) from the first 8 hex digits of md5('seed:key')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def hash_split_at(key: Column, seed: int, bounds: Sequence[tuple[str, float]],
                  rest: str) -> Column:
    """Name of the first part whose upper bound exceeds the key's hash unit, else ``rest``.

    The assignment depends only on the key and the seed, never on how the
    data is partitioned, so reruns and other engines agree.
    """
    u = hash_unit(key, seed)
    expr = None
    for name, bound in bounds:
        expr = (F.when(u < bound, F.lit(name)) if expr is None
                else expr.when(u < bound, F.lit(name)))
    return F.lit(rest) if expr is None else expr.otherwise(F.lit(rest))


def hash_split(key: Column, seed: int, parts: Sequence[tuple[str, float]]) -> Column:
    """Split by named weights (normalised to sum to 1), e.g. ``[("fit", 6), ("holdout", 4)]``."""
    total = float(sum(w for _, w in parts))
    bounds, acc = [], 0.0
    for name, weight in parts[:-1]:
        acc += weight
        bounds.append((name, acc / total))
    return hash_split_at(key, seed, bounds, parts[-1][0])


def three_way_split(key: Column, seed: int = 42, train: float = 0.8,
                    validation: float = 0.9) -> Column:
    """'train' below ``train``, 'validation' below ``validation``, else 'test'."""
    return hash_split_at(key, seed, [("train", train), ("validation", validation)], "test")
