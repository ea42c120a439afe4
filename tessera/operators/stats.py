"""Descriptive statistics of columns and of fixed-width array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n (non-null), mean, population deviation, min and max.

    All columns are summarised in a single aggregation pass, then unpivoted.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"),
                 F.stddev_pop(c).alias(f"{c}_sd"), F.min(c).cast("bigint").alias(f"{c}_min"),
                 F.max(c).cast("bigint").alias(f"{c}_max")]
    stats = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {c}_n, {c}_mean, {c}_sd, {c}_min, {c}_max" for c in cols)
    return stats.select(F.expr(f"stack({len(cols)}, {stack}) AS (column, n, mean, stddev, min, max)"))


def vector_summary(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per position ``j`` of an array column (and per ``keys``): mean, min, max,
    sample variance (NULL for one row) and the count of non-zero values.

    Positions are exploded and aggregated with partial aggregation, so each
    task sends one partial row per (keys, j).
    """
    long = df.select(*keys, F.posexplode(col).alias("j", "v"))
    return (long.groupBy(*keys, "j")
            .agg(F.avg("v").alias("mean"), F.min("v").cast("double").alias("min"),
                 F.max("v").cast("double").alias("max"), F.var_samp("v").alias("variance"),
                 F.count_if(F.col("v") != 0).alias("nonzero"))
            .select(*keys, F.col("j").cast("int"), "mean", "min", "max", "variance", "nonzero"))
