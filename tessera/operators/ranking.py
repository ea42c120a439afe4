"""Top-k overall and per group, with deterministic tie-breaking.

Per-group top-n is ``row_number() <= n`` over a partitioned window, which
Spark plans as a ``WindowGroupLimit`` before the shuffle, so a hot group
ships at most n rows per partition.  Global top-k is ``orderBy().limit()``
(``TakeOrderedAndProject``): each task keeps k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1."""
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows that a single task already holds.
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of a small (already aggregated) result by ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
