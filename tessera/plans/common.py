"""Helpers shared by the job modules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def small_frame(spark: SparkSession, rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    """A DataFrame from a model-sized result computed on the driver (metrics, weights)."""
    return spark.createDataFrame(list(rows), schema)


def parent_folder(path_col: str) -> F.Column:
    """The path segment before the last '/'."""
    return F.regexp_extract(F.col(path_col), r"([^/]*)/[^/]*$", 1)
