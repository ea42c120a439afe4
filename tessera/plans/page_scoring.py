"""A page classifier for daily use: trained from a text file, saved, and applied to files of new pages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.gradient import (LOGISTIC, load_linear, save_linear, scaled_inputs, train_linear,
                                        with_levels)
from tessera.sources.files import read_lines
from tessera.sources.lines import PAGE_FEATURES, parse_new_page_lines, parse_page_lines


def train_page_model(spark: SparkSession, lines_path: str, folder: str, step: float = 1.0,
                     iterations: int = 10) -> None:
    """Fit logistic regression on category and numbers of the labelled lines and save it under ``folder``.

    Malformed lines go to ``folder/examples/status=quarantine`` with a reason.
    """
    examples = parse_page_lines(read_lines(spark, lines_path)).write(folder, "examples").valid
    leveled, index = with_levels(examples, "category")
    leveled = leveled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inputs = scaled_inputs(leveled, PAGE_FEATURES, index)
        weights = train_linear(leveled, inputs, LOGISTIC, [step], iterations)[step, iterations]
    finally:
        leveled.unpersist()
    save_linear(spark, weights, inputs, f"{folder}/model", index.select("category", "idx"))


def score_new_pages(spark: SparkSession, new_path: str, folder: str, quarantine: str | None = None) -> DataFrame:
    """Score the lines of new pages with the model saved under ``folder``.

    Returns ``line_no``, ``probability`` of label 1 and ``prediction`` (1 if w.x > 0).  A
    category that the model has not seen counts as none of the known ones.
    ``quarantine`` names a folder for malformed lines.
    """
    parsed = parse_new_page_lines(read_lines(spark, new_path))
    if quarantine:
        parsed.rejected.write.parquet(quarantine)
    weights, inputs = load_linear(spark, f"{folder}/model")
    levels = spark.read.parquet(f"{folder}/model/levels").withColumnRenamed("idx", "level")
    margins = parsed.valid.join(levels, "category", "left").select("line_no", F.expr(inputs.margin_sql(weights)).alias("m"))
    return margins.select("line_no", (1 / (1 + F.exp(-F.col("m")))).alias("probability"),
                          F.when(F.col("m") > 0, 1.0).otherwise(0.0).alias("prediction"))
