"""Alarms for unusual network connections: learned from a file of known traffic, raised in files of new traffic."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.clustering import as_vectors, assign_nearest, centres_frame, centres_of, fit_kmeans
from tessera.operators.features import column_moments, standardize_by
from tessera.operators.numbering import number_in_order
from tessera.plans.common import small_frame
from tessera.sources.files import read_lines
from tessera.sources.lines import CONN_FEATURES, parse_connection_lines
from tessera.sources.tables import write_table

NORMAL = "normal."


def learn_traffic(spark: SparkSession, lines_path: str, folder: str, k: int = 40, iterations: int = 20,
                  exceeding: float = 0.01, seed: int = 42) -> DataFrame:
    """Learn from the records labelled normal how far from usual traffic a connection may lie.

    Features are standardised by the normal records, which are then clustered.  The
    threshold is the smallest distance to the nearest centre that at most the share
    ``exceeding`` of them exceed.  Under ``folder`` lie the parsed ``known`` records with a
    quarantine, and the model: ``centres``, ``scaling`` and ``threshold``.  Returns the known records.
    """
    known = parse_connection_lines(read_lines(spark, lines_path)).write(folder, "known").valid
    normal = known.filter(F.col("label") == NORMAL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = normal.count()
        if not n:
            raise ValueError(f"no connection labelled {NORMAL!r} to learn from in {lines_path}")
        means, deviations = column_moments(normal, "features", CONN_FEATURES)
        # A constant feature is only moved to its mean, so that another value still counts.
        deviations = [d or 1.0 for d in deviations]
        scaled = as_vectors(standardize_by(normal, "features", means, deviations))
        write_table(centres_frame(spark, centres_of(fit_kmeans(scaled, k, iterations, seed))), f"{folder}/centres")
        write_table(small_frame(spark, list(zip(range(CONN_FEATURES), means, deviations)),
                                "feature int, mean double, deviation double"), f"{folder}/scaling")
        ordered = number_in_order(traffic_distances(spark, normal, folder).select("distance"), "distance", name="place")
        at = n - math.floor(n * exceeding) - 1
        write_table(ordered.filter(F.col("place") == at).select(F.col("distance").alias("threshold")),
                    f"{folder}/threshold")
    finally:
        normal.unpersist()
    return known


def traffic_distances(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Add the ``distance`` of each record to the nearest centre of the model under ``folder``."""
    scaling = spark.read.parquet(f"{folder}/scaling").orderBy("feature").collect()
    centres = [r.centre for r in spark.read.parquet(f"{folder}/centres").orderBy("cluster").collect()]
    scaled = standardize_by(records, "features", [r["mean"] for r in scaling], [r.deviation for r in scaling])
    return assign_nearest(scaled, centres).withColumn("distance", F.sqrt("sq_distance")).drop("sq_distance")


def judge_traffic(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Add ``distance`` and ``alarm``, which is true beyond the threshold of the model under ``folder``."""
    threshold = spark.read.parquet(f"{folder}/threshold").first().threshold
    return traffic_distances(spark, records, folder).withColumn("alarm", F.col("distance") > threshold)


def raise_alarms(spark: SparkSession, new_path: str, folder: str, out: str) -> DataFrame:
    """Judge a file of new connections; ``out`` takes them with a quarantine, and the alarms with their distances."""
    new = parse_connection_lines(read_lines(spark, new_path)).write(out, "new").valid
    judged = judge_traffic(spark, new, folder)
    write_table(judged.filter("alarm").select("line_no", "label", "cluster", "distance"), f"{out}/alarms")
    return judged


def traffic_alarm_report(spark: SparkSession, known_path: str, new_path: str, folder: str) -> DataFrame:
    """Records and alarms per label, for the known traffic and for the new: ``part, label, n, n_alarms``."""
    known = judge_traffic(spark, learn_traffic(spark, known_path, f"{folder}/model"), f"{folder}/model")
    new = raise_alarms(spark, new_path, f"{folder}/model", folder)
    both = known.withColumn("part", F.lit("known")).unionByName(new.withColumn("part", F.lit("new")))
    return both.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n"), F.count_if("alarm").alias("n_alarms"))
