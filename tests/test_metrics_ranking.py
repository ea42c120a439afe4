"""Per-class metrics and per-group ranking on tiny tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.metrics import binary_metrics, confusion_matrix, per_class_metrics
from tessera.operators.ranking import top_k, top_n_per_group


def test_per_class_metrics(spark):
    scored = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double")
    rows = {r.label: r for r in per_class_metrics(confusion_matrix(scored)).collect()}
    assert rows[0.0].precision == 1.0 and abs(rows[0.0].recall - 2 / 3) < 1e-12
    assert rows[1.0].precision == 1 / 3 and rows[1.0].recall == 1.0
    assert rows[2.0].precision == 0.0 and rows[2.0].recall == 0.0  # never predicted
    assert all(r.accuracy == 3 / 5 for r in rows.values())


def test_binary_metrics(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0)],
                                   "label double, prediction double")
    m = binary_metrics(scored).first()
    assert m.accuracy == 0.75 and m.auc_roc == 0.75
    assert abs(m.auc_pr - (0.5 * 1.0 + 0.5 * (1.0 + 0.5) / 2)) < 1e-12


def test_top_n_per_group_breaks_ties(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("b", 4, 1)],
                               "g string, id int, v int")
    ranked = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 2).collect()
    assert sorted((r.g, r.rank, r.id) for r in ranked) == [("a", 1, 3), ("a", 2, 1), ("b", 1, 4)]
    top = top_k(df, [F.col("v"), F.col("id")], 2).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 4), (2, 1)]


def test_hash_split_by_weights(spark):
    from tessera.operators.features import hash_split, hash_unit
    df = spark.range(2000).select(F.col("id"), hash_split(F.col("id"), 7, [("a", 6), ("b", 4)]).alias("p"),
                                  hash_unit(F.col("id"), 7).alias("u"))
    rows = df.collect()
    assert all((r.p == "a") == (r.u < 0.6) for r in rows)
    share = sum(r.p == "a" for r in rows) / len(rows)
    assert 0.55 < share < 0.65
