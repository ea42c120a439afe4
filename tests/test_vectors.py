"""Vector expressions on array columns."""

from __future__ import annotations

import math

from tessera.functions.vectors import (cosine_similarity, dot, dot_const, euclidean_distance,
                                       nearest_centre, squared_distance, squared_distance_const)
from tessera.operators.gradient import predict_linear


def test_pairwise_expressions(spark):
    df = spark.createDataFrame([([1.0, 2.0, 2.0], [2.0, 0.0, 0.0]), ([0.0, 0.0, 0.0], [1.0, 1.0, 1.0])],
                               "a array<double>, b array<double>")
    rows = df.select(dot("a", "b").alias("d"), squared_distance("a", "b").alias("s"),
                     euclidean_distance("a", "b").alias("e"),
                     cosine_similarity("a", "b").alias("c")).collect()
    assert rows[0].d == 2.0 and rows[0].s == 9.0 and rows[0].e == 3.0
    assert math.isclose(rows[0].c, 2.0 / (3.0 * 2.0))
    assert rows[1].c is None  # a zero vector has no direction


def test_constant_forms_match_pairwise(spark):
    wide = [float(i % 7) for i in range(300)]  # past the unrolling width
    df = spark.createDataFrame([([1.0] * 300,)], "a array<double>")
    row = df.select(dot_const("a", wide).alias("d"), squared_distance_const("a", wide).alias("s"),
                    dot_const("a", [0.0] * 3).alias("z")).first()
    assert row.d == sum(wide) and row.s == sum((1.0 - w) ** 2 for w in wide) and row.z == 0.0
    near = df.select(nearest_centre("a", [[0.0] * 300, [1.0] * 300, [1.0] * 300]).alias("n")).first().n
    assert near.cluster == 1 and near.sq_distance == 0.0


def test_linear_prediction(spark):
    df = spark.createDataFrame([([1.0, -1.0],), ([-1.0, 1.0],)], "features array<double>")
    preds = [r.prediction for r in predict_linear(df, [2.0, 1.0]).collect()]
    assert preds == [1.0, 0.0]
