"""Choosing the settings of the film rating model, and the model that then goes into use."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot
from tessera.operators.factorization import FactorModel, fit_als
from tessera.operators.features import three_way_split
from tessera.plans.common import small_frame
from tessera.plans.films import load_current
from tessera.session import new_run_dir
from tessera.sources.tables import write_table

RANKS = (10, 50)
REGULARISATIONS = (0.01, 0.1)
ITERATIONS = 8


def _fit(pairs: DataFrame, rank: int, reg: float) -> FactorModel:
    return fit_als(pairs, "user_id", "item_id", "rating", rank, ITERATIONS, reg)


def root_mean_square(pairs: DataFrame, prediction: Column) -> tuple[int, float | None]:
    """Number of pairs, and the error of a prediction on them; the error of no pairs is None."""
    miss = prediction - F.col("rating")
    n, mse = pairs.agg(F.count(F.lit(1)), F.avg(miss * miss)).first()
    return n, None if mse is None else math.sqrt(mse)


def with_factors(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Pairs whose user and film are both in the model, with ``user_f`` and ``item_f``."""
    for side, factors in (("user", model.user_factors()), ("item", model.item_factors())):
        pairs = pairs.join(factors.select(F.col("id").alias(f"{side}_id"),
                                          F.col("factors").cast("array<double>").alias(f"{side}_f")), f"{side}_id")
    return pairs


def rating_model_selection(spark: SparkSession, base_dir: str, folder: str | None = None,
                           ranks: Sequence[int] = RANKS, regularisations: Sequence[float] = REGULARISATIONS) -> DataFrame:
    """Choose rank and regularisation on validation ratings, measure the winner on test ratings, refit it on all.

    A tenth of the current ratings each is for validation and test.  Pairs with a
    user or film that the training part lacks are not scored.  ``folder`` takes the error of
    every candidate (``candidates``), the winner's ``settings`` and its refitted ``factors``.
    Returns one row, with the error of film means for comparison.
    """
    folder = folder or new_run_dir(spark, "rating_model_selection")
    part = three_way_split(F.concat_ws(":", "user_id", "item_id"))
    pairs = load_current(spark, base_dir).withColumn("part", part).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, validation, test = (pairs.filter(F.col("part") == p) for p in ("train", "validation", "test"))
        candidates = list(itertools.product(sorted(ranks), sorted(regularisations)))
        n_train = train.count()
        errors: list[tuple[int, float | None]] = [(0, None)] * len(candidates)
        n_test, test_rmse, mean_rmse = 0, None, None
        predicted = dot(F.col("user_f"), F.col("item_f"))
        if n_train:
            # Only the winner is measured on test ratings, so its model is kept while others are tried.
            best = None
            for i, settings in enumerate(candidates):
                model = _fit(train, *settings)
                errors[i] = root_mean_square(with_factors(model, validation), predicted)
                if best is None or (errors[i][1] is not None and errors[i][1] < errors[best[0]][1]):
                    best = i, model
            chosen, model = best
            n_test, test_rmse = root_mean_square(with_factors(model, test), predicted)
            means = train.groupBy("item_id").agg(F.avg("rating").alias("mean"))
            known = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(means, "item_id")
            mean_rmse = root_mean_square(known, F.col("mean"))[1]
        else:
            chosen = 0
        rank, reg = candidates[chosen]
        n_validation, validation_rmse = errors[chosen]
        write_table(small_frame(spark, [(*c, *e) for c, e in zip(candidates, errors)],
                                "rank int, regularisation double, n_validation bigint, validation_rmse double"),
                    f"{folder}/candidates")
        write_table(small_frame(spark, [(rank, reg, ITERATIONS)], "rank int, regularisation double, iterations int"),
                    f"{folder}/settings")
        if not pairs.isEmpty():
            write_table(_fit(pairs, rank, reg).factors(), f"{folder}/factors", partition_by=["side"])
    finally:
        pairs.unpersist()
    return small_frame(
        spark, [(rank, reg, validation_rmse, test_rmse, mean_rmse, n_train, n_validation, n_test)],
        "rank int, regularisation double, validation_rmse double, test_rmse double, mean_rmse double, "
        "n_train bigint, n_validation bigint, n_test bigint")
