"""Alternating least squares over 64-bit ids, with factors mapped back.

``pyspark.ml.recommendation.ALS`` takes 32-bit integer ids.  When every id
already fits (checked with one min/max aggregate) ids are cast directly;
otherwise a dense index is built without collecting ids: distinct ids are
tagged with their partition and position, the tagged table is checkpointed
so the numbering is stable, and per-partition offsets (one row per
partition) turn positions into consecutive integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.matching import best_matches
from tessera.session import checkpoint_root

INT_MAX = 2**31 - 1


@dataclass
class IdMap:
    """Mapping between a 64-bit id column and the 32-bit index ALS needs.

    ``table`` is None when ids are used as they are (cast to int).
    """

    table: DataFrame | None

    def to_index(self, df: DataFrame, id_col: str, idx_col: str) -> DataFrame:
        if self.table is None:
            return df.withColumn(idx_col, F.col(id_col).cast("int"))
        t = self.table.withColumnRenamed("id", id_col).withColumnRenamed("idx", idx_col)
        return df.join(t, id_col, "inner")

    def to_id(self, df: DataFrame, idx_col: str, id_col: str) -> DataFrame:
        if self.table is None:
            return df.withColumn(id_col, F.col(idx_col).cast("bigint"))
        t = self.table.withColumnRenamed("id", id_col).withColumnRenamed("idx", idx_col)
        return df.join(t, idx_col, "inner")


def build_id_map(ids: DataFrame, col: str) -> IdMap:
    """An :class:`IdMap` for the distinct values of ``ids[col]``."""
    lo, hi = ids.agg(F.min(col), F.max(col)).first()
    if lo is None or (lo >= 0 and hi <= INT_MAX):
        return IdMap(None)
    checkpoint_root(ids.sparkSession)
    tagged = (ids.select(F.col(col).alias("id")).distinct()
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    sizes = {r["_pid"]: r["n"] for r in
             tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    pids = sorted(sizes)
    starts = [0] + list(accumulate(sizes[p] for p in pids))[:-1]
    if sum(sizes.values()) > INT_MAX:
        raise ValueError("more distinct ids than a 32-bit index can hold")
    offsets = ids.sparkSession.createDataFrame(list(zip(pids, starts)), "_pid int, _start bigint")
    table = (tagged.join(F.broadcast(offsets), "_pid")
             .select("id", (F.col("_start") + F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
                     .cast("int").alias("idx")))
    return IdMap(table.checkpoint(eager=True))


@dataclass
class FactorModel:
    model: ALSModel
    users: IdMap
    items: IdMap

    def user_factors(self) -> DataFrame:
        """``id bigint, factors array<float>`` for every user in the fit."""
        return self.users.to_id(self.model.userFactors, "id", "uid").select(
            F.col("uid").alias("id"), F.col("features").alias("factors"))

    def item_factors(self) -> DataFrame:
        return self.items.to_id(self.model.itemFactors, "id", "iid").select(
            F.col("iid").alias("id"), F.col("features").alias("factors"))

    def factors(self) -> DataFrame:
        """Both sides in long form: ``side, id, factors``."""
        return (self.user_factors().withColumn("side", F.lit("user"))
                .unionByName(self.item_factors().withColumn("side", F.lit("item")))
                .select("side", "id", "factors"))

    def predict(self, pairs: DataFrame, user: str, item: str) -> DataFrame:
        """Add ``prediction`` (factor dot product) to (user, item) pairs."""
        df = self.items.to_index(self.users.to_index(pairs, user, "_u"), item, "_i")
        return self.model.transform(df).drop("_u", "_i")

    def recommend(self, k: int, user: str, item: str) -> DataFrame:
        """Top-k items of every user: ``user, rank, item, score`` (rank 1 best, ties by item id)."""
        return recommend_items(self.user_factors(), self.item_factors(), k, user, item)


def recommend_items(users: DataFrame, items: DataFrame, k: int, user: str, item: str) -> DataFrame:
    """The k items with the highest predicted score for each of the given users.

    Both sides are factor tables (``id, factors``), fitted just now or read back;
    ``users`` may hold a few users only, and may have ``skip``, an array of item
    ids not to recommend.
    """
    found = best_matches(users.withColumnRenamed("factors", "vec"), items.withColumnRenamed("factors", "vec"), k)
    return found.select(F.col("id").alias(user), "rank", F.col("match").alias(item), "score")


def fit_als(interactions: DataFrame, user: str, item: str, rating: str, rank: int,
            iterations: int, reg: float, implicit: bool = False, alpha: float = 1.0,
            seed: int = 42) -> FactorModel:
    """Fit ALS on (user, item, rating) rows with 64-bit ids."""
    checkpoint_root(interactions.sparkSession)  # lets checkpointInterval cut lineage
    users = build_id_map(interactions, user)
    items = build_id_map(interactions, item)
    data = items.to_index(users.to_index(interactions, user, "_u"), item, "_i")
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, implicitPrefs=implicit, alpha=alpha,
              userCol="_u", itemCol="_i", ratingCol=rating, seed=seed,
              coldStartStrategy="nan", checkpointInterval=5)
    model = als.fit(data.select("_u", "_i", F.col(rating).cast("float").alias(rating)))
    return FactorModel(model, users, items)
