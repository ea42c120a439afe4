"""Film ratings: ingestion, catalogue genres, explicit ALS and factor clustering.

Inputs: ``ratings`` (user, film, rating, time; dirty), ``films`` (catalogue
with 19 genre flags) and ``genres`` (the flag dictionary).

A pair's *current* rating is its row with the latest ``rated_at`` (NULL
times oldest, ties to the higher rating), rows with a NULL rating ignored.
It is one grouped ``max`` over a (has time, time, rating) struct, which Spark
partially aggregates before the shuffle, so repeated and re-rated pairs
collapse map-side.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot, dot_const_sql
from tessera.operators.clustering import (as_vectors, assign_nearest, centres_frame, centres_of,
                                          fit_best_of)
from tessera.operators.factorization import FactorModel, fit_als, recommend_items
from tessera.operators.features import hash_unit
from tessera.operators.matching import COSINE, best_matches
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.operators.sizing import collect_bounded, restrict_to
from tessera.operators.stats import vector_summary
from tessera.plans.common import small_frame
from tessera.session import new_run_dir
from tessera.sources.kept import BUCKET, KeptTable
from tessera.sources.lines import (parse_film_lines, parse_genre_lines, parse_rating_lines,
                                   validate_ratings)
from tessera.sources.tables import read_table, write_table

MAX_GENRES = 10_000


# ---------------------------------------------------------------- current ratings

def reduce_to_current(rows: DataFrame, *more: Column) -> DataFrame:
    """One row per (user_id, item_id): the latest rating, NULL times oldest, ties to the higher rating."""
    latest = F.max(F.struct(F.col("rated_at").isNotNull().alias("has_time"),
                            F.coalesce(F.col("rated_at"), F.timestamp_seconds(F.lit(0)))
                            .alias("t"),
                            F.col("rating").alias("rating"),
                            F.col("rated_at").alias("rated_at"))).alias("m")
    return (rows.groupBy("user_id", "item_id").agg(latest, *more)
            .withColumns({"rating": F.col("m.rating"), "rated_at": F.col("m.rated_at")}).drop("m"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    return reduce_to_current(ratings.filter(F.col("rating").isNotNull()))


def load_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, base_dir, "ratings"))


#: Columns of the kept table; ``held`` is the rating that the pair had before its bucket's last load, if any.
KEPT_RATINGS = "user_id long, item_id long, rating double, rated_at timestamp, held double"

#: Buckets, by user, of the kept table.  A load rewrites those that hold its users.
RATING_BUCKETS = 16


def merge_ratings(table: KeptTable, incoming: DataFrame, buckets: int = RATING_BUCKETS,
                  note: Callable[[DataFrame], dict] | None = None) -> None:
    """Merge validated rating rows into a kept table; per user and film, the latest wins.

    Merging the same rows again, or loads in another order, gives the same
    ratings.  ``buckets`` must stay the same for a table.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    version = table.current()
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    old = table.read(version, touched).withColumn("held", F.col("rating"))
    both = old.unionByName(incoming.select("user_id", "item_id", "rating", "rated_at"), allowMissingColumns=True)
    merged = reduce_to_current(both, F.max("held").alias("held"))
    table.replace(merged.withColumn(BUCKET, bucket).repartition(BUCKET), touched, version, note=note)


def rating_table(spark: SparkSession, path: str) -> KeptTable:
    """The kept table of current ratings at ``path``, or a new one there."""
    return KeptTable(spark, path, KEPT_RATINGS)


def ingest_ratings(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Validate raw ratings, quarantine bad rows and merge the rest into the table kept in ``folder``.

    Without ``folder``, a new table is begun.
    """
    out = folder or new_run_dir(spark, "ratings")
    parsed = validate_ratings(read_table(spark, base_dir, "ratings"))
    # Both outputs derive from one validated scan: keep it for the two writes.
    parsed.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.rejected.write.mode("append").parquet(f"{out}/quarantine")
        table = rating_table(spark, f"{out}/clean")
        merge_ratings(table, parsed.valid)
        return table.read().drop("held")
    finally:
        parsed.flagged.unpersist()


def load_delivery(table: KeptTable, rows: DataFrame, month: str | None, quarantine: str) -> None:
    """Merge one month's raw ratings and note what that added, changed and rejected."""
    parsed = validate_ratings(rows)
    parsed.rejected.write.mode("overwrite").parquet(f"{quarantine}/{month or 'undated'}")
    counts = parsed.flagged.agg(F.count(F.lit(1)), F.count_if(~F.coalesce("_ok", F.lit(False)))).first()
    pairs = sum(n["n_new"] for n in table.notes())

    def describe(written: DataFrame) -> dict:
        new, changed = written.agg(F.count_if(F.col("held").isNull()), F.count_if(F.col("held") != F.col("rating"))).first()
        return {"month": month, "n_rows": counts[0], "n_rejected": counts[1], "n_new": new, "n_changed": changed,
                "n_pairs": pairs + new}

    merge_ratings(table, parsed.valid, note=describe)


def rating_monthly_loads(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load the ratings month by month into the table kept in ``folder``; one row per load.

    Months are those of UTC; rows without a time are loaded first.  Months that
    the table took in before, as after a stop, are not loaded again.
    """
    out = folder or new_run_dir(spark, "rating_loads")
    table = rating_table(spark, f"{out}/clean")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    raw = read_table(spark, base_dir, "ratings").withColumn("month", F.date_format(F.trunc(day, "month"), "yyyy-MM-dd"))
    deliveries = write_table(raw, f"{new_run_dir(spark, 'rating_deliveries')}/raw", partition_by=["month"])
    deliveries = deliveries.withColumn("month", F.col("month").cast("string"))
    done = {note["month"] for note in table.notes()}
    months = {r[0] for r in deliveries.select("month").distinct().collect()}
    for month in sorted(months - done, key=lambda m: m or ""):
        load_delivery(table, deliveries.filter(F.col("month").eqNullSafe(month)).drop("month"), month, f"{out}/quarantine")
    log = small_frame(spark, table.notes(), "month string, n_rows long, n_rejected long, n_new long, n_changed long, n_pairs long")
    return log.withColumn("month", F.to_date("month"))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stored rating value, NULL included."""
    return read_table(spark, base_dir, "ratings").groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- catalogue and genres

def genre_dictionary(g: DataFrame) -> list[tuple[int, str]]:
    """Valid (idx, name) entries of the genre table, ordered by index then name."""
    g = g.filter(F.col("idx").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))
    rows = collect_bounded(g.select("idx", "name").orderBy("idx", "name"), MAX_GENRES, "genres")
    return [(r[0], r[1]) for r in rows]


def genre_names(flags: Column, dictionary: list[tuple[int, str]]) -> Column:
    """Names of the dictionary entries whose flag is 1, in index order.

    The dictionary is a bounded constant, so decoding is a per-row projection
    with no join or shuffle.
    """
    entries = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(n).alias("name"))
                        for i, n in dictionary]) if dictionary else \
        F.array().cast("array<struct<idx:int,name:string>>")
    hits = F.filter(entries, lambda e: F.coalesce(F.element_at(flags, e["idx"] + 1) == 1,
                                                  F.lit(False)))
    return F.transform(hits, lambda e: e["name"])


def films_with_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    films = read_table(spark, base_dir, "films")
    names = genre_names(F.col("genre_flags"), genre_dictionary(read_table(spark, base_dir, "genres")))
    return films.select("item_id", "title", names.alias("genres"))


def film_catalog_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film with the names of its flagged genres in index order."""
    return films_with_genres(spark, base_dir)


def titles(spark: SparkSession, base_dir: str, only: DataFrame | None = None) -> DataFrame:
    """Film titles; with ``only`` (a bounded top-k result), just the films it names."""
    t = read_table(spark, base_dir, "films").select("item_id", "title")
    return t if only is None else restrict_to(t, only, "item_id")


def user_top_rated_films(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each user's k highest current ratings (ties by film id), with titles."""
    ranked = top_n_per_group(load_current(spark, base_dir), ["user_id"],
                             [F.col("rating").desc(), F.col("item_id")], k)
    return (ranked.join(titles(spark, base_dir), "item_id", "left")
            .select("user_id", F.col("rank").cast("int"), "item_id", "rating", "title"))


def user_rating_history(spark: SparkSession, base_dir: str, user_id: int | None = None) -> DataFrame:
    """All current ratings of one user (default: the smallest user id), newest first."""
    ratings = read_table(spark, base_dir, "ratings")
    if user_id is None:
        user_id = ratings.agg(F.min("user_id")).first()[0]
    mine = current_ratings(ratings.filter(F.col("user_id") == F.lit(user_id)))
    return (mine.join(titles(spark, base_dir), "item_id", "left")
            .select("item_id", "rating", "rated_at", "title")
            .orderBy(F.col("rated_at").desc_nulls_last(), "item_id"))


def genre_rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average current rating, rated pairs and distinct users per genre."""
    films = films_with_genres(spark, base_dir).filter(F.size("genres") > 0)
    rated = load_current(spark, base_dir).join(films, "item_id", "inner")
    per_genre = rated.select("user_id", "rating", F.explode("genres").alias("genre"))
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))


def _cosine_to(vec_col: str, query: list[float]) -> Column:
    qnorm = sum(v * v for v in query) ** 0.5
    norm = F.expr(f"sqrt(aggregate({vec_col}, 0D, (acc, v) -> acc + v * v))")
    dot = F.expr(dot_const_sql(vec_col, query))
    cosine = dot / (norm * F.lit(qnorm if qnorm else 1.0))
    # Rounding can carry a quotient past 1 in the last digit.
    return F.when((norm > 0) & F.lit(qnorm > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def nearest_by_cosine(vectors: DataFrame, query_id: int, k: int) -> DataFrame:
    """Top-k rows of ``(item_id, vec)`` by cosine similarity to ``query_id``'s vector.

    The query vector is one row pulled to the driver; every other row is
    scored by a projection, and only k rows per task survive the top-k.
    """
    rows = collect_bounded(vectors.filter(F.col("item_id") == query_id).select("vec"), 1,
                           "query vector")
    if not rows:
        return vectors.limit(0).select("item_id", F.lit(None).cast("double").alias("similarity"),
                                       F.lit(0).alias("rank"))
    query = [float(v) for v in rows[0][0]]
    scored = (vectors.filter(F.col("item_id") != query_id)
              .select("item_id", _cosine_to("vec", query).alias("similarity")))
    return top_k(scored, [F.col("similarity").desc_nulls_last(), F.col("item_id")], k)


def genre_similar_films(spark: SparkSession, base_dir: str, item_id: int = 1, k: int = 10) -> DataFrame:
    """Films most similar to ``item_id`` by cosine of their genre flag vectors."""
    films = read_table(spark, base_dir, "films")
    vectors = films.select("item_id", F.transform("genre_flags", lambda x: x.cast("double")).alias("vec"))
    top = nearest_by_cosine(vectors, item_id, k)
    return (top.join(titles(spark, base_dir, top), "item_id", "left")
            .select(F.col("rank").cast("int"), "item_id", "title", "similarity"))


# ---------------------------------------------------------------- explicit ALS

def fit_rating_model(spark: SparkSession, base_dir: str, rank: int = 50, iterations: int = 8,
                     reg: float = 0.01) -> tuple[FactorModel, DataFrame]:
    current = load_current(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_als(current, "user_id", "item_id", "rating", rank, iterations, reg)
    return model, current


def explicit_als_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-10 films per user from explicit ALS (rank 50, 8 iterations, reg 0.01), with titles.

    The fitted factors are written next to the recommendations.
    """
    model, current = fit_rating_model(spark, base_dir)
    out = new_run_dir(spark, "explicit_als")
    write_table(model.factors(), f"{out}/factors")
    recs = write_table(model.recommend(k, "user_id", "item_id"), f"{out}/recommendations")
    current.unpersist()
    return (recs.join(titles(spark, base_dir), "item_id", "left")
            .select("user_id", "rank", "item_id", "title", "score"))


def rating_latent_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and film factor vectors of the explicit rating model."""
    model, _ = fit_rating_model(spark, base_dir)
    return model.factors()


def similar_films_by_factors(spark: SparkSession, base_dir: str, item_id: int = 1,
                             k: int = 10) -> DataFrame:
    """Films nearest to ``item_id`` by cosine similarity of learned factors."""
    model, _ = fit_rating_model(spark, base_dir)
    vectors = model.item_factors().select(
        F.col("id").alias("item_id"),
        F.transform("factors", lambda x: x.cast("double")).alias("vec"))
    top = nearest_by_cosine(vectors, item_id, k)
    return (top.join(titles(spark, base_dir, top), "item_id", "left")
            .select(F.col("rank").cast("int"), "item_id", "title", "similarity"))


def rating_model_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE and RMSE of the explicit model on its own training pairs."""
    model, current = fit_rating_model(spark, base_dir)
    scored = model.predict(current, "user_id", "item_id").filter(~F.isnan("prediction"))
    n_pairs, mse = scored.agg(F.count(F.lit(1)),
                              F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()
    current.unpersist()
    return small_frame(spark, [(n_pairs, mse, math.sqrt(mse) if mse is not None else None)],
                       "n_pairs bigint, mse double, rmse double")


def rating_holdout_error(spark: SparkSession, base_dir: str, train_share: float = 0.8,
                         seed: int = 42) -> DataFrame:
    """Error of the explicit model on a seeded fifth of the current ratings that it has not seen.

    Pairs whose user or film has no rating in the fitted part cannot be scored
    and count only in ``n_holdout``.
    """
    unit = hash_unit(F.concat_ws(":", "user_id", "item_id"), seed)
    pairs = load_current(spark, base_dir).withColumn("fitted", unit < train_share).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        train, held_out = pairs.filter("fitted"), pairs.filter("NOT fitted")
        n_train, n_holdout = train.count(), held_out.count()
        n_scored, mse = 0, None
        if n_train:
            model = fit_als(train, "user_id", "item_id", "rating", 50, 8, 0.01)

            def side(factors: DataFrame, key: str) -> DataFrame:
                return factors.select(F.col("id").alias(key), F.col("factors").cast("array<double>").alias(f"{key}_f"))

            scored = (held_out.join(side(model.user_factors(), "user_id"), "user_id")
                      .join(side(model.item_factors(), "item_id"), "item_id"))
            miss = dot(F.col("user_id_f"), F.col("item_id_f")) - F.col("rating")
            n_scored, mse = scored.agg(F.count(F.lit(1)), F.avg(miss * miss)).first()
    finally:
        pairs.unpersist()
    return small_frame(spark, [(n_train, n_holdout, n_scored, mse, None if mse is None else math.sqrt(mse))],
                       "n_train bigint, n_holdout bigint, n_scored bigint, mse double, rmse double")


def save_rating_model(spark: SparkSession, base_dir: str, folder: str) -> str:
    """Fit the explicit model on all current ratings and write its factors to ``folder``."""
    model, current = fit_rating_model(spark, base_dir)
    write_table(model.factors(), folder, partition_by=["side"])
    current.unpersist()
    return folder


def saved_factors(spark: SparkSession, folder: str, side: str) -> DataFrame:
    return spark.read.parquet(folder).filter(F.col("side") == side).select("id", "factors")


def recommend_for_users(spark: SparkSession, base_dir: str, model_dir: str, user_ids: list[int],
                        k: int = 10) -> DataFrame:
    """The k best films for each listed user from a saved model, without fitting anything.

    A user listed twice counts once; one without a current rating gets no row.
    """
    listed = spark.createDataFrame([(u,) for u in sorted(set(user_ids))], "id bigint")
    users = restrict_to(saved_factors(spark, model_dir, "user"), listed, "id")
    recs = recommend_items(users, saved_factors(spark, model_dir, "item"), k, "user_id", "item_id")
    return (recs.join(titles(spark, base_dir), "item_id", "left")
            .select("user_id", "rank", "item_id", "title", "score"))


def film_recommendations_for_users(spark: SparkSession, base_dir: str, user_ids: list[int] | None = None,
                                   k: int = 10) -> DataFrame:
    """Fit and save the explicit model, then serve the given users (default: the smallest id) from it."""
    if user_ids is None:
        smallest = read_table(spark, base_dir, "ratings").agg(F.min("user_id")).first()[0]
        user_ids = [] if smallest is None else [smallest]
    model_dir = save_rating_model(spark, base_dir, f"{new_run_dir(spark, 'rating_model')}/factors")
    return recommend_for_users(spark, base_dir, model_dir, user_ids, k)


def related_films(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every rated film, itself and the k - 1 nearest others by cosine of learned factors; written."""
    run = new_run_dir(spark, "related_films")
    films = saved_factors(spark, save_rating_model(spark, base_dir, f"{run}/factors"), "item") \
        .withColumnRenamed("factors", "vec")
    others = best_matches(films.withColumn("skip", F.array("id")), films, k - 1, COSINE)
    has_direction = F.exists("vec", lambda x: x != 0)
    itself = films.select("id", F.lit(1).alias("rank"), F.col("id").alias("match"),
                          F.when(has_direction, 1.0).alias("score"))
    related = itself.unionByName(others.withColumn("rank", F.col("rank") + 1)).select(
        F.col("id").alias("item_id"), "rank", F.col("match").alias("similar_id"), F.col("score").alias("similarity"))
    named = related.join(titles(spark, base_dir).withColumnRenamed("item_id", "similar_id"), "similar_id", "left")
    return write_table(named.select("item_id", "rank", "similar_id", "title", "similarity"), f"{run}/related")


# ---------------------------------------------------------------- raw text files

def film_report(spark: SparkSession, ratings_path: str, films_path: str, genres_path: str) -> DataFrame:
    """Genres, rating count and average rating of every film, from the raw text files.

    Lines that do not parse go to a quarantine table for each file.  Repeated
    rating lines each count; ratings of films that are not listed do not.
    """
    run = new_run_dir(spark, "film_report")
    films = parse_film_lines(spark.read.text(films_path)).write(run, "films").valid
    ratings = parse_rating_lines(spark.read.text(ratings_path)).write(run, "ratings").valid
    dictionary = genre_dictionary(parse_genre_lines(spark.read.text(genres_path)))
    totals = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    return films.join(totals, "item_id", "left").select(
        "item_id", "title", genre_names(F.col("genre_flags"), dictionary).alias("genres"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_ratings"), "avg_rating")


# ---------------------------------------------------------------- factor clustering

CLUSTER_SEEDS = (1, 2, 3)


def cluster_factor_sides(spark: SparkSession, base_dir: str, k: int = 5, iterations: int = 10
                         ) -> dict[str, tuple[DataFrame, list[list[float]]]]:
    """Per side ('user', 'item'): rows ``id, cluster, sq_distance`` and the centres.

    Factors come from ALS with rank 50, 7 iterations and reg 0.1; k-means runs
    three seeded times per side and keeps the lowest training cost.
    """
    model, _ = fit_rating_model(spark, base_dir, 50, 7, 0.1)
    out = {}
    for side, factors in (("item", model.item_factors()), ("user", model.user_factors())):
        vecs = factors.select("id", F.transform("factors", lambda x: x.cast("double")).alias("features"))
        vecs = as_vectors(vecs).persist(StorageLevel.MEMORY_AND_DISK)
        best = fit_best_of(vecs, k, iterations, CLUSTER_SEEDS)
        centres = centres_of(best)
        out[side] = (assign_nearest(vecs, centres), centres)
    return out


def film_factor_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every rated film and user by k-means on ALS factors; centres are written."""
    sides = cluster_factor_sides(spark, base_dir)
    run = new_run_dir(spark, "film_factor_clusters")
    parts = []
    for side, (assigned, centres) in sides.items():
        write_table(centres_frame(spark, centres), f"{run}/centres_{side}")
        parts.append(assigned.select(F.lit(side).alias("side"), "id", "cluster",
                                     F.col("sq_distance").alias("distance")))
    return parts[0].unionByName(parts[1])


def film_cluster_exemplars(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n catalogued films closest to each film-factor centre, with title and genres."""
    assigned, _ = cluster_factor_sides(spark, base_dir)["item"]
    films = films_with_genres(spark, base_dir)
    joined = assigned.select(F.col("id").alias("item_id"), "cluster", "sq_distance") \
        .join(films, "item_id", "inner")
    ranked = top_n_per_group(joined, ["cluster"], [F.col("sq_distance"), F.col("item_id")], n)
    return ranked.select("cluster", F.col("rank").cast("int"), "item_id", "title", "genres",
                         F.col("sq_distance").alias("distance"))


HOLDOUT_KS = (2, 3, 4, 5, 10, 20)


def film_k_holdout_sweep(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = HOLDOUT_KS,
                         train_share: float = 0.6, seed: int = 123, parallel: int = 4) -> DataFrame:
    """Held-out k-means cost on film and user factors for each k.

    Ids are split 60/40 by a seeded hash; k-means (10 iterations, best of
    three seeds) fits on the 60% and the within-cluster sum of squared
    distances is measured on the other 40%.
    """
    model, _ = fit_rating_model(spark, base_dir, 50, 7, 0.1)
    tasks = []
    for side, factors in (("item", model.item_factors()), ("user", model.user_factors())):
        vecs = factors.select("id", F.transform("factors", lambda x: x.cast("double")).alias("features"))
        vecs = as_vectors(vecs).withColumn("_u", hash_unit(F.col("id"), seed))
        train = vecs.filter(F.col("_u") < train_share).persist(StorageLevel.MEMORY_AND_DISK)
        test = vecs.filter(F.col("_u") >= train_share).persist(StorageLevel.MEMORY_AND_DISK)
        n_train, n_test = train.count(), test.count()
        tasks += [(side, k, train, test, n_train, n_test) for k in ks]

    def run(task):
        side, k, train, test, n_train, n_test = task
        if n_train < k:
            return side, k, n_train, n_test, None
        centres = centres_of(fit_best_of(train, k, 10, CLUSTER_SEEDS))
        cost = assign_nearest(test, centres).agg(F.sum("sq_distance")).first()[0]
        return (side, k, n_train, n_test, cost)

    # The fits are independent jobs over cached inputs; a few driver threads
    # let the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(run, tasks))
    return small_frame(spark, rows, "side string, k int, n_train bigint, n_holdout bigint, "
                                    "holdout_cost double")


def film_factor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per side and factor dimension: mean, min, max, sample variance, non-zero count."""
    model, _ = fit_rating_model(spark, base_dir, 50, 7, 0.1)
    return vector_summary(model.factors(), "factors", keys=["side"])



# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same results as plain SQL over ``ratings``, ``films`` and ``genres``,
# used by the tests as an independent check of the DataFrame plans above.

_CURRENT_RATINGS_SQL = """
WITH current AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL)
  WHERE rn = 1),
dictionary AS (
  SELECT idx, name FROM genres WHERE idx IS NOT NULL AND name IS NOT NULL AND name <> ''),
film_genres AS (
  SELECT f.item_id, f.title,
         coalesce((SELECT list(d.name ORDER BY d.idx, d.name) FROM dictionary d
                   WHERE f.genre_flags[d.idx + 1] = 1), []::VARCHAR[]) AS genres
  FROM films f)"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

CLEAN_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at AT TIME ZONE 'UTC' AS rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE rating IN (1, 2, 3, 4, 5))
WHERE rn = 1"""

FILM_GENRES_SQL = _CURRENT_RATINGS_SQL + "\nSELECT item_id, title, genres FROM film_genres"

USER_TOP_RATED_SQL = _CURRENT_RATINGS_SQL + """,
ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id)
                       AS INTEGER) AS rank, item_id, rating
  FROM current)
SELECT r.user_id, r.rank, r.item_id, r.rating, f.title
FROM ranked r LEFT JOIN films f ON r.item_id = f.item_id WHERE r.rank <= 10"""

USER_RATING_HISTORY_SQL = _CURRENT_RATINGS_SQL + """
SELECT c.item_id, c.rating, c.rated_at AT TIME ZONE 'UTC' AS rated_at, f.title
FROM current c LEFT JOIN films f ON c.item_id = f.item_id
WHERE c.user_id = (SELECT min(user_id) FROM ratings)"""

GENRE_RATING_PROFILE_SQL = _CURRENT_RATINGS_SQL + """,
rated AS (
  SELECT c.user_id, c.rating, unnest(g.genres) AS genre
  FROM current c JOIN film_genres g ON c.item_id = g.item_id)
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM rated GROUP BY genre"""

GENRE_SIMILAR_FILMS_SQL = """
WITH v AS (SELECT item_id, title, CAST(genre_flags AS DOUBLE[]) AS vec FROM films),
q AS (SELECT vec AS qv FROM v WHERE item_id = 1),
s AS (
  SELECT v.item_id, v.title,
         CASE WHEN sqrt(list_sum(list_transform(vec, lambda x: x * x)))
                   * sqrt(list_sum(list_transform(qv, lambda x: x * x))) > 0
              THEN list_sum(list_transform(list_zip(vec, qv), lambda p: p[1] * p[2]))
                   / (sqrt(list_sum(list_transform(vec, lambda x: x * x)))
                      * sqrt(list_sum(list_transform(qv, lambda x: x * x))))
         END AS similarity
  FROM v, q WHERE v.item_id <> 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY similarity DESC NULLS LAST, item_id) AS INTEGER) AS rank,
         item_id, title, similarity FROM s)
SELECT * FROM ranked WHERE rank <= 10"""
