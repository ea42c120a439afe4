"""Online linear regression over a labelled feed, one gradient step per window.

Feed lines are "label TAB x1,...,x100".  Landing (exactly once) keeps one
row per distinct valid ``seq``.  Training walks the 10-second windows of
``received_at`` in time order from zero weights:
``w <- w - step * mean over the window of (w.x - y) x``, no intercept.

The model itself is in :mod:`tessera.streaming.online_model`; the weights after
every window are stored as a table keyed by window start.  Late rows, replays and
restarts lead to the same weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.vectors import dot
from tessera.session import new_run_dir
from tessera.sources.lines import DECIMAL
from tessera.streaming.landing import Landing, await_all, feed_stream, has_parts, land, landing_paths
from tessera.streaming.online_model import OnlineModel

DIMS = 100
STEP = 0.01
PERIOD = "10 seconds"
LABELED_COLUMNS = ["seq", "received_at", "label", "features"]
LABELED_SCHEMA = "seq bigint, received_at timestamp, label double, features array<double>"
MAX_DOUBLE = 1.7976931348623157e308


def _finite(c: Column) -> Column:
    return (c < MAX_DOUBLE) & (c > -MAX_DOUBLE)


def parse_features(feed: DataFrame, dims: int = DIMS) -> DataFrame:
    """Add ``label, features, valid`` to feed rows: one tab, then exactly ``dims`` finite numbers.

    What stands before the tab is the label if it is a finite number, else the label is null.
    """
    parts = F.split(F.col("line"), "\t", -1)
    df = feed.withColumn("_p", parts)
    label_txt = F.trim(F.try_element_at("_p", F.lit(1)))
    feats_txt = F.split(F.try_element_at("_p", F.lit(2)), ",", -1)
    df = df.withColumn("_l", label_txt).withColumn("_x", F.transform(feats_txt, lambda v: F.trim(v)))
    syntax = (F.size("_p") == 2) & (F.size("_x") == dims) & F.forall("_x", lambda v: v.rlike(DECIMAL))
    label = F.when(F.col("_l").rlike(DECIMAL), F.col("_l").try_cast("double"))
    df = df.withColumn("label", F.when(_finite(label), label))
    df = df.withColumn("features", F.when(syntax, F.transform("_x", lambda v: v.try_cast("double"))))
    valid = syntax & F.forall("features", _finite)
    return df.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_p", "_l", "_x")


def parse_labeled(feed: DataFrame, dims: int = DIMS) -> DataFrame:
    """As :func:`parse_features`, but only rows with a label are valid."""
    parsed = parse_features(feed, dims)
    return parsed.withColumn("valid", F.col("valid") & F.col("label").isNotNull())


def land_labeled(spark: SparkSession, feed_dir: str, out_dir: str, glob: str = "*.parquet",
                 checkpoint_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> Landing:
    """Drain the feed folder into the labelled-row table and its quarantine (exactly once)."""
    paths = landing_paths(spark, out_dir, "labeled", checkpoint_dir)
    stream = feed_stream(spark, feed_dir, glob, max_files_per_trigger)
    await_all(land(stream, parse_labeled, F.col("valid"), LABELED_COLUMNS, paths))
    return paths


def labeled_table(spark: SparkSession, landing: Landing) -> DataFrame:
    if not has_parts(spark, landing.path):
        return spark.createDataFrame([], LABELED_SCHEMA)
    return landing.read(spark).select(*LABELED_COLUMNS)


# ---------------------------------------------------------------- training and prediction

def online_model(spark: SparkSession, folder: str, dims: int = DIMS, step: float = STEP,
                 period: str = PERIOD) -> OnlineModel:
    """The model whose sums and weights are stored in ``folder``, or a new one there."""
    return OnlineModel(spark, folder, dims, step, period)


LANDED_SCHEMA = "seq bigint, received_at timestamp, line string, label double, features array<double>"


def follow_training(model: OnlineModel, landing: Landing, checkpoint_dir: str, available_now: bool = False,
                    processing_time: str = "10 seconds") -> StreamingQuery:
    """Train on the landed rows as they come, until the returned query is stopped.

    Every batch leaves the weights of all windows as if their rows had come in
    order.  With ``available_now`` the query takes what is there and ends.  After a
    stop, the same checkpoint goes on where it was.
    """
    spark = model.spark
    rows = landing.stream(spark, LANDED_SCHEMA).select("received_at", "label", "features")
    writer = rows.writeStream.foreachBatch(model.learn).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def score_rows(rows: DataFrame, weights: DataFrame, using: str = "weights", period: str = PERIOD) -> DataFrame:
    """Add ``window_start`` and ``prediction``: w.x with the weights after the row's window, or ``before`` it."""
    tagged = rows.withColumn("window_start", F.window("received_at", period).start)
    joined = tagged.join(weights.select("window_start", F.col(using).alias("_w")), "window_start")
    return joined.withColumn("prediction", dot(F.col("features"), F.col("_w"))).drop("_w")


def trained(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Land the feed and train on all its windows; return (landed rows, stored weights per window)."""
    out = new_run_dir(spark, job)
    rows = labeled_table(spark, land_labeled(spark, base_dir, out, glob=FEED))
    model = online_model(spark, f"{out}/model")
    model.learn(rows)
    return rows, model.weights()


def land_unlabeled_too(spark: SparkSession, feed_dir: str, out_dir: str, glob: str = "*.parquet",
                       checkpoint_dir: str | None = None, available_now: bool = True,
                       processing_time: str = "10 seconds") -> tuple[Landing, list[StreamingQuery]]:
    """Start landing every line with usable features; the label is null where it is not a finite number."""
    paths = landing_paths(spark, out_dir, "usable", checkpoint_dir)
    return paths, land(feed_stream(spark, feed_dir, glob), parse_features, F.col("valid"), LABELED_COLUMNS, paths,
                       available_now, processing_time)


def serve_predictions(landed: DataFrame, model: OnlineModel) -> DataFrame:
    """Each landed row, labelled or not, with what all windows before its own had taught."""
    return score_rows(landed, model.weights(), "before", model.period).select(
        "seq", "received_at", "label", "prediction")


# ---------------------------------------------------------------- registered jobs

FEED = "regression_feed.parquet"


def parse_regression_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the labelled feed: one parsed row per distinct valid seq; bad lines quarantined."""
    landing = land_labeled(spark, base_dir, new_run_dir(spark, "regression_landing"), glob=FEED)
    return labeled_table(spark, landing)


def online_regression_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final weights of the online model, one row per feature index."""
    _, weights = trained(spark, base_dir, "online_weights")
    last = weights.orderBy(F.col("window_start").desc()).limit(1)
    return last.select(F.posexplode("weights").alias("j", "weight")).select(
        F.col("j").cast("int"), "weight")


def online_regression_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid row scored with the weights updated on its own window."""
    rows, weights = trained(spark, base_dir, "online_predictions")
    return score_rows(rows, weights).select("seq", "label", "prediction")


def online_regression_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable row scored with the weights from before its window, learned while the feed is followed."""
    out = new_run_dir(spark, "online_serving")
    landing, queries = land_unlabeled_too(spark, base_dir, out, glob=FEED)
    await_all(queries)
    model = online_model(spark, f"{out}/model")
    await_all([follow_training(model, landing, f"{out}/training", available_now=True)])
    return serve_predictions(labeled_table(spark, landing), model)


def online_regression_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared error of the online predictions per window."""
    rows, weights = trained(spark, base_dir, "online_error")
    scored = score_rows(rows, weights)
    return scored.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias("mse"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABELED_ROWS_SQL = r"""
WITH d AS (SELECT DISTINCT seq, received_at, line FROM regression_feed),
p AS (SELECT seq, received_at, string_split(line, chr(9)) AS parts FROM d),
q AS (
  SELECT seq, received_at, trim(parts[1]) AS l,
         list_transform(string_split(parts[2], ','), lambda v: trim(v)) AS x
  FROM p WHERE len(parts) = 2),
r AS (
  SELECT seq, received_at, TRY_CAST(l AS DOUBLE) AS label,
         list_transform(x, lambda v: TRY_CAST(v AS DOUBLE)) AS features, l, x
  FROM q
  WHERE regexp_full_match(l, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND len(x) = 100
    AND list_bool_and(list_transform(x, lambda v: regexp_full_match(
          v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))))
SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at, label, features FROM r
WHERE isfinite(label) AND list_bool_and(list_transform(features, lambda v: isfinite(v)))"""
