"""A sales board that follows the purchase stream: totals and leaders so far, after every ten-second window.

Every batch stores its purchases summed per window, user and product under its
own number, so a replayed batch replaces itself.  The board is worked out from those
sums; a late purchase therefore corrects its own window and all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import checkpoint_root, new_run_dir
from tessera.streaming.landing import feed_stream
from tessera.streaming.purchases import FEED, parse_purchases

MONEY = "decimal(18,2)"
BOARD_SCHEMA = (f"window_start timestamp, n_purchases bigint, revenue {MONEY}, total_purchases bigint, "
                f"total_users bigint, total_revenue {MONEY}, top_product string, top_user string, top_user_revenue {MONEY}")


def window_sums(purchases: DataFrame, period: str = "10 seconds") -> DataFrame:
    """Purchases and revenue per window, user and product."""
    return purchases.groupBy(F.window("received_at", period).start.alias("window_start"), "user", "product").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").cast(MONEY).alias("revenue"))


def _leaders(sums: DataFrame, name: str, amount: str) -> DataFrame:
    """Per window the best running total reached in it, as ``(-total, name)``: the least is the leader.

    Totals never fall, so the leader so far is the least of these up to now.
    """
    so_far = Window.partitionBy(name).orderBy("window_start")
    running = sums.groupBy("window_start", name).agg(F.sum(amount).alias("_a")).select(
        "window_start", F.struct((-F.sum("_a").over(so_far)).alias("total"), F.col(name).alias("name")).alias("lead"))
    return running.groupBy("window_start").agg(F.min("lead").alias(f"_{name}"))


def sales_board(sums: DataFrame) -> DataFrame:
    """The board from :func:`window_sums` (a window's sums may come in several rows): a row per window.

    Users, products and purchases are summed up per window first.  Only those rows, at
    most 8,640 a day, are then read in order of time by one task.
    """
    per_window = sums.groupBy("window_start").agg(F.sum("n").alias("n_purchases"), F.sum("revenue").alias("revenue"))
    newcomers = sums.groupBy("user").agg(F.min("window_start").alias("window_start")).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("_new"))
    windows = (per_window.join(newcomers, "window_start", "left")
               .join(_leaders(sums, "product", "n"), "window_start").join(_leaders(sums, "user", "revenue"), "window_start"))
    so_far = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    user = F.min("_user").over(so_far)
    return windows.select(
        "window_start", "n_purchases", F.col("revenue").cast(MONEY).alias("revenue"),
        F.sum("n_purchases").over(so_far).alias("total_purchases"),
        F.sum(F.coalesce("_new", F.lit(0))).over(so_far).alias("total_users"),
        F.sum("revenue").over(so_far).cast(MONEY).alias("total_revenue"),
        F.min("_product").over(so_far)["name"].alias("top_product"), user["name"].alias("top_user"),
        (-user["total"]).cast(MONEY).alias("top_user_revenue"))


def follow_sales(spark: SparkSession, feed_dir: str, out_dir: str, glob: str = "*.parquet",
                 every: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the board under ``out_dir`` up to date, one batch every ``every``, until the returned query is stopped.

    Started again with the same folders, it goes on where it stopped.  Rows that
    are delivered again (same ``seq``) count once.
    """
    checkpoint = f"{checkpoint_root(spark)}/streams/{out_dir.strip('/').replace('/', '_')}_board"
    feed = feed_stream(spark, feed_dir, glob, max_files_per_trigger).dropDuplicates(["seq"])

    def update(batch: DataFrame, number: int) -> None:
        window_sums(batch).write.mode("overwrite").parquet(f"{out_dir}/sums/batch={number}")
        board = sales_board(batch.sparkSession.read.schema(
            f"window_start timestamp, user string, product string, n bigint, revenue {MONEY}").parquet(f"{out_dir}/sums"))
        board.write.mode("overwrite").parquet(f"{out_dir}/board/batch={number}")

    return (parse_purchases(feed).filter("valid").writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def read_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest board under ``out_dir``; empty before the first batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/board")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # A board counts once it is written whole.
    done = [int(f.getPath().getName().split("=")[1]) for f in (files.listStatus(path) if files.exists(path) else [])
            if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
    if not done:
        return spark.createDataFrame([], BOARD_SCHEMA)
    return spark.read.schema(BOARD_SCHEMA).parquet(f"{out_dir}/board/batch={max(done)}")


def purchase_live_board(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The board once the running stream has taken up everything that is there."""
    folder = folder or new_run_dir(spark, "sales_board")
    query = follow_sales(spark, base_dir, folder, FEED)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_board(spark, folder)
