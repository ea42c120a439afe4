"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources.tables import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of an undirected graph.

    ``edges`` has the columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node that can be reached.  Each round hangs the
    neighbours of a node under the smallest of them, first the larger ones and
    then the smaller ones, until only stars are left; the number of rounds grows
    with the logarithm of the graph's size.  Loops and repeated edges do no harm.
    """
    spark = edges.sparkSession

    def save(found: DataFrame) -> DataFrame:
        return write_table(found, new_run_dir(spark, "components"))

    def lowest(pairs: DataFrame) -> DataFrame:
        """For each neighbour v of u, the smallest of u and its neighbours."""
        low = save(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("low")))
        return pairs.join(low, "u")

    now = save(edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smaller = lowest(save(larger))
        now = save(smaller.select("v", "low").unionByName(smaller.select(F.col("u").alias("v"), "low"))
                   .filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
