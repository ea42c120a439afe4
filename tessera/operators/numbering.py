"""Numbers for all rows of a large table in sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources.tables import write_table

#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
_ROW_BITS = 33


def number_in_order(df: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ascending ``order``.

    Rows are dealt to partitions by ranges and sorted there.  A row's number is its
    place in its partition plus the sizes of the partitions before, so only those
    sizes meet in one task.  The sorted rows are stored once, since a second
    sort could cut the ranges elsewhere.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = write_table(ranged.withColumn("_at", F.monotonically_increasing_id()),
                         f"{new_run_dir(df.sparkSession, 'numbering')}/sorted")
    part = F.shiftright("_at", _ROW_BITS)
    place = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (stored.withColumn("_part", part).join(starts, "_part")
            .withColumn(name, F.col("_before") + place).drop("_at", "_part", "_before"))
