"""Loading the input tables and writing job outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading the written files back cuts the lineage, so later stages (and a
    driver that collects the result) never recompute the upstream plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as headerless delimited text (one line per row)."""
    df.write.mode("overwrite").option("sep", sep).option("header", "false").csv(path)


STATUS = "status"


@dataclass
class Parsed:
    """A parse result: the rows that passed validation and those that did not.

    When built by a parser, ``flagged`` is the single parsed frame both parts
    come from (``_ok`` marks valid rows) and the two column lists say what
    each part keeps; :meth:`write` then scans the input once.
    """

    valid: DataFrame
    rejected: DataFrame
    flagged: DataFrame | None = None
    valid_cols: list | None = None
    rejected_cols: list | None = None

    def write(self, out_dir: str, name: str) -> "Parsed":
        """Write both parts as one table ``out_dir/name`` partitioned by ``status``.

        ``status=valid`` holds the parsed rows, ``status=quarantine`` the
        rejected lines with their reason.  Returns the parts read back.
        """
        path = f"{out_dir}/{name}"
        if self.flagged is None:
            both = (self.valid.withColumn(STATUS, F.lit("valid"))
                    .unionByName(self.rejected.withColumn(STATUS, F.lit("quarantine")),
                                 allowMissingColumns=True))
            valid_names, rejected_names = self.valid.columns, self.rejected.columns
        else:
            ok = F.col("_ok")
            valid_names = [self.flagged.select(c).columns[0] for c in self.valid_cols]
            rejected_names = [self.flagged.select(c).columns[0] for c in self.rejected_cols]
            by_name: dict = {}
            for c, n in zip(self.valid_cols, valid_names):
                by_name[n] = [c, None]
            for c, n in zip(self.rejected_cols, rejected_names):
                by_name.setdefault(n, [None, None])[1] = c
            cols = []
            for n, (v, r) in by_name.items():
                if v is not None and r is not None:
                    cols.append(F.when(ok, v).otherwise(r).alias(n))
                elif v is not None:
                    cols.append(F.when(ok, v).alias(n))
                else:
                    cols.append(F.when(~ok, r).alias(n))
            both = self.flagged.select(*cols, F.when(ok, F.lit("valid"))
                                       .otherwise(F.lit("quarantine")).alias(STATUS))
        both.write.mode("overwrite").partitionBy(STATUS).parquet(path)
        table = both.sparkSession.read.parquet(path)
        return Parsed(table.filter(F.col(STATUS) == "valid").select(*valid_names),
                      table.filter(F.col(STATUS) == "quarantine").select(*rejected_names))
