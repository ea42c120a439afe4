"""Size checks before broadcasting or pulling a small result to the driver.

A side is broadcast only after counting it against a bound; past the bound
the plain join is kept and adaptive execution chooses the strategy (and
splits skewed partitions).  Values pulled to the driver (dictionaries,
centres, query vectors) are counted first and refused past their bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; at ~100 bytes a row this stays well under
# the default broadcast memory budget of an executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when its counted size is within ``max_rows``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is small by construction, refusing it past ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def restrict_to(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value appears in ``keys``, a top-k result.

    ``keys`` is bounded by construction (the output of a ``limit k``), so
    broadcasting it is safe; the large side is then filtered in its own scan
    instead of being shuffled or broadcast whole.
    """
    return df.join(F.broadcast(keys.select(on).distinct()), on, "left_semi")
