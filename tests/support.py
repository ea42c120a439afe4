"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (1, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9,
                     abs_: float = 1e-9) -> int:
    """Spark rows equal the DuckDB rows as multisets (floats within tolerance); returns the count."""
    cols, expected = duckdb_rows(sql, tables_dir)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, e)), f"{a} != {e}"
    return len(actual)
