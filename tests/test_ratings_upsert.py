"""The kept ratings table: latest rating wins, loads touch only their buckets, and loading again changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from tessera.plans.films import ingest_ratings, merge_ratings, rating_monthly_loads, rating_table
from tessera.sources.kept import ConcurrentChange
from tessera.sources.lines import validate_ratings

SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
T0 = dt.datetime(2025, 1, 1)


def _rows(df):
    return sorted((tuple(r)[:4] for r in df.collect()), key=str)


def test_latest_wins_and_rerun_is_idempotent(spark, scratch):
    rows = [(1, 10, 3.0, T0), (1, 10, 5.0, T0 + dt.timedelta(days=1)), (1, 10, 5.0, T0 + dt.timedelta(days=1)),
            (1, 11, 2.0, None), (1, 11, 4.0, T0), (2, 10, 1.0, T0), (2, 10, 4.0, T0),
            (2, 12, None, T0), (3, 13, 9.0, T0)]
    valid = validate_ratings(spark.createDataFrame(rows, SCHEMA)).valid
    table = rating_table(spark, os.path.join(scratch, "clean"))
    merge_ratings(table, valid)
    first = _rows(table.read())
    assert first == [(1, 10, 5.0, T0 + dt.timedelta(days=1)), (1, 11, 4.0, T0), (2, 10, 4.0, T0)]
    merge_ratings(table, valid)
    merge_ratings(table, table.read().drop("held"))
    assert _rows(table.read()) == first
    before = table.current().buckets
    merge_ratings(table, spark.createDataFrame([(1, 11, 1.0, T0 + dt.timedelta(days=3))], SCHEMA))
    assert (1, 11, 1.0, T0 + dt.timedelta(days=3)) in _rows(table.read())
    after = table.current().buckets
    assert sum(before[b] != after[b] for b in before) == 1


def test_two_merges_cannot_make_the_same_version(spark, scratch):
    table = rating_table(spark, os.path.join(scratch, "clean"))
    since = table.current()
    rows = spark.createDataFrame([(1, 2, 3.0, T0, None, 0)], "user_id long, item_id long, rating double, "
                                                             "rated_at timestamp, held double, bucket int")
    table.replace(rows, [0], since)
    with pytest.raises(ConcurrentChange):
        rating_table(spark, os.path.join(scratch, "clean")).replace(rows, [0], since)
    assert table.read().count() == 1


def test_monthly_loads_end_like_one_load_and_go_on_after_a_stop(spark, small_dir, scratch):
    at_once = _rows(ingest_ratings(spark, small_dir, f"{scratch}/once"))
    assert _rows(ingest_ratings(spark, small_dir, f"{scratch}/once")) == at_once
    # At first, only part of the months has been delivered.
    tables, ratings = f"{scratch}/tables", spark.read.parquet(os.path.join(small_dir, "ratings.parquet"))
    ratings.filter("rated_at is null or rated_at < '2025-06-01'").write.parquet(f"{tables}/ratings.parquet")
    early = rating_monthly_loads(spark, tables, f"{scratch}/monthly").collect()
    shutil.copytree(os.path.dirname(tables) + "/monthly", f"{scratch}/stopped")
    log = rating_monthly_loads(spark, small_dir, f"{scratch}/stopped").collect()
    assert log[:len(early)] == early and len(log) > len(early)
    assert _rows(rating_table(spark, f"{scratch}/stopped/clean").read()) == at_once
    assert sum(r.n_rows for r in log) == ratings.count() and log[-1].n_pairs == len(at_once)
    held: dict = {}
    for entry in log:
        rows = [r for r in ratings.collect() if (r.rated_at and r.rated_at.date().replace(day=1)) == entry.month]
        before = dict(held)
        for r in rows:
            if r.rating in (1, 2, 3, 4, 5):
                held[r.user_id, r.item_id] = max(held.get((r.user_id, r.item_id), (dt.datetime.min, 0)),
                                                 (r.rated_at or dt.datetime.min, r.rating))
        assert entry.n_rejected == sum(r.rating not in (1, 2, 3, 4, 5) for r in rows)
        assert entry.n_new == len(held) - len(before)
        assert entry.n_changed == sum(held[k][1] != v[1] for k, v in before.items())
