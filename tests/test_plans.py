"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tessera.plans import corpus, films


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_user_filter_reaches_the_scan(spark, small_dir, static_plans):
    plan = _plan(films.user_rating_history(spark, small_dir, user_id=7))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)" in plan


def test_only_needed_columns_are_read(spark, small_dir, static_plans):
    plan = _plan(corpus.vocabulary(corpus.posts(spark, small_dir)))
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan  # counted map-side before the shuffle


def test_per_group_top_n_is_limited_before_the_shuffle(spark, small_dir, static_plans):
    plan = _plan(corpus.group_top_tokens(spark, small_dir))
    assert "WindowGroupLimit" in plan
