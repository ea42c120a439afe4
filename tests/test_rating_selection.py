"""Choice of the rating model's settings: counts and film means by hand, and what is saved."""

import hashlib
import math
from collections import defaultdict

import pytest

from tessera.plans.films import load_current
from tessera.plans.rating_selection import rating_model_selection


def test_counts_means_and_saved_model(spark, small_dir, scratch):
    row = rating_model_selection(spark, small_dir, scratch, ranks=(3, 2), regularisations=(0.1,)).first()
    parts = defaultdict(list)
    for r in load_current(spark, small_dir).collect():
        unit = int(hashlib.md5(f"42:{r.user_id}:{r.item_id}".encode()).hexdigest()[:8], 16) / 2 ** 32
        parts["train" if unit < 0.8 else "validation" if unit < 0.9 else "test"].append(r)
    users, films = {r.user_id for r in parts["train"]}, defaultdict(list)
    for r in parts["train"]:
        films[r.item_id].append(r.rating)
    scored = {p: [r for r in parts[p] if r.user_id in users and r.item_id in films] for p in ("validation", "test")}
    assert (row.n_train, row.n_validation, row.n_test) == (
        len(parts["train"]), len(scored["validation"]), len(scored["test"]))
    misses = [(r.rating - sum(films[r.item_id]) / len(films[r.item_id])) ** 2 for r in scored["test"]]
    assert row.mean_rmse == pytest.approx(math.sqrt(sum(misses) / len(misses)))
    tried = {r["rank"]: r.validation_rmse for r in spark.read.parquet(f"{scratch}/candidates").collect()}
    assert set(tried) == {2, 3} and row.validation_rmse == min(tried.values()) == tried[row["rank"]]
    assert spark.read.parquet(f"{scratch}/settings").first()["rank"] == row["rank"]
    saved = spark.read.parquet(f"{scratch}/factors").filter("side = 'user'")
    assert saved.count() == len({r.user_id for part in parts.values() for r in part})
    assert len(saved.first().factors) == row["rank"]


def test_without_ratings(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/ratings.parquet").limit(0).write.parquet(f"{scratch}/ratings.parquet")
    row = rating_model_selection(spark, scratch, f"{scratch}/out").first()
    assert row.n_train == row.n_test == 0 and row.validation_rmse is row.test_rmse is row.mean_rmse is None
