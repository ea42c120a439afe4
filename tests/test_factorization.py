"""Id mapping for ALS and recovery of a planted low-rank matrix."""

from __future__ import annotations

import numpy as np

from tessera.operators.factorization import build_id_map, fit_als


def test_dense_index_for_wide_ids(spark):
    ids = [2**40 + 7 * i for i in range(50)] + [3]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint").repartition(4)
    mapping = build_id_map(df, "user_id")
    assert mapping.table is not None
    rows = mapping.table.collect()
    assert sorted(r.idx for r in rows) == list(range(len(ids)))
    assert sorted(r.id for r in rows) == sorted(ids)
    back = mapping.to_id(mapping.to_index(df, "user_id", "i").select("i"), "i", "uid")
    assert sorted(r.uid for r in back.collect()) == sorted(ids)


def test_small_ids_are_used_directly(spark):
    df = spark.createDataFrame([(1,), (5,)], "item_id bigint")
    assert build_id_map(df, "item_id").table is None


def test_als_recovers_planted_matrix(spark):
    rng = np.random.default_rng(11)
    users, items = rng.normal(size=(30, 2)), rng.normal(size=(20, 2))
    full = users @ items.T
    rows = [(int(2**33 + u), int(i), float(full[u, i])) for u in range(30) for i in range(20)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    model = fit_als(df, "user_id", "item_id", "rating", rank=2, iterations=15, reg=1e-4)
    scored = model.predict(df, "user_id", "item_id").collect()
    err = np.sqrt(np.mean([(r.rating - r.prediction) ** 2 for r in scored]))
    assert len(scored) == 600 and err < 0.05
    recs = model.recommend(3, "user_id", "item_id").collect()
    assert len(recs) == 90 and all(r.user_id >= 2**33 for r in recs)


def test_recommendations_with_wide_item_ids(spark):
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(10, 2)), rng.normal(size=(8, 2))
    full = users @ items.T
    rows = [(int(u), int(2**35 + 3 * i), float(full[u, i])) for u in range(10) for i in range(8)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    model = fit_als(df, "user_id", "item_id", "rating", rank=2, iterations=10, reg=1e-3)
    assert model.items.table is not None
    recs = model.recommend(4, "user_id", "item_id").collect()
    by_user: dict = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows_ in by_user.values():
        rows_.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows_] == [1, 2, 3, 4]
        assert all(r.item_id >= 2**35 for r in rows_)
        assert all((a.score, -a.item_id) >= (b.score, -b.item_id) for a, b in zip(rows_, rows_[1:]))
