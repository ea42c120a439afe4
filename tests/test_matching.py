"""Best matches in blocks agree with scoring every pair, ties by id included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import matching
from tessera.operators.matching import COSINE, DISTANCE, DOT, best_matches


def brute_force(queries, items, k, measure):
    out = []
    for q, v, skip in queries:
        scored = []
        for i, w in items:
            if i in skip:
                continue
            a, b = np.array(v), np.array(w)
            if measure == DISTANCE:
                scored.append((np.sqrt(((a - b) ** 2).sum()), i))
                continue
            norm = np.linalg.norm(a) * np.linalg.norm(b) if measure == COSINE else 1.0
            scored.append((-round(a @ b / norm, 9) if norm else np.inf, i))
        for rank, (s, i) in enumerate(sorted(scored)[:k], 1):
            out.append((q, rank, i, None if s == np.inf else s if measure == DISTANCE else -s))
    return out


@pytest.mark.parametrize("measure", [DOT, COSINE, DISTANCE])
def test_blocks_agree_with_all_pairs(spark, monkeypatch, measure):
    monkeypatch.setattr(matching, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(5)
    # Small whole numbers make many equal scores; one item and one query are all zero.
    items = [(i, [float(v) for v in rng.integers(-2, 3, 3)]) for i in range(30)] + [(99, [0.0] * 3)]
    queries = [(i, [float(v) for v in rng.integers(-2, 3, 3)], [i, 3]) for i in range(20)] + [(50, [0.0] * 3, [])]
    found = best_matches(spark.createDataFrame(queries, "id bigint, vec array<double>, skip array<bigint>"),
                         spark.createDataFrame(items, "id bigint, vec array<double>"), 5, measure)
    rows = sorted(tuple(r) for r in found.collect())
    expected = brute_force(queries, items, 5, measure)
    assert [r[:3] for r in rows] == [e[:3] for e in sorted(expected, key=lambda e: e[:2])]
    for r, e in zip(rows, sorted(expected, key=lambda e: e[:2])):
        assert r[3] is e[3] is None or abs(r[3] - e[3]) < 1e-9


def test_equal_items_go_by_id_and_text_ids_work(spark):
    items = spark.createDataFrame([(f"i{n:02}", [1.0]) for n in range(30)], "id string, vec array<float>")
    user = spark.createDataFrame([(7, [2.0])], "id bigint, vec array<float>")
    assert [r.match for r in best_matches(user, items, 5).orderBy("rank").collect()] == [f"i{n:02}" for n in range(5)]
    assert best_matches(user.limit(0), items, 5).count() == 0
    assert best_matches(user, items.limit(0), 5).count() == 0


def test_short_items_are_not_scored(monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(20_000, 4)) / np.arange(1, 20_001)[:, None]
    q = rng.normal(size=(300, 4))
    scored, goodness = [], matching._goodness
    monkeypatch.setattr(matching, "_goodness", lambda a, b, m: scored.append(len(a) * len(b)) or goodness(a, b, m))
    queries = pa.table({"vec": list(q), "skip": pa.array([[]] * len(q), pa.list_(pa.int64()))})
    _, found, _ = matching._match_blocks(queries, pa.table({"id": np.arange(len(x)), "vec": list(x)}), 5, DOT)
    assert np.concatenate(found).reshape(-1, 5).tolist() == np.argsort(-(q @ x.T), axis=1)[:, :5].tolist()
    assert sum(scored) < len(q) * len(x) / 5
