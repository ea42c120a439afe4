"""Reports built on fitted models: held-out errors, saved models, matches, decompositions."""

from __future__ import annotations

import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tessera.plans import  cover, faces, films, pages
from tessera.streaming import regression


def test_film_report_reads_raw_files(spark, scratch):
    # Made up for the test: lines with a wrong field count, flag, id or number are deliberate.
    flags = ["0"] * 19
    drama = "|".join(["0", "1"] + flags[2:])
    files = {
        "ratings": ["1\t1\t4.0\t2020", "1\t1\t4.0\t2020", "2\t1\t1\t", "2\t1\t\t", "x\t1\t5\t", "3\t9\t5\t", "3\t2\tNaN\t"],
        "films": [f'1| "A" é |01-Jan-1990|||{drama}', f"2|B||||{'|'.join(flags)}", f"3|C|D||||{drama}",
                  f"x|E||||{drama}", f"4|F||||{'|'.join(['2'] + flags[1:])}"],
        "genres": ["drama|1", "comedy|0", "|", "noise"],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    report = films.film_report(spark, *(os.path.join(scratch, n) for n in ("ratings", "films", "genres")))
    assert sorted(tuple(r) for r in report.collect()) == [(1, ' "A" é ', ["drama"], 3, 3.0), (2, "B", [], 0, None)]


def test_saved_model_serves_given_users(spark, small_dir, scratch):
    model = films.save_rating_model(spark, small_dir, f"{scratch}/factors")
    one = films.recommend_for_users(spark, small_dir, model, [3]).orderBy("rank").collect()
    more = films.recommend_for_users(spark, small_dir, model, [3, 5, 3, -1])
    assert one == more.filter("user_id = 3").orderBy("rank").collect()
    assert {r.user_id for r in more.collect()} == {3, 5}
    assert [r["rank"] for r in one] == list(range(1, 11))
    assert [(-r.score, r.item_id) for r in one] == sorted((-r.score, r.item_id) for r in one)


def test_related_films(spark, small_dir):
    rows = films.related_films(spark, small_dir).collect()
    similar = {(r.item_id, r.similar_id): r.similarity for r in rows}
    rated = films.load_current(spark, small_dir).select("item_id").distinct().count()
    assert len(similar) == len(rows) == rated * min(10, rated)
    assert all((r["rank"] == 1) == (r.item_id == r.similar_id) for r in rows)
    assert all(abs(s - similar[b, a]) < 1e-9 for (a, b), s in similar.items() if (b, a) in similar)


def test_rating_holdout_error(spark, small_dir):
    [r] = films.rating_holdout_error(spark, small_dir).collect()
    assert r.n_train + r.n_holdout == films.load_current(spark, small_dir).count()
    assert 0 < r.n_scored <= r.n_holdout and abs(r.rmse ** 2 - r.mse) < 1e-9


POPULAR_ARTISTS_SQL = """
WITH parts AS (
  SELECT *, CAST('0x' || substr(md5('42:' || user_id || ':' || artist_id), 1, 8) AS BIGINT) / 4294967296.0 < 0.9 AS fitted
  FROM (SELECT user_id, artist_id, sum(play_count) AS plays FROM resolved GROUP BY ALL)),
users AS (SELECT user_id FROM parts GROUP BY user_id HAVING count(DISTINCT fitted) = 2),
popular AS (SELECT artist_id, sum(plays) AS total FROM parts WHERE fitted GROUP BY artist_id),
ranked AS (
  SELECT u.user_id, p.artist_id, row_number() OVER (PARTITION BY u.user_id ORDER BY total DESC, p.artist_id) AS rank
  FROM users u CROSS JOIN popular p
  WHERE NOT EXISTS (FROM parts t WHERE t.fitted AND t.user_id = u.user_id AND t.artist_id = p.artist_id))
SELECT (SELECT count(*) FROM users), (SELECT count(*) FROM parts SEMI JOIN users USING (user_id) WHERE NOT fitted),
       (SELECT count(*) FROM ranked JOIN parts USING (user_id, artist_id) WHERE rank <= 5)"""


def test_holdout_metrics_of_pages(spark, small_dir):
    rows = pages.page_holdout_metrics(spark, small_dir).collect()
    n = pages.page_examples(spark, small_dir).count()
    assert [r.model for r in rows] == ["logistic", "svm", "naive_bayes", "tree"]
    assert all(r.n_train + r.n_holdout == n and 0 <= r.accuracy <= 1 for r in rows)


def test_tree_selection_and_class_metrics(spark, small_dir):
    grid = [("gini", 2, 40), ("entropy", 2, 40), ("gini", 4, 40)]
    [best] = cover.cover_tree_selection(spark, small_dir, grid).collect()
    ranked = cover.cover_tree_grid_search(spark, small_dir, grid).orderBy("rank").first()
    assert (best.impurity, best.depth, best.bins) == (ranked.impurity, ranked.depth, ranked.bins)
    usable = cover.categorical_rows(cover.cover_examples(spark, small_dir)).valid.count()
    assert best.n_train + best.n_validation + best.n_test == usable
    per_class = cover.cover_tree_class_metrics(spark, small_dir).collect()
    confusion = cover.cover_tree_confusion(spark, small_dir).collect()
    right = sum(r.n for r in confusion if r.label == r.prediction) / sum(r.n for r in confusion)
    assert all(abs(r.accuracy - right) < 1e-12 for r in per_class)


def test_film_clusters(spark, small_dir):
    sizes = {r.side: r["count"] for r in films.film_factor_clusters(spark, small_dir).groupBy("side").count().collect()}
    current = films.load_current(spark, small_dir)
    assert sizes == {"item": current.select("item_id").distinct().count(),
                     "user": current.select("user_id").distinct().count()}
    nearest = films.film_cluster_exemplars(spark, small_dir, n=3).orderBy("cluster", "rank").collect()
    assert all(a.cluster < b.cluster or a.distance <= b.distance for a, b in zip(nearest, nearest[1:]))
    sweep = films.film_k_holdout_sweep(spark, small_dir, ks=(2, 10_000)).collect()
    assert {(r.side, r.k, r.holdout_cost is None) for r in sweep} == {
        (side, k, k > 2) for side in ("item", "user") for k in (2, 10_000)}


def test_faces_agree_with_numpy(spark, small_dir):
    pixels = {r.path: r.pixels for r in faces.face_pixel_vectors(spark, small_dir).collect()}
    paths = sorted(pixels)
    x = np.array([pixels[p] for p in paths], float)
    x -= x.mean(axis=0)
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    k = min(10, len(paths) - 1)  # centring takes one dimension
    loadings = np.zeros((2500, 10))
    for r in faces.face_principal_components(spark, small_dir).collect():
        loadings[r.pixel, r.component] = r.loading
    assert np.allclose(np.abs(np.sum(loadings[:, :k].T * vt[:k], axis=1)), 1)
    scores = {r.path: r.scores for r in faces.face_projection(spark, small_dir).collect()}
    assert np.allclose(np.abs([scores[p][:k] for p in paths]), np.abs(u * s)[:, :k], atol=1e-5)
    left = {r.path: r.u for r in faces.face_svd(spark, small_dir).collect()}
    assert np.allclose(np.abs([left[p] for p in paths]), np.abs(u[:, :k]), atol=1e-7)
    points = np.array([scores[p] for p in paths])
    apart = np.linalg.norm(points[:, None] - points[None], axis=2) + np.diag([np.inf] * len(paths))
    for r in faces.face_nearest_match(spark, small_dir).collect():
        row = apart[paths.index(r.path)]
        assert abs(r.distance - row.min()) < 1e-6 and abs(row[paths.index(r.match_path)] - row.min()) < 1e-6


def test_online_predictions_use_the_weights_of_their_window(spark, small_dir):
    rows = {r.seq: r for r in regression.parse_regression_feed(spark, small_dir).collect()}
    predicted = regression.online_regression_predictions(spark, small_dir).collect()
    assert {r.seq for r in predicted} == rows.keys()
    final = [r.weight for r in regression.online_regression_weights(spark, small_dir).orderBy("j").collect()]
    last = max(predicted, key=lambda r: rows[r.seq].received_at)
    assert abs(last.prediction - np.dot(final, rows[last.seq].features)) < 1e-9
