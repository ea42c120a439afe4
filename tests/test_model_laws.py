"""Model-based jobs at the smallest scale, checked by the properties their results must have."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import cover, faces, films, pages
from tessera.streaming import regression


def _rows(df):
    return df.collect()


def test_page_tree_beats_majority(spark, small_dir):
    m = _rows(pages.page_tree_metrics(spark, small_dir))[0]
    labels = pages.page_examples(spark, small_dir).agg(F.avg("label")).first()[0]
    assert m.accuracy >= max(labels, 1 - labels) - 1e-12


def test_sweeps_have_one_row_per_setting(spark, small_dir):
    steps = _rows(pages.page_step_size_sweep(spark, small_dir))
    assert sorted(r.step for r in steps) == [0.001, 0.01, 0.1, 1.0, 10.0]
    assert all(0.0 <= r.auc_roc <= 1.0 for r in steps)
    comparison = {r.model for r in _rows(pages.page_classifier_comparison(spark, small_dir))}
    assert comparison == {"logistic", "svm", "naive_bayes", "tree"}


def test_cover_tree_laws(spark, small_dir):
    confusion = _rows(cover.cover_tree_confusion(spark, small_dir))
    split = cover.cover_holdout_split(spark, small_dir).filter(F.col("part") == "validation")
    assert sum(r.n for r in confusion) == split.count()
    grid = _rows(cover.cover_tree_grid_search(spark, small_dir))
    assert sorted(r.rank for r in grid) == list(range(1, 13))
    best = min(grid, key=lambda r: r.rank)
    assert best.validation_accuracy == max(r.validation_accuracy for r in grid)
    cat = _rows(cover.cover_categorical_tree(spark, small_dir))[0]
    assert cat.train_accuracy >= cat.validation_accuracy - 0.01


def test_explicit_recommendations(spark, small_dir):
    recs = _rows(films.explicit_als_recommendations(spark, small_dir))
    by_user: dict = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.item_id for r in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    users = films.load_current(spark, small_dir).select("user_id").distinct().count()
    assert len(by_user) == users


def test_factor_tables_and_error(spark, small_dir):
    factors = _rows(films.rating_latent_factors(spark, small_dir))
    current = films.load_current(spark, small_dir)
    assert sum(r.side == "user" for r in factors) == current.select("user_id").distinct().count()
    assert all(len(r.factors) == 50 and not any(math.isnan(v) for v in r.factors) for r in factors)
    err = _rows(films.rating_model_error(spark, small_dir))[0]
    assert err.n_pairs == current.count() and math.isclose(err.rmse ** 2, err.mse)
    similar = _rows(films.similar_films_by_factors(spark, small_dir))
    sims = [r.similarity for r in sorted(similar, key=lambda r: r.rank)]
    assert all(-1 - 1e-9 <= s <= 1 + 1e-9 for s in sims) and sims == sorted(sims, reverse=True)


def test_factor_clusters_are_nearest(spark, small_dir):
    sides = films.cluster_factor_sides(spark, small_dir)
    for assigned, centres in sides.values():
        for r in assigned.collect():
            d = [sum((a - b) ** 2 for a, b in zip(r.features, c)) for c in centres]
            assert r.cluster == min(range(len(d)), key=lambda i: (d[i], i))
    summary = _rows(films.film_factor_summary(spark, small_dir))
    assert len(summary) == 100 and all(r.min <= r.mean + 1e-9 <= r.max + 2e-9 for r in summary)


def test_face_pipeline(spark, small_dir):
    shape = _rows(faces.face_matrix_shape(spark, small_dir))[0]
    total = faces.image_file_inventory(spark, small_dir).agg(F.sum("n_files")).first()[0]
    assert shape.n_cols == 2500 and shape.n_rows + shape.n_skipped == total
    spectrum = [r.value for r in sorted(_rows(faces.face_singular_spectrum(spark, small_dir)),
                                        key=lambda r: r.i)]
    assert spectrum == sorted(spectrum, reverse=True) and len(spectrum) < shape.n_rows
    agreement = _rows(faces.face_pca_svd_agreement(spark, small_dir))[0]
    assert agreement.n_rows == agreement.n_match == shape.n_rows


@pytest.mark.parametrize("job", [regression.online_regression_error])
def test_online_error_per_window(spark, small_dir, job):
    rows = _rows(job(spark, small_dir))
    landed = regression.parse_regression_feed(spark, small_dir).count()
    assert sum(r.n for r in rows) == landed and all(r.mse >= 0 for r in rows)


def test_unknown_query_film_gives_empty_result(spark, small_dir):
    df = films.genre_similar_films(spark, small_dir, item_id=987654321)
    assert df.collect() == [] and df.columns == ["rank", "item_id", "title", "similarity"]


def test_vocabulary_sample_rows_come_from_the_vocabulary(spark, data_root):
    from tessera.plans import corpus
    tables = os.path.join(data_root, "sf0.01")
    vocab = {(r.token, r.n) for r in corpus.vocabulary(corpus.posts(spark, tables)).collect()}
    sample = [(r.token, r.n) for r in corpus.vocabulary_sample(spark, tables).collect()]
    assert 0 < len(sample) <= 100 and set(sample) <= vocab
