"""Text statistics against plain counting, trees against a plain walk, and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.llm.quality import (STATISTICS, describe_texts, document_quality, fit_trees, learn_quality,
                                 score_quality)
from tessera.sources.tables import read_table


def test_statistics_of_known_texts(spark):
    texts = ["Go go go on.", None, "", "ÄÖ 12\nÄÖ 12\n$$ x$", " \n\t", "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: dict(zip(STATISTICS, r.statistics)) for r in describe_texts(docs).collect()}
    assert len(found) == len(texts) and all(np.isfinite(list(row.values())).all() for row in found.values())
    words = found[0]
    assert np.isclose(words["word_bytes"], 9 / 4) and np.isclose(words["capital_words"], 1 / 4)
    assert np.isclose(words["same_as_last_word"], 1 / 4) and np.isclose(words["distinct_words"], 3 / 4)
    assert np.isclose(words["commonest_word"], 2 / 4) and np.isclose(words["upper"], 1 / 12)
    assert found[1] == found[2] and not any(found[1].values())
    lines = found[3]
    assert np.isclose(lines["distinct_lines"], 2 / 3) and np.isclose(lines["words_ending_in_symbols"], 2 / 6)
    assert np.isclose(lines["words_without_letters"], 3 / 6) and np.isclose(lines["distinct_pairs"], 4 / 5)


def test_trees_learn_and_walk_like_a_plain_loop():
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(3000, 4)).astype(np.float32)
    rows[:, 3] = draw.integers(0, 3, 3000)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 3] == 1)).astype(float)
    model = fit_trees(rows[:2000], labels[:2000])
    scores = model.score(rows[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.97
    for row, score in zip(rows[2000:2050], scores):
        total = model.base
        for statistic, limit, leaf in zip(model.statistic, model.limit, model.leaf):
            node = 0
            while node < len(limit):
                node = 2 * node + (2 if row[statistic[node]] > limit[node] else 1)
            total += leaf[node - len(limit)]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (None, 1), (2, None)], None)])
def test_few_labels_and_odd_rows(spark, labels, expected):
    docs = spark.createDataFrame([(1, "a text", 0.0), (1, "a text", 0.0), (None, None, 1.0), (3, "", 2.0)],
                                 "doc_id long, text string, score double")
    described = describe_texts(docs)
    model = learn_quality(described, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = score_quality(described, model).collect()
    assert len(found) == 4 and all(0 < r.score < 1 and (expected is None or r.score == expected) for r in found)
    assert score_quality(described.limit(0), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scored = document_quality(spark, tables).filter("held_out").join(read_table(spark, tables, "labels"), "doc_id")
    rows = scored.select("quality", "predicted").collect()
    assert len(rows) > 500 and np.mean([r.quality == r.predicted for r in rows]) > 0.97
