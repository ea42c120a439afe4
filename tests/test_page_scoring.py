"""The saved page classifier against NumPy, on files that the test writes."""

from __future__ import annotations

import os

import numpy as np

from tessera.plans.page_scoring import score_new_pages, train_page_model
from tessera.plans.pages import page_examples


def test_new_pages_are_scored_from_the_saved_model(spark, small_dir, scratch):
    lines = spark.read.parquet(os.path.join(small_dir, "page_lines.parquet")).collect()
    lines = [r for r in lines if "\n" not in r.line and "\r" not in r.line]
    new = [r for r in lines if r.line_no % 4 == 0]
    with open(f"{scratch}/known", "w") as out:
        out.writelines(r.line + "\n" for r in lines if r.line_no % 4)
        out.write("a malformed line\n")
    with open(f"{scratch}/new", "w") as out:
        out.writelines(f"{r.line_no}\t" + r.line.rpartition("\t")[0] + "\n" for r in new)
        # Made up: a category that no known page has, and two malformed lines.
        parts = new[0].line.split("\t")[:-1]
        out.write("\t".join(["9000001", *parts[:3], '"never seen"', *parts[4:]]) + "\n12\tshort\n")
        out.write("x" + f"\t{new[0].line.rpartition(chr(9))[0]}\n")
    train_page_model(spark, f"{scratch}/known", f"{scratch}/model")
    scored = score_new_pages(spark, f"{scratch}/new", f"{scratch}/model", f"{scratch}/rejected").collect()
    found = {r.line_no: r for r in scored}
    assert spark.read.parquet(f"{scratch}/rejected").count() == 2

    examples = {r.line_no: r for r in page_examples(spark, small_dir).collect()}
    known = [e for k, e in examples.items() if k % 4 and k in {r.line_no for r in lines}]
    levels = sorted({e.category for e in known})

    def dense(rows: list, categories: list) -> np.ndarray:
        return np.array([[float(c == level) for level in levels] + list(r.features) for r, c in zip(rows, categories)])

    x, y = dense(known, [e.category for e in known]), np.array([e.label for e in known])
    mean, deviation = x.mean(axis=0), x.std(axis=0, ddof=1)
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    x, w = (x - mean) * scale, np.zeros(len(mean))
    for t in range(1, 11):
        w = w - ((1 / (1 + np.exp(-x @ w)) - y)[:, None] * x).mean(axis=0) / np.sqrt(t)
    expected = {r.line_no: examples[r.line_no] for r in new if r.line_no in examples}
    margins = (dense(list(expected.values()), [e.category for e in expected.values()]) - mean) * scale @ w
    assert found.keys() >= expected.keys() and 9000001 in found
    for key, margin in zip(expected, margins):
        assert np.isclose(found[key].probability, 1 / (1 + np.exp(-margin)), rtol=1e-8)
        assert found[key].prediction == float(margin > 0)
    unseen = (dense([examples[new[0].line_no]], ["never seen"]) - mean) * scale @ w
    assert np.isclose(found[9000001].probability, 1 / (1 + np.exp(-unseen[0])), rtol=1e-8)
