"""Full-batch gradient training and hard-prediction metrics against NumPy."""

from __future__ import annotations

import math

import numpy as np

from tessera.operators.gradient import (HINGE, LOGISTIC, evaluate_linear, scaled_inputs, train_linear,
                                        with_levels)
from tessera.operators.metrics import binary_metric_values


def _numpy_train(x, y, loss, step, iterations, reg=0.0):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        m = x @ w
        if loss == LOGISTIC:
            coef = 1.0 / (1.0 + np.exp(-m)) - y
        else:
            z = 2 * y - 1
            coef = np.where(z * m < 1.0, -z, 0.0)
        g = (coef[:, None] * x).mean(axis=0)
        eta = step / math.sqrt(t)
        w = w * (1 - eta * reg) - eta * g
    return w


def _examples(spark, seed=7, n=60, d=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(scale=0.5, size=n) > 0).astype(float)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(n)],
                               "features array<double>, label double")
    return df, x, y


def test_logistic_and_hinge_match_numpy(spark):
    df, x, y = _examples(spark)
    steps = [0.1, 1.0]
    got = train_linear(df, 4, LOGISTIC, steps, 10, snapshots=(3,))
    for s in steps:
        np.testing.assert_allclose(got[(s, 10)], _numpy_train(x, y, LOGISTIC, s, 10), rtol=1e-10)
        np.testing.assert_allclose(got[(s, 3)], _numpy_train(x, y, LOGISTIC, s, 3), rtol=1e-10)
    hinge = train_linear(df, 4, HINGE, [1.0], 10, reg=0.01)[(1.0, 10)]
    np.testing.assert_allclose(hinge, _numpy_train(x, y, HINGE, 1.0, 10, 0.01), rtol=1e-10)


def test_standardised_category_is_one_number_per_row(spark):
    df, x, y = _examples(spark, n=90)
    names = np.array(["b", "a", "d", "c"])[np.arange(90) % 7 % 4]
    rows = [(x[i].tolist(), float(y[i]), str(names[i])) for i in range(90)]
    leveled, index = with_levels(spark.createDataFrame(rows, "features array<double>, label double, kind string"), "kind")
    inputs = scaled_inputs(leveled, 4, index)
    dense = np.hstack([names[:, None] == np.array(["a", "b", "c", "d"]), x])
    dense = (dense - dense.mean(axis=0)) / dense.std(axis=0, ddof=1)
    w = train_linear(leveled, inputs, LOGISTIC, [1.0], 10)[(1.0, 10)]
    np.testing.assert_allclose(w, _numpy_train(dense, y, LOGISTIC, 1.0, 10), rtol=1e-9)
    found = evaluate_linear(leveled, [w], inputs)[0]["accuracy"]
    assert math.isclose(found, ((dense @ w > 0) == y).mean())


def test_metrics_of_hard_predictions(spark):
    df, x, y = _examples(spark)
    w = _numpy_train(x, y, LOGISTIC, 1.0, 10)
    got = evaluate_linear(df, [w.tolist()])[0]
    pred = (x @ w > 0).astype(float)
    tp = int(((pred == 1) & (y == 1)).sum())
    fp = int(((pred == 1) & (y == 0)).sum())
    tn = int(((pred == 0) & (y == 0)).sum())
    fn = int(((pred == 0) & (y == 1)).sum())
    r, p, b = tp / (tp + fn), tp / (tp + fp), (tp + fn) / len(y)
    assert math.isclose(got["accuracy"], (tp + tn) / len(y))
    assert math.isclose(got["auc_roc"], (tp / (tp + fn) + tn / (tn + fp)) / 2)
    assert math.isclose(got["auc_pr"], r * p + (1 - r) * (p + b) / 2)


def test_zero_denominators_give_null():
    m = binary_metric_values(n=4, tp=0, fp=0, tn=4, fn=0)
    assert m["accuracy"] == 1.0 and m["auc_roc"] is None and m["auc_pr"] is None
