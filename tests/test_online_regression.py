"""Online least squares per ten-second window against a sequential NumPy loop."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tessera.streaming.regression import (labeled_table, land_labeled,
                                          online_model, online_regression_weights)

START = dt.datetime(2026, 3, 2)
SCHEMA = "received_at timestamp, label double, features array<double>"


def plain_weights(rows: list[tuple], dims: int, step: float) -> dict:
    """Weights before and after every window, row by row."""
    windows: dict = {}
    for at, label, x in rows:
        windows.setdefault(at.replace(microsecond=0, second=at.second // 10 * 10), []).append((label, x))
    w, found = np.zeros(dims), {}
    for start in sorted(windows):
        known = [(y, np.array(x)) for y, x in windows[start] if y is not None]
        change = sum(((x @ w - y) * x for y, x in known), np.zeros(dims))
        before, w = w, w - step * change / max(1, len(known))
        found[start] = (before, w)
    return found


def assert_same_weights(model, expected: dict) -> None:
    found = {r.window_start: (r.before, r.weights) for r in model.weights().collect()}
    assert found.keys() == expected.keys()
    for start, both in expected.items():
        np.testing.assert_allclose(found[start], both, rtol=1e-8, atol=1e-11)


def made_up_rows(dims: int = 5) -> list[tuple]:
    """Windows with fewer and more rows than features, over five hours, one without labels."""
    draw, rows = np.random.default_rng(3), []
    for b, size in enumerate([1, 3, 12, 2, 30, 4, 1, 9]):
        for i in range(size):
            x = draw.normal(size=dims)
            label = None if b == 5 or i == 8 else float(x @ np.arange(1, dims + 1) + 0.5)
            rows.append((START + dt.timedelta(seconds=2500 * b // 10 * 10 + i % 10), label, x.tolist()))
    return rows


def test_weights_of_all_windows(spark, scratch):
    rows = made_up_rows()
    model = online_model(spark, f"{scratch}/model", dims=5, step=0.05)
    model.learn(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert_same_weights(model, plain_weights(rows, 5, 0.05))


def test_late_rows_change_only_later_windows_and_replays_nothing(spark, scratch):
    rows = made_up_rows()
    model = online_model(spark, f"{scratch}/model", dims=5, step=0.05)
    late, early = rows[5:9], rows[:5] + rows[9:]
    model.learn(spark.createDataFrame(early, SCHEMA), 0)
    first = {r.window_start: r.weights for r in model.weights().collect()}
    model.learn(spark.createDataFrame(late, SCHEMA), 1)
    again = online_model(spark, f"{scratch}/model", dims=5, step=0.05)
    again.learn(spark.createDataFrame(late, SCHEMA), 1)
    assert_same_weights(again, plain_weights(rows, 5, 0.05))
    second = {r.window_start: r.weights for r in again.weights().collect()}
    assert all(second[start] == w for start, w in first.items() if start < late[0][0].replace(second=0))
    again.learn(spark.createDataFrame([], SCHEMA), 2)
    assert len(again.weights().collect()) == len(second)


@pytest.fixture(scope="module")
def feed(data_root):
    """The feed, in which every seventh line has lost its label for the test."""
    table = pq.read_table(os.path.join(data_root, "sf0.01", "regression_feed.parquet")).sort_by("seq")
    lines = [line if seq % 7 else "?\t" + line.partition("\t")[2]
             for seq, line in zip(table["seq"].to_pylist(), table["line"].to_pylist())]
    return table.set_column(table.schema.get_field_index("line"), "line", pa.array(lines))


def test_final_weights_are_those_of_the_last_window(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    found = [r.weight for r in online_regression_weights(spark, tables).orderBy("j").collect()]
    rows = labeled_table(spark, land_labeled(spark, tables, scratch, glob="regression_feed.parquet",
                                             checkpoint_dir=f"{scratch}/ckpt")).collect()
    expected = plain_weights([(r.received_at, r.label, r.features) for r in rows], 100, 0.01)
    np.testing.assert_allclose(found, expected[max(expected)][1], rtol=1e-8)
