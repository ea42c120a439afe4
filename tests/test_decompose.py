"""PCA and SVD from the triangular factor against NumPy's SVD."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import decompose
from tessera.operators.decompose import (centre, centred_factor, fix_signs, numerical_rank, project,
                                         singular_values, spark_svd)


@pytest.mark.parametrize("rows, parts", [(40, 1), (40, 20), (4, 3), (5000, 2)])
def test_components_and_scores_match_numpy(spark, rows, parts):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(rows, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 100
    df = spark.createDataFrame([(f"r{i}", x[i].tolist()) for i in range(rows)],
                               "path string, pixels array<double>").repartition(parts)
    means, factor = centred_factor(df, "pixels")
    np.testing.assert_allclose(means, x.mean(axis=0))
    xc = x - x.mean(axis=0)
    np.testing.assert_allclose(factor.T @ factor, xc.T @ xc, atol=1e-7)
    values, vectors = singular_values(factor)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    np.testing.assert_allclose(values[:len(s)], s, atol=1e-9)
    k = min(3, rows - 1)
    comps = fix_signs(vectors[:, :k])
    np.testing.assert_allclose(comps, fix_signs(vt[:k].T), atol=1e-8)
    scores = {r.path: r.scores for r in project(df, "pixels", comps, means=means).collect()}
    np.testing.assert_allclose(np.array([scores[f"r{i}"] for i in range(rows)]), xc @ comps, atol=1e-8)
    if parts == 1:
        s_spark, v_spark = spark_svd(centre(df, "pixels", means), "pixels", 3)
        np.testing.assert_allclose(s_spark, s[:3], rtol=1e-8)
        np.testing.assert_allclose(np.abs(v_spark), np.abs(comps), atol=1e-7)


def test_factor_leaves_a_task_in_small_batches():
    rows = np.random.default_rng(3).normal(size=(900, 700))
    batches = [pa.RecordBatch.from_arrays([pa.array(list(rows[i:i + 300]))], ["x"]) for i in range(0, 900, 300)]
    out = list(decompose._reduce_rows(iter(batches)))
    assert max(b.num_rows for b in out) <= 256
    factor = np.vstack([b.column("x").flatten().to_numpy().reshape(-1, 700) for b in out])
    assert factor.shape == (700, 700)
    np.testing.assert_allclose(factor.T @ factor, rows.T @ rows, atol=1e-9)


def test_rank_and_sign_convention():
    assert numerical_rank(np.array([2.0, 1.0, 1e-10]), 3) == 2
    v = fix_signs(np.array([[0.1, -0.8], [-0.9, 0.6]]))
    assert v[1, 0] > 0 and v[0, 1] > 0


def test_matrix_written_one_line_per_row_in_order(spark, scratch):
    import glob
    import os

    from tessera.plans.faces import write_matrix_lines
    m = np.arange(300 * 3, dtype=float).reshape(300, 3)
    out = os.path.join(scratch, "matrix")
    write_matrix_lines(spark, m, out)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    lines = [line for f in files for line in open(f).read().splitlines()]
    assert len(files) == 1 and len(lines) == 300
    assert [[float(v) for v in line.split(",")] for line in lines] == m.tolist()
