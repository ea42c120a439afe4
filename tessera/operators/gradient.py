"""Full-batch gradient descent for linear classifiers, one pass over the examples per step.

For t = 1..T: ``eta = step / sqrt(t)``, ``w = w * (1 - eta * reg) - eta * mean(g)``
from zero weights, no intercept.  Logistic loss: ``g = (sigmoid(w.x) - y) x``;
hinge loss with ``z = 2y - 1``: ``g = -z x`` when ``z w.x < 1``, else 0.
A row predicts 1 when ``w.x > 0``.

Each task sums its gradients into one vector, and executors add those up, so the
driver gets one vector per step.  Several step sizes train side by side in the
same passes.  A category counts as one number, however many levels it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import array_sql, dot_const, dot_const_sql, double_sql
from tessera.operators.features import category_index, column_moments
from tessera.operators.metrics import binary_metric_values, confusion_counts_exprs
from tessera.session import ship_package

LOGISTIC = "logistic"
HINGE = "hinge"


def _loss_slopes(loss: str, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How the loss of each row changes with its margin."""
    if loss == LOGISTIC:
        return 0.5 * (1.0 + np.tanh(margin / 2)) - label
    side = 2 * label - 1
    return np.where(side * margin < 1, -side, 0.0)


@dataclass(frozen=True)
class Inputs:
    """What the weights multiply: first a one-hot category of ``levels`` levels, then the numbers.

    Rows hold only the ``level`` of their category (null or -1: none of them) and
    the plain numbers.  ``means`` and ``deviations``, if given, standardise all
    columns; those with deviation 0 become 0.
    """

    numbers: int
    levels: int = 0
    means: tuple[float, ...] | None = None
    deviations: tuple[float, ...] | None = None

    @property
    def width(self) -> int:
        return self.levels + self.numbers

    def shift_and_scale(self) -> tuple[np.ndarray, np.ndarray]:
        if self.means is None:
            return np.zeros(self.width), np.ones(self.width)
        deviations = np.array(self.deviations)
        return np.array(self.means), np.divide(1.0, deviations, out=np.zeros(self.width), where=deviations != 0)

    def margin_sql(self, weights: Sequence[float], features: str = "features", level: str = "level") -> str:
        """w.x of a row as SQL."""
        shift, scale = self.shift_and_scale()
        plain = np.array(weights) * scale
        parts = [dot_const_sql(features, plain[self.levels:].tolist()), double_sql(-float(plain @ shift))]
        if self.levels:
            parts.append(f"coalesce(get({array_sql(plain[:self.levels].tolist())}, {level}), 0D)")
        return " + ".join(parts)


def save_linear(spark: SparkSession, weights: Sequence[float], inputs: Inputs, folder: str,
                levels: DataFrame | None = None) -> None:
    """Write a model: one row per column with its moments and weight, and the index of its category."""
    means, deviations = inputs.means or [None] * inputs.width, inputs.deviations or [None] * inputs.width
    rows = [(j, j < inputs.levels, *column) for j, column in enumerate(zip(means, deviations, weights))]
    columns = spark.createDataFrame(rows, "position int, category boolean, mean double, deviation double, weight double")
    columns.coalesce(1).write.parquet(f"{folder}/columns")
    if levels is not None:
        levels.write.parquet(f"{folder}/levels")


def load_linear(spark: SparkSession, folder: str) -> tuple[list[float], Inputs]:
    """Weights and inputs of a model that :func:`save_linear` wrote."""
    rows = spark.read.parquet(f"{folder}/columns").orderBy("position").collect()
    levels = sum(r.category for r in rows)
    scaled = bool(rows) and rows[0].mean is not None
    moments = (tuple(r.mean for r in rows), tuple(r.deviation for r in rows)) if scaled else (None, None)
    return [r.weight for r in rows], Inputs(len(rows) - levels, levels, *moments)


def with_levels(examples: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Add ``level``, the index of ``col`` in code-point order; also return the index table."""
    index = category_index(examples, col)
    return examples.join(index.select(col, F.col("idx").alias("level")), col), index


def scaled_inputs(examples: DataFrame, numbers: int, index: DataFrame | None = None) -> Inputs:
    """Inputs that standardise the examples' own columns.

    The moments of a one-hot column follow from how often its level occurs.
    """
    means, deviations = column_moments(examples, "features", numbers)
    if index is None:
        return Inputs(numbers, 0, tuple(means), tuple(deviations))
    counts = np.array([r[0] for r in index.orderBy("idx").select("n").collect()], float)
    n = counts.sum()
    share = counts / max(n, 1)
    spread = np.sqrt(share * (1 - share) * n / max(n - 1, 1))
    return Inputs(numbers, len(counts), (*share.tolist(), *means), (*spread.tolist(), *deviations))


def _slope_sums(inputs: Inputs, weights: np.ndarray, loss: str):
    """Per task, for each weight vector: the sums of slope * x over its rows, then of the slopes; last the rows."""
    shift, scale = inputs.shift_and_scale()
    plain, levels = weights * scale, inputs.levels

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros((len(weights), inputs.width + 1)), 0
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            margin = x @ plain[:, levels:].T - plain @ shift
            if levels:
                level = batch.column("level").fill_null(-1).to_numpy(zero_copy_only=False)
                known = level >= 0
                margin[known] += plain[:, level[known]].T
            slope = _loss_slopes(loss, margin, batch.column("y").to_numpy()[:, None])
            sums[:, levels:-1] += slope.T @ x
            sums[:, -1] += slope.sum(axis=0)
            if levels:
                for own, s in zip(sums, slope[known].T):
                    own[:levels] += np.bincount(level[known], s, levels)
            rows += batch.num_rows
        yield pa.RecordBatch.from_pydict({"sums": pa.array([np.append(sums.ravel(), rows)])})

    return run


def train_linear(examples: DataFrame, inputs: Inputs | int, loss: str = LOGISTIC,
                 steps: Sequence[float] = (1.0,), iterations: int = 10, reg: float = 0.0,
                 snapshots: Sequence[int] = ()) -> dict[tuple[float, int], list[float]]:
    """Train one weight vector per step size; return weights keyed by (step, t).

    ``examples`` has ``features``, ``label`` and, if ``inputs`` has levels, ``level``.
    The final weights are under ``(step, iterations)``; ``snapshots`` adds the
    weights after other iteration counts.
    """
    if loss not in (LOGISTIC, HINGE):
        raise ValueError(f"unknown loss {loss}")
    inputs = Inputs(inputs) if isinstance(inputs, int) else inputs
    ship_package(examples.sparkSession)
    columns = [F.col("features").alias("x"), F.col("label").cast("double").alias("y")]
    data = examples.select(*columns, *(["level"] if inputs.levels else [])).persist(StorageLevel.MEMORY_AND_DISK)
    shift, scale = inputs.shift_and_scale()
    weights = np.zeros((len(steps), inputs.width))
    kept = {(s, 0): weights[0].tolist() for s in steps}
    try:
        for t in range(1, iterations + 1):
            parts = data.mapInArrow(_slope_sums(inputs, weights, loss), "sums array<double>")
            summed = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
            *sums, n = [v for _, v in sorted(summed)] or [0.0] * (weights.size + len(steps) + 1)
            sums = np.array(sums).reshape(len(steps), -1)
            gradient = scale * (sums[:, :-1] - sums[:, -1:] * shift) / max(n, 1)
            eta = np.array(steps)[:, None] / math.sqrt(t)
            weights = weights * (1 - eta * reg) - eta * gradient
            if t in snapshots or t == iterations:
                kept |= {(s, t): w.tolist() for s, w in zip(steps, weights)}
        return kept
    finally:
        data.unpersist()


def evaluate_linear(examples: DataFrame, weight_sets: Sequence[Sequence[float]],
                    inputs: Inputs | None = None) -> list[dict]:
    """accuracy / auc_roc / auc_pr of each weight vector, all in one pass."""
    inputs = inputs or Inputs(len(weight_sets[0]))
    preds = [F.expr(f"CASE WHEN {inputs.margin_sql(w)} > 0 THEN 1D ELSE 0D END").alias(f"p{i}")
             for i, w in enumerate(weight_sets)]
    examples = examples.select(F.col("label").cast("double").alias("_y"), *preds)
    aggs = []
    for i in range(len(weight_sets)):
        aggs += confusion_counts_exprs(F.col("_y"), F.col(f"p{i}"), suffix=f"_{i}")
    counts = examples.agg(*aggs).first()
    return [binary_metric_values(*(counts[f"{c}_{i}"] for c in ("n", "tp", "fp", "tn", "fn")))
            for i in range(len(weight_sets))]


def predict_linear(examples: DataFrame, w: Sequence[float], features: str = "features") -> DataFrame:
    return examples.withColumn(
        "prediction", F.when(dot_const(features, w) > 0, 1.0).otherwise(0.0))
