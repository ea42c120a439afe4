"""Seven-class forest-cover classification with decision trees.

Input: ``cover_lines`` (55 comma-separated integers).  The jobs parse and
collapse the one-hot blocks, split examples by a seeded hash of the line
number (so the split does not depend on partitioning), report class priors
and the random-guess baseline, and fit gini and entropy trees with the
wilderness and soil indexes either continuous or categorical.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.features import three_way_split
from tessera.operators.metrics import confusion_matrix, per_class_metrics
from tessera.operators.ranking import rank_all
from tessera.operators.trees import fit_tree, vector_with_metadata
from tessera.plans.common import small_frame
from tessera.session import new_run_dir
from tessera.sources.lines import parse_cover_lines
from tessera.sources.tables import Parsed, read_table, write_table

FEATURES = 12
# Positions of the collapsed wilderness and soil indexes and their level counts.
CATEGORICAL = {10: 4, 11: 40}
SEED = 42


def cover_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_cover_lines(read_table(spark, base_dir, "cover_lines")).valid


def parse_cover_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse forest-cover lines, writing examples and quarantine; return the examples."""
    parsed = parse_cover_lines(read_table(spark, base_dir, "cover_lines"))
    return parsed.write(new_run_dir(spark, "cover_examples"), "examples").valid


def cover_class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each class among all examples."""
    counts = cover_examples(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the per-class counts: at most seven rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("share"))


def with_split(examples: DataFrame, seed: int = SEED) -> DataFrame:
    return examples.withColumn("part", three_way_split(F.col("line_no"), seed))


def cover_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train / validation / test assignment of every example by a seeded hash."""
    return with_split(cover_examples(spark, base_dir)).select("line_no", "label", "part")


def class_shares(df: DataFrame) -> DataFrame:
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("label", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("p"))


def cover_random_guess_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of guessing by training priors, measured on validation rows."""
    split = with_split(cover_examples(spark, base_dir))
    p = class_shares(split.filter(F.col("part") == "train"))
    q = class_shares(split.filter(F.col("part") == "validation")).withColumnRenamed("p", "q")
    joined = p.join(q, "label", "inner")
    return joined.agg(F.coalesce(F.sum(F.col("p") * F.col("q")), F.lit(0.0)).alias("accuracy"))


def _split_cached(spark: SparkSession, base_dir: str, categorical: bool
                  ) -> tuple[DataFrame, DataFrame]:
    examples = with_split(cover_examples(spark, base_dir))
    if categorical:
        examples = categorical_rows(examples).valid
    vec = vector_with_metadata(examples, FEATURES, CATEGORICAL if categorical else None)
    train = vec.filter(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    validation = vec.filter(F.col("part") == "validation").persist(StorageLevel.MEMORY_AND_DISK)
    return train, validation


def categorical_rows(examples: DataFrame) -> Parsed:
    """Rows usable with categorical wilderness/soil features; rows with an empty block (-1) are set aside."""
    ok = (F.col("features")[10] >= 0) & (F.col("features")[11] >= 0)
    return Parsed(examples.filter(ok), examples.filter(~ok))


def continuous_tree_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation predictions of a gini tree (depth 4, 100 bins) fitted on train rows."""
    train, validation = _split_cached(spark, base_dir, categorical=False)
    model = fit_tree(train, "gini", 4, 100)
    return model.transform(validation).select("line_no", "label", "prediction")


def cover_tree_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation confusion counts of the seven-class gini tree."""
    return confusion_matrix(continuous_tree_predictions(spark, base_dir))


def cover_tree_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation precision and recall per class, and overall accuracy."""
    confusion = confusion_matrix(continuous_tree_predictions(spark, base_dir))
    return per_class_metrics(confusion)


def _accuracies(model, train: DataFrame, validation: DataFrame) -> tuple[float, float]:
    def acc(df):
        return model.transform(df).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return acc(train), acc(validation)


def cover_categorical_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy tree (depth 30, 300 bins) with categorical wilderness and soil; train and validation accuracy."""
    examples = with_split(cover_examples(spark, base_dir))
    rows = categorical_rows(examples)
    write_table(rows.rejected, f"{new_run_dir(spark, 'cover_categorical_tree')}/quarantine")
    vec = vector_with_metadata(rows.valid, FEATURES, CATEGORICAL)
    train = vec.filter(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    validation = vec.filter(F.col("part") == "validation").persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_tree(train, "entropy", 30, 300)
    train_acc, val_acc = _accuracies(model, train, validation)
    n_train, n_val = train.count(), validation.count()
    train.unpersist()
    validation.unpersist()
    return small_frame(spark, [(train_acc, val_acc, n_train, n_val)],
                       "train_accuracy double, validation_accuracy double, "
                       "n_train bigint, n_validation bigint")


GRID = [(impurity, depth, bins) for impurity in ("gini", "entropy")
        for depth in (10, 20, 30) for bins in (40, 300)]


def cover_tree_grid_search(spark: SparkSession, base_dir: str,
                           grid: list[tuple[str, int, int]] = GRID, parallel: int = 4) -> DataFrame:
    """Categorical trees over impurity x depth x bins, ranked by validation accuracy.

    Fits are independent Spark jobs over the same cached split, submitted from
    a few driver threads so the cluster schedules them side by side.
    """
    train, validation = _split_cached(spark, base_dir, categorical=True)

    def run(params):
        impurity, depth, bins = params
        model = fit_tree(train, impurity, depth, bins)
        return (impurity, depth, bins) + _accuracies(model, train, validation)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, grid))
    train.unpersist()
    validation.unpersist()
    frame = small_frame(spark, results, "impurity string, depth int, bins int, "
                                        "train_accuracy double, validation_accuracy double")
    ranked = rank_all(frame, [F.col("validation_accuracy").desc(), F.col("impurity"),
                              F.col("depth"), F.col("bins")])
    return ranked.select("impurity", "depth", "bins", "train_accuracy", "validation_accuracy",
                         F.col("rank").cast("int"))


def cover_tree_selection(spark: SparkSession, base_dir: str, grid: list[tuple[str, int, int]] = GRID,
                         parallel: int = 4) -> DataFrame:
    """The tree of the grid that is best on validation rows, and its accuracy on test rows.

    Ties go to the first impurity by name, the smaller depth, then fewer bins.
    The winner is saved with its settings; test rows play no part in its choice.
    """
    examples = categorical_rows(with_split(cover_examples(spark, base_dir))).valid
    vec = vector_with_metadata(examples, FEATURES, CATEGORICAL).persist(StorageLevel.MEMORY_AND_DISK)
    parts = {name: vec.filter(F.col("part") == name) for name in ("train", "validation", "test")}

    def accuracy_on(model, part: str) -> float | None:
        return model.transform(parts[part]).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]

    def run(params):
        model = fit_tree(parts["train"], *params)
        return params, model, accuracy_on(model, "validation")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        fitted = list(pool.map(run, grid))
    params, model, validation = min(fitted, key=lambda f: (-(f[2] or 0.0), f[0]))
    counts: dict[str, dict[float, int]] = {name: {} for name in parts}
    for r in vec.groupBy("part", "label").count().collect():
        counts[r["part"]][r["label"]] = r["count"]
    sizes = {name: sum(c.values()) for name, c in counts.items()}
    guess = sum(n / sizes["train"] * counts["test"].get(label, 0) / sizes["test"]
                for label, n in counts["train"].items()) if sizes["test"] else 0.0
    row = (*params, validation, accuracy_on(model, "test"), guess,
           sizes["train"], sizes["validation"], sizes["test"])
    vec.unpersist()
    chosen = small_frame(spark, [row], "impurity string, depth int, bins int, validation_accuracy double, "
                                       "test_accuracy double, guess_accuracy double, n_train bigint, "
                                       "n_validation bigint, n_test bigint")
    run_dir = new_run_dir(spark, "cover_tree_selection")
    model.write().save(f"{run_dir}/model")
    return write_table(chosen, f"{run_dir}/settings")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same results as plain SQL over ``cover_lines``, used by the tests as an
# independent check of the DataFrame plans above.

_COVER_EXAMPLES_SQL = """
WITH f AS (SELECT line_no, string_split(line, ',') AS a FROM cover_lines),
ok AS (
  SELECT line_no, list_transform(a, lambda x: CAST(x AS DOUBLE)) AS v FROM f
  WHERE len(a) = 55 AND list_bool_and(list_transform(a, lambda x: regexp_full_match(x, '-?[0-9]+')))),
examples AS (
  SELECT line_no, v[55] - 1 AS label,
         list_concat(v[1:10],
                     [CAST(coalesce(list_position(v[11:14], 1.0), 0) - 1 AS DOUBLE)],
                     [CAST(coalesce(list_position(v[15:54], 1.0), 0) - 1 AS DOUBLE)]) AS features
  FROM ok WHERE v[55] - 1 BETWEEN 0 AND 6),
split AS (
  SELECT line_no, label,
         CAST(('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT)
           / CAST(4294967296 AS DOUBLE) AS u
  FROM examples)"""

COVER_EXAMPLES_SQL = _COVER_EXAMPLES_SQL + "\nSELECT line_no, label, features FROM examples"

COVER_CLASS_PRIORS_SQL = _COVER_EXAMPLES_SQL + """
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM examples GROUP BY label"""

COVER_SPLIT_SQL = _COVER_EXAMPLES_SQL + """
SELECT line_no, label,
       CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS part
FROM split"""

COVER_RANDOM_GUESS_SQL = _COVER_EXAMPLES_SQL + """,
p AS (SELECT label, count(*) / sum(count(*)) OVER () AS p FROM split WHERE u < 0.8 GROUP BY label),
q AS (SELECT label, count(*) / sum(count(*)) OVER () AS q FROM split
      WHERE u >= 0.8 AND u < 0.9 GROUP BY label)
SELECT coalesce(sum(p * q), 0.0) AS accuracy FROM p JOIN q USING (label)"""
