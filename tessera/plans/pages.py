"""Binary classification of labelled web pages.

Input: ``page_lines`` (quoted, tab-separated, 27 fields per line).  The jobs
parse examples, index and one-hot the category, standardise features, train
logistic and hinge-loss models by full-batch gradient descent, naive Bayes
and a decision tree, and report training accuracy and curve areas of the
hard predictions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import category_index, clip_negatives, hash_unit, one_hot, standardize
from tessera.operators.gradient import (HINGE, LOGISTIC, Inputs, evaluate_linear, scaled_inputs, train_linear,
                                        with_levels)
from tessera.operators.metrics import binary_metrics
from tessera.operators.stats import vector_summary
from tessera.plans.common import small_frame
from tessera.session import new_run_dir
from tessera.sources.lines import PAGE_FEATURES, parse_page_lines
from tessera.sources.tables import read_table

METRICS_SCHEMA = "accuracy double, auc_roc double, auc_pr double"


def page_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed page examples (valid lines only)."""
    return parse_page_lines(read_table(spark, base_dir, "page_lines")).valid


def parse_page_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse page lines, write the example table and the quarantine, return the examples."""
    parsed = parse_page_lines(read_table(spark, base_dir, "page_lines"))
    return parsed.write(new_run_dir(spark, "page_examples"), "examples").valid


def page_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories with their code-point-order index and example counts."""
    return category_index(page_examples(spark, base_dir), "category")


def page_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot category plus numeric features per page, every column standardised."""
    examples, index = with_levels(page_examples(spark, base_dir), "category")
    levels = index.count()
    wide = examples.withColumn("features", F.concat(one_hot(F.col("level"), levels), F.col("features")))
    return standardize(wide, "features", levels + PAGE_FEATURES).select("line_no", "label", "features")


def page_feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature position: mean, min, max, sample variance and non-zero count."""
    return vector_summary(page_examples(spark, base_dir), "features")


# ---------------------------------------------------------------- models

def logistic_metrics(examples: DataFrame, inputs: Inputs | None = None, step: float = 1.0,
                     iterations: int = 10, scored: DataFrame | None = None) -> dict:
    """Metrics on ``scored`` (default: the examples themselves) of a model fitted on ``examples``."""
    inputs = inputs or Inputs(PAGE_FEATURES)
    w = train_linear(examples, inputs, LOGISTIC, [step], iterations)[(step, iterations)]
    return evaluate_linear(examples if scored is None else scored, [w], inputs)[0]


def svm_metrics(examples: DataFrame, step: float = 1.0, iterations: int = 10,
                reg: float = 0.01, scored: DataFrame | None = None) -> dict:
    w = train_linear(examples, PAGE_FEATURES, HINGE, [step], iterations, reg=reg)[(step, iterations)]
    return evaluate_linear(examples if scored is None else scored, [w])[0]


def _vectors(examples: DataFrame) -> DataFrame:
    return examples.select(array_to_vector("features").alias("fv"), "label")


def naive_bayes_metrics(examples: DataFrame, smoothing: float = 1.0, scored: DataFrame | None = None) -> dict:
    """Multinomial naive Bayes fitted on ``examples`` and scored on them or on ``scored``."""
    vec = _vectors(examples)
    model = NaiveBayes(featuresCol="fv", labelCol="label", smoothing=smoothing,
                       modelType="multinomial").fit(vec)
    return binary_metrics(model.transform(vec if scored is None else _vectors(scored))).first().asDict()


def tree_metrics(examples: DataFrame, depth: int = 5, impurity: str = "entropy",
                 scored: DataFrame | None = None) -> dict:
    vec = _vectors(examples)
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity=impurity,
                                   maxDepth=depth, seed=42).fit(vec)
    return binary_metrics(model.transform(vec if scored is None else _vectors(scored))).first().asDict()


def _cached_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_examples(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _metrics_frame(spark: SparkSession, m: dict) -> DataFrame:
    return small_frame(spark, [(m["accuracy"], m["auc_roc"], m["auc_pr"])], METRICS_SCHEMA)


def _on_cached(spark: SparkSession, base_dir: str, fit) -> DataFrame:
    """Run a fit-and-score function on cached examples and release them afterwards."""
    ex = _cached_examples(spark, base_dir)
    try:
        return _metrics_frame(spark, fit(ex))
    finally:
        ex.unpersist()


def page_logistic_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-step logistic regression on the raw 22 features; training metrics."""
    return _on_cached(spark, base_dir, lambda ex: logistic_metrics(ex))


def page_svm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-step hinge-loss model with L2 penalty 0.01; training metrics."""
    return _on_cached(spark, base_dir, lambda ex: svm_metrics(ex))


def clipped(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", clip_negatives(F.col("features")))


def page_naive_bayes_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes on the features with negatives set to zero; training metrics."""
    return _on_cached(spark, base_dir, lambda ex: naive_bayes_metrics(clipped(ex)))


def category_only(examples: DataFrame) -> DataFrame:
    leveled, index = with_levels(examples, "category")
    return leveled.withColumn("features", one_hot(F.col("level"), index.count()))


def page_category_bayes_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes on the one-hot category alone; training metrics."""
    return _on_cached(spark, base_dir, lambda ex: naive_bayes_metrics(category_only(ex)))


def page_tree_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy decision tree of depth 5 on the 22 features; training metrics."""
    return _on_cached(spark, base_dir, tree_metrics)


def page_classifier_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training metrics of the logistic, hinge-loss, naive Bayes and tree models."""
    ex = _cached_examples(spark, base_dir)
    results = [
        ("logistic", logistic_metrics(ex)),
        ("svm", svm_metrics(ex)),
        ("naive_bayes", naive_bayes_metrics(clipped(ex))),
        ("tree", tree_metrics(ex)),
    ]
    ex.unpersist()
    return small_frame(spark, [(name, m["accuracy"], m["auc_roc"], m["auc_pr"])
                               for name, m in results],
                       "model string, " + METRICS_SCHEMA)


def page_holdout_metrics(spark: SparkSession, base_dir: str, train_share: float = 0.8,
                         seed: int = 42) -> DataFrame:
    """Metrics of the four classifiers on a seeded fifth of the pages that they have not seen.

    The split hashes the whole line, so repeated lines stay together.
    """
    parsed = parse_page_lines(read_table(spark, base_dir, "page_lines"))
    ex = parsed.flagged.filter("_ok").select(
        *parsed.valid_cols, (hash_unit(F.col("line"), seed) < train_share).alias("fitted"))
    ex = ex.persist(StorageLevel.MEMORY_AND_DISK)
    train, held_out = ex.filter("fitted"), ex.filter("NOT fitted")
    n_train, n_holdout = train.count(), held_out.count()
    if n_train:
        results = [
            ("logistic", logistic_metrics(train, scored=held_out)),
            ("svm", svm_metrics(train, scored=held_out)),
            ("naive_bayes", naive_bayes_metrics(clipped(train), scored=clipped(held_out))),
            ("tree", tree_metrics(train, scored=held_out)),
        ]
    else:
        results = [(name, {}) for name in ("logistic", "svm", "naive_bayes", "tree")]
    ex.unpersist()
    return small_frame(spark, [(name, n_train, n_holdout, m.get("accuracy"), m.get("auc_roc"), m.get("auc_pr"))
                               for name, m in results],
                       "model string, n_train bigint, n_holdout bigint, " + METRICS_SCHEMA)


def scaled_category_examples(examples: DataFrame) -> tuple[DataFrame, Inputs]:
    """Examples with the level of their category, and inputs that standardise category and numbers."""
    leveled, index = with_levels(examples, "category")
    return leveled, scaled_inputs(examples, PAGE_FEATURES, index)


STEP_SIZES = (0.001, 0.01, 0.1, 1.0, 10.0)
ITERATION_COUNTS = (1, 5, 10, 50)


def page_step_size_sweep(spark: SparkSession, base_dir: str,
                         steps: tuple[float, ...] = STEP_SIZES) -> DataFrame:
    """Training ROC area of ten-step logistic regression per step size, on scaled features.

    All step sizes train side by side: each gradient scan serves every candidate.
    """
    ex = _cached_examples(spark, base_dir)
    scaled, inputs = scaled_category_examples(ex)
    weights = train_linear(scaled, inputs, LOGISTIC, list(steps), 10)
    metrics = evaluate_linear(scaled, [weights[(s, 10)] for s in steps], inputs)
    ex.unpersist()
    return small_frame(spark, [(float(s), m["auc_roc"]) for s, m in zip(steps, metrics)],
                       "step double, auc_roc double")


def page_iteration_sweep(spark: SparkSession, base_dir: str,
                         counts: tuple[int, ...] = ITERATION_COUNTS) -> DataFrame:
    """Training ROC area after 1, 5, 10 and 50 steps of one logistic run (step 1.0)."""
    ex = _cached_examples(spark, base_dir)
    scaled, inputs = scaled_category_examples(ex)
    weights = train_linear(scaled, inputs, LOGISTIC, [1.0], max(counts), snapshots=counts)
    metrics = evaluate_linear(scaled, [weights[(1.0, t)] for t in counts], inputs)
    ex.unpersist()
    return small_frame(spark, [(int(t), m["auc_roc"]) for t, m in zip(counts, metrics)],
                       "iterations int, auc_roc double")


def page_feature_set_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training metrics on raw, scaled, category-plus-scaled and category-only features."""
    ex = _cached_examples(spark, base_dir)
    raw = logistic_metrics(ex)
    scaled = logistic_metrics(ex, scaled_inputs(ex, PAGE_FEATURES))
    cat_scaled = logistic_metrics(*scaled_category_examples(ex))
    cat_bayes = naive_bayes_metrics(category_only(ex))
    rows = [(name, m["accuracy"], m["auc_roc"], m["auc_pr"]) for name, m in
            [("raw", raw), ("scaled", scaled), ("category_scaled", cat_scaled),
             ("category_bayes", cat_bayes)]]
    ex.unpersist()
    return small_frame(spark, rows, "feature_set string, " + METRICS_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same results as plain SQL over ``page_lines``, used by the tests as an
# independent check of the DataFrame plans above.

_PAGE_EXAMPLES_SQL = r"""
WITH f AS (SELECT line_no, string_split(replace(line, '"', ''), chr(9)) AS a FROM page_lines),
examples AS (
  SELECT line_no, a[4] AS category,
         list_transform(a[5:26], lambda x: coalesce(
           CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(x) AS DOUBLE) END, 0.0)) AS features,
         CAST(a[27] AS DOUBLE) AS label
  FROM f WHERE len(a) = 27 AND a[27] IN ('0', '1'))"""

PAGE_EXAMPLES_SQL = _PAGE_EXAMPLES_SQL + "\nSELECT line_no, category, features, label FROM examples"

PAGE_CATEGORY_INDEX_SQL = _PAGE_EXAMPLES_SQL + """
SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS idx, count(*) AS n
FROM examples GROUP BY category"""

PAGE_FEATURE_SUMMARY_SQL = _PAGE_EXAMPLES_SQL + """
SELECT CAST(j AS INTEGER) AS j, avg(v) AS mean, min(v) AS min, max(v) AS max,
       var_samp(v) AS variance, count(*) FILTER (WHERE v <> 0) AS nonzero
FROM (SELECT unnest(range(22)) AS j, unnest(features) AS v FROM examples)
GROUP BY j"""


# Training metrics of hard predictions, from a ``scored(line_no, label, prediction)`` CTE.
_METRICS_TAIL_SQL = """counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored),
rates AS (
  SELECT n, tp, tn,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS s,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p,
         CASE WHEN n > 0 THEN (tp + fn) / n END AS b
  FROM counts)
SELECT CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy, (r + s) / 2 AS auc_roc,
       r * p + (1 - r) * (p + b) / 2 AS auc_pr
FROM rates"""


def _feature_ctes(kind: str) -> str:
    """CTEs ending in ``long(line_no, label, j, x)`` for a feature kind.

    ``raw``: the 22 numbers; ``scaled``: the 22 numbers standardised;
    ``category_scaled``: one-hot category then the numbers, all standardised.
    Standardising uses the sample deviation; a constant column becomes 0.
    """
    one_hot = kind == "category_scaled"
    feats = ("list_concat(list_transform(range((SELECT count(*) FROM levels)), "
             "lambda i: CASE WHEN i + 1 = v.pos THEN 1.0 ELSE 0.0 END), e.features)"
             if one_hot else "e.features")
    ctes = f"""levels AS (
  SELECT category, CAST(dense_rank() OVER (ORDER BY category) AS INTEGER) AS pos
  FROM (SELECT DISTINCT category FROM examples)),
feat AS (
  SELECT e.line_no, e.label, {feats} AS f
  FROM examples e JOIN levels v ON e.category = v.category),
raw_long AS (SELECT line_no, label, unnest(range(len(f))) AS j, unnest(f) AS x FROM feat),"""
    if kind == "raw":
        return ctes + "\nlong AS (SELECT * FROM raw_long),"
    return ctes + """
moments AS (SELECT j, avg(x) AS mu, stddev_samp(x) AS sd FROM raw_long GROUP BY j),
long AS (
  SELECT r.line_no, r.label, r.j,
         CASE WHEN m.sd IS NULL OR m.sd = 0 THEN 0.0 ELSE (r.x - m.mu) / m.sd END AS x
  FROM raw_long r JOIN moments m USING (j)),"""


def _gradient_ctes(loss: str, step: float, iterations: int, reg: float, tag: str) -> list[str]:
    """One CTE pair per step: margins under the current weights, then the next weights."""
    if loss == LOGISTIC:
        coef = "1.0 / (1.0 + exp(-m.m)) - m.label"
    else:
        coef = "CASE WHEN (2 * m.label - 1) * m.m < 1 THEN -(2 * m.label - 1) ELSE 0.0 END"
    parts = [f"{tag}w0 AS (SELECT DISTINCT j, 0.0 AS w FROM long),"]
    for t in range(1, iterations + 1):
        eta = step / (t ** 0.5)
        parts.append(
            f"{tag}m{t} AS (SELECT l.line_no, l.label, sum(l.x * w.w) AS m FROM long l "
            f"JOIN {tag}w{t - 1} w USING (j) GROUP BY l.line_no, l.label),")
        parts.append(
            f"{tag}w{t} AS (SELECT w.j, w.w * (1 - {eta!r} * {reg!r}) - {eta!r} * avg(({coef}) * l.x)"
            f" AS w FROM long l JOIN {tag}m{t} m USING (line_no) JOIN {tag}w{t - 1} w ON w.j = l.j "
            f"GROUP BY w.j, w.w),")
    return parts


def _scored_cte(weights: str, name: str = "scored") -> str:
    return (f"{name} AS (SELECT l.line_no, any_value(l.label) AS label, "
            f"CASE WHEN sum(l.x * w.w) > 0 THEN 1.0 ELSE 0.0 END AS prediction "
            f"FROM long l JOIN {weights} w USING (j) GROUP BY l.line_no),")


def _gradient_metrics_sql(loss: str, step: float, iterations: int, reg: float,
                          kind: str = "raw") -> str:
    """SQL of ``iterations`` full-batch gradient steps and the training metrics."""
    parts = [_PAGE_EXAMPLES_SQL + ",", _feature_ctes(kind)]
    parts += _gradient_ctes(loss, step, iterations, reg, "")
    parts.append(_scored_cte(f"w{iterations}"))
    parts.append(_METRICS_TAIL_SQL)
    return "\n".join(parts)


def _roc_sweep_sql(runs: list[tuple[str, float, int]], key: str, key_type: str) -> str:
    """Training ROC area of logistic runs on standardised one-hot+numeric features.

    ``runs`` holds (key value, step, iterations); runs with the same step share
    one chain of weights.
    """
    parts = [_PAGE_EXAMPLES_SQL + ",", _feature_ctes("category_scaled")]
    chains: dict[float, int] = {}
    for _, step, iterations in runs:
        chains[step] = max(chains.get(step, 0), iterations)
    tags = {step: f"s{i}_" for i, step in enumerate(chains)}
    for step, iterations in chains.items():
        parts += _gradient_ctes(LOGISTIC, step, iterations, 0.0, tags[step])
    selects = []
    for i, (value, step, iterations) in enumerate(runs):
        parts.append(_scored_cte(f"{tags[step]}w{iterations}", f"scored{i}"))
        selects.append(
            f"SELECT CAST({value} AS {key_type}) AS {key}, "
            f"(count(*) FILTER (WHERE label = 1 AND prediction = 1) / "
            f"nullif(count(*) FILTER (WHERE label = 1), 0) + "
            f"count(*) FILTER (WHERE label = 0 AND prediction = 0) / "
            f"nullif(count(*) FILTER (WHERE label = 0), 0)) / 2 AS auc_roc FROM scored{i}")
    parts[-1] = parts[-1].rstrip(",")
    return "\n".join(parts) + "\n" + "\nUNION ALL\n".join(selects)


LOGISTIC_METRICS_SQL = _gradient_metrics_sql(LOGISTIC, 1.0, 10, 0.0)
HINGE_METRICS_SQL = _gradient_metrics_sql(HINGE, 1.0, 10, 0.01)


def _naive_bayes_metrics_sql(features: str) -> str:
    """SQL of multinomial naive Bayes (smoothing 1) fitted and scored on the examples.

    ``features`` is a SQL list expression over an ``examples`` row.
    """
    return _PAGE_EXAMPLES_SQL + f""",
levels AS (
  SELECT category, CAST(dense_rank() OVER (ORDER BY category) AS INTEGER) AS pos
  FROM (SELECT DISTINCT category FROM examples)),
feat AS (
  SELECT e.line_no, e.label, {features} AS f
  FROM examples e JOIN levels v ON e.category = v.category),
long AS (SELECT line_no, label, unnest(range(len(f))) AS j, unnest(f) AS x FROM feat),
width AS (SELECT max(len(f)) AS d, count(*) AS n FROM feat),
sums AS (SELECT label, j, sum(x) AS s FROM long GROUP BY label, j),
class_totals AS (SELECT label, sum(s) AS t FROM sums GROUP BY label),
theta AS (
  SELECT s.label, s.j, ln((s.s + 1) / (c.t + w.d)) AS lt
  FROM sums s JOIN class_totals c USING (label), width w),
prior AS (
  SELECT f.label, ln((count(*) + 1) / (any_value(w.n) + 2)) AS lp
  FROM feat f, width w GROUP BY f.label),
class_scores AS (
  SELECT l.line_no, t.label AS c, sum(l.x * t.lt) + any_value(p.lp) AS score
  FROM long l JOIN theta t ON l.j = t.j JOIN prior p ON p.label = t.label
  GROUP BY l.line_no, t.label),
best AS (
  SELECT line_no, c FROM (
    SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY score DESC, c) AS rn
    FROM class_scores)
  WHERE rn = 1),
scored AS (
  SELECT f.line_no, f.label, b.c AS prediction FROM feat f JOIN best b USING (line_no)),
""" + _METRICS_TAIL_SQL


NAIVE_BAYES_METRICS_SQL = _naive_bayes_metrics_sql(
    "list_transform(e.features, lambda x: greatest(x, 0.0))")
CATEGORY_BAYES_METRICS_SQL = _naive_bayes_metrics_sql(
    "list_transform(range((SELECT count(*) FROM levels)), "
    "lambda i: CASE WHEN i + 1 = v.pos THEN 1.0 ELSE 0.0 END)")


PAGE_FEATURE_MATRIX_SQL = _PAGE_EXAMPLES_SQL + ",\n" + _feature_ctes("category_scaled").rstrip(",") + """
SELECT line_no, any_value(label) AS label, list(x ORDER BY j) AS features
FROM long GROUP BY line_no"""

STEP_SIZE_SWEEP_SQL = _roc_sweep_sql([(repr(float(s)), s, 10) for s in STEP_SIZES], "step", "DOUBLE")

ITERATION_SWEEP_SQL = _roc_sweep_sql([(str(t), 1.0, t) for t in ITERATION_COUNTS], "iterations",
                                     "INTEGER")


def _feature_set_sql() -> str:
    rows = []
    for name, kind in (("raw", "raw"), ("scaled", "scaled"), ("category_scaled", "category_scaled")):
        body = _gradient_metrics_sql(LOGISTIC, 1.0, 10, 0.0, kind)
        rows.append(f"SELECT '{name}' AS feature_set, * FROM ({body})")
    rows.append(f"SELECT 'category_bayes' AS feature_set, * FROM ({CATEGORY_BAYES_METRICS_SQL})")
    return "\nUNION ALL\n".join(rows)


FEATURE_SET_COMPARISON_SQL = _feature_set_sql()
