"""Classification metrics from scored rows, each one aggregation pass.

Binary curve areas follow hard 0/1 predictions: the ROC curve has a single
inner point, so its area is ``(TPR + TNR) / 2``, and the precision-recall
area is ``r*p + (1 - r)*(p + b)/2`` for recall r, precision p and positive
share b.  A metric whose denominator is zero is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def confusion_counts_exprs(label: Column, prediction: Column, suffix: str = "") -> list[Column]:
    pos, pred = label == 1.0, prediction == 1.0
    return [
        F.count(F.lit(1)).alias(f"n{suffix}"),
        F.count_if(pos & pred).alias(f"tp{suffix}"),
        F.count_if(~pos & pred).alias(f"fp{suffix}"),
        F.count_if(~pos & ~pred).alias(f"tn{suffix}"),
        F.count_if(pos & ~pred).alias(f"fn{suffix}"),
    ]


def metrics_from_counts(suffix: str = "") -> list[Column]:
    """accuracy, auc_roc, auc_pr columns from the counts named with ``suffix``."""
    n, tp, fp, tn, fn = (F.col(f"{c}{suffix}").cast("double") for c in ("n", "tp", "fp", "tn", "fn"))
    tpr, tnr = _div(tp, tp + fn), _div(tn, tn + fp)
    precision, share = _div(tp, tp + fp), _div(tp + fn, n)
    return [
        _div(tp + tn, n).alias("accuracy"),
        ((tpr + tnr) / 2).alias("auc_roc"),
        (tpr * precision + (1 - tpr) * (precision + share) / 2).alias("auc_pr"),
    ]


def binary_metrics(scored: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, auc_roc, auc_pr of hard predictions."""
    counts = scored.agg(*confusion_counts_exprs(F.col(label), F.col(prediction)))
    return counts.select(*metrics_from_counts())


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts per (label, prediction) pair seen."""
    return (scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall and overall accuracy per label present, from a confusion table.

    The windows run over the confusion table, whose size is bounded by the
    square of the number of classes.
    """
    by_label = Window.partitionBy("label")
    by_pred = Window.partitionBy("prediction")
    everything = Window.partitionBy()
    c = (confusion
         .withColumn("label_total", F.sum("n").over(by_label))
         .withColumn("pred_total", F.sum("n").over(by_pred))
         .withColumn("correct", F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                                      .otherwise(0)).over(everything))
         .withColumn("total", F.sum("n").over(everything)))
    diag = c.filter(F.col("label") == F.col("prediction")).select(
        "label", F.col("n").alias("tp"), "pred_total")
    labels = c.groupBy("label").agg(F.first("label_total").alias("label_total"),
                                    F.first("correct").alias("correct"),
                                    F.first("total").alias("total"))
    out = labels.join(diag, "label", "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    return out.select(
        "label",
        F.coalesce(_div(tp, F.col("pred_total").cast("double")), F.lit(0.0)).alias("precision"),
        F.coalesce(_div(tp, F.col("label_total").cast("double")), F.lit(0.0)).alias("recall"),
        (F.col("correct") / F.col("total")).alias("accuracy"),
    )


def binary_metric_values(n: int, tp: int, fp: int, tn: int, fn: int) -> dict:
    """The same three metrics as :func:`metrics_from_counts`, from plain counts."""
    def div(a, b):
        return a / b if b else None
    tpr, tnr = div(tp, tp + fn), div(tn, tn + fp)
    precision, share = div(tp, tp + fp), div(tp + fn, n)
    roc = (tpr + tnr) / 2 if tpr is not None and tnr is not None else None
    pr = (tpr * precision + (1 - tpr) * (precision + share) / 2
          if None not in (tpr, precision, share) else None)
    return {"accuracy": div(tp + tn, n), "auc_roc": roc, "auc_pr": pr}


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()
    return row[0]
