"""Decision-tree training on array features, with optional categorical columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_with_metadata(df: DataFrame, width: int, categorical: Mapping[int, int] | None = None,
                         features: str = "features", out: str = "fv") -> DataFrame:
    """Turn an array column into an ML vector carrying attribute metadata.

    ``categorical`` maps feature positions to their number of levels; the tree
    then splits those positions on category subsets instead of thresholds.
    """
    categorical = dict(categorical or {})
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(width) if i not in categorical]
    nominal = [{"idx": i, "name": f"f{i}", "vals": [str(v) for v in range(levels)]}
               for i, levels in sorted(categorical.items())]
    attrs = {"numeric": numeric}
    if nominal:
        attrs["nominal"] = nominal
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": width}}
    return df.withColumn(out, array_to_vector(F.col(features)).alias(out, metadata=meta))


def fit_tree(train: DataFrame, impurity: str, depth: int, bins: int,
             label: str = "label", features: str = "fv", seed: int = 42
             ) -> DecisionTreeClassificationModel:
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity=impurity,
                                  maxDepth=depth, maxBins=bins, seed=seed).fit(train)
