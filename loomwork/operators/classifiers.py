"""Tree ensembles and elastic-net logistic regression on Spark ML, with labels kept in their own space.

Tree learners predict a label *index*; the index table of :func:`index_labels` maps predictions back,
so a model that predicts perfectly scores 1.0 even when label 1 is the majority. Every learner gets an
explicit seed. Features arrive as ``array<double>`` and become ML vectors with ``array_to_vector``,
a native conversion.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators.features import index_labels

MODEL_SEED = 12345
# Tree settings of the classification pipelines.
TREE_MAX_DEPTH = 5
TREE_MAX_BINS = 32
FOREST_TREES = 20
BOOSTING_ROUNDS = 10
# Grid of the elastic-net logistic regression search, in the order settings are tried.
LR_REG_PARAMS = [0.1, 0.01]
LR_FIT_INTERCEPT = [True, False]
LR_ELASTIC_NET = [0.0, 0.25, 0.5, 0.75, 1.0]


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("fvec", array_to_vector(F.col(features)))


@dataclass
class FittedTree:
    model: object
    labels: DataFrame
    fit_seconds: float


def _tree_learner(kind: str, impurity: str):
    common = dict(featuresCol="fvec", labelCol="label_index", predictionCol="pred_index", seed=MODEL_SEED)
    if kind == "tree":
        return DecisionTreeClassifier(
            impurity=impurity, maxDepth=TREE_MAX_DEPTH, maxBins=TREE_MAX_BINS, minInstancesPerNode=1,
            minInfoGain=0.0, **common,
        )
    if kind == "forest":
        return RandomForestClassifier(
            impurity=impurity, numTrees=FOREST_TREES, maxDepth=TREE_MAX_DEPTH, maxBins=TREE_MAX_BINS, **common
        )
    if kind == "boosted":
        return GBTClassifier(maxIter=BOOSTING_ROUNDS, maxDepth=TREE_MAX_DEPTH, maxBins=TREE_MAX_BINS, **common)
    raise ValueError(f"unknown tree kind {kind!r}")


def fit_tree(train: DataFrame, kind: str, impurity: str = "gini") -> FittedTree:
    """Fit a tree model on label indices (most frequent label is index 0)."""
    labels = index_labels(train).select("label", "label_index").cache()
    labels.count()
    indexed = as_vectors(train).join(F.broadcast(labels), "label")
    start = time.perf_counter()
    model = _tree_learner(kind, impurity).fit(indexed)
    return FittedTree(model, labels, time.perf_counter() - start)


def predict_tree(fitted: FittedTree, df: DataFrame) -> DataFrame:
    """Add ``prediction`` in the original label space."""
    scored = fitted.model.transform(as_vectors(df))
    back = fitted.labels.select(F.col("label").alias("prediction"), F.col("label_index").alias("pred_index"))
    return scored.join(F.broadcast(back), "pred_index").drop("fvec", "rawPrediction", "probability", "pred_index")


def logistic_settings() -> list[dict]:
    return [
        {"reg_param": r, "fit_intercept": i, "elastic_net": e}
        for r in LR_REG_PARAMS
        for i in LR_FIT_INTERCEPT
        for e in LR_ELASTIC_NET
    ]


def logistic_learner(setting: dict) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="fvec",
        labelCol="label",
        regParam=setting["reg_param"],
        fitIntercept=setting["fit_intercept"],
        elasticNetParam=setting["elastic_net"],
    )
