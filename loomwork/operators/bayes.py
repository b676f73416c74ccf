"""Multinomial naive Bayes in closed form: one aggregation fits, one projection scores.

With classes k, n_k rows of class k among n, and S_kj the sum of feature j over class k:

- prior ``p_k = ln((n_k + 1) / (n + K))``;
- ``theta_kj = ln((S_kj + 1) / (sum_j S_kj + d))``;
- a row x gets the class maximizing ``p_k + theta_k . x``, the lower class on ties.

The fit is a grouped sum per class (partial aggregation before the shuffle), so only K x d numbers
reach the driver. Features must be non-negative.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.functions.arrays import dot_literal

BINARY_CLASSES = (0.0, 1.0)


def fit_naive_bayes(train: DataFrame, width: int, classes=BINARY_CLASSES, smoothing: float = 1.0):
    """Return (priors, thetas) for the given classes."""
    sums = (
        train.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("features")[k]).alias(f"s{k}") for k in range(width)])
        .collect()
    )
    by_class = {float(r["label"]): r for r in sums}
    n = sum(int(r["n"]) for r in sums)
    big_k = len(classes)
    priors, thetas = [], []
    for k in classes:
        r = by_class.get(float(k))
        n_k = int(r["n"]) if r else 0
        s = [float(r[f"s{j}"] or 0.0) if r else 0.0 for j in range(width)]
        total = sum(s)
        priors.append(math.log((n_k + smoothing) / (n + big_k * smoothing)))
        thetas.append([math.log((s_j + smoothing) / (total + width * smoothing)) for s_j in s])
    return priors, thetas


def predict_naive_bayes(df: DataFrame, priors, thetas, classes=BINARY_CLASSES) -> DataFrame:
    """Add ``prediction``: the class with the highest log posterior, the first class on ties."""
    scores = [F.lit(p) + dot_literal(F.col("features"), th) for p, th in zip(priors, thetas)]
    best = F.lit(classes[0])
    best_score = scores[0]
    for cls, sc in zip(classes[1:], scores[1:]):
        best = F.when(sc > best_score, F.lit(cls)).otherwise(best)
        best_score = F.greatest(best_score, sc)
    return df.withColumn("prediction", best.cast("double"))
