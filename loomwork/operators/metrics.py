"""Binary classification and regression-style metrics as distributed aggregations.

Curve areas group rows by distinct score (a partial aggregation before the shuffle), then take running
positive and negative totals from the highest score down with :func:`running_totals`, which never moves
all scores into one task. The area is a sum of trapezoids whose left edge comes from the running totals
minus the point's own counts, so no ``lag`` across partitions is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators.ordered import running_totals


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``correct``, ``total`` and ``accuracy`` (null when there are no rows)."""
    return df.agg(
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"), F.count(F.lit(1)).alias("total")
    ).select("correct", "total", F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"))


def _curve_points(df: DataFrame, score: str, label: str) -> DataFrame:
    grouped = df.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).cast("bigint").alias("fp"),
    )
    return running_totals(grouped, [F.col("score").desc()], ["tp", "fp"])


def curve_areas(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``roc_area``, ``pr_area``, ``positives`` and ``negatives`` of a score against 0/1 labels.

    ROC points are (FPR, TPR) at each distinct score, counting rows with score >= s as positive, from
    (0, 0) to (1, 1). PR points are (recall, precision), starting at recall 0 with the first precision.
    """
    totals = df.agg(
        F.count_if(F.col(label) == 1.0).alias("positives"), F.count_if(F.col(label) != 1.0).alias("negatives")
    )
    pts = _curve_points(df, score, label)
    pos = totals.select("positives").scalar()
    neg = totals.select("negatives").scalar()
    tp, fp = F.col("cum_tp"), F.col("cum_fp")
    tp0, fp0 = tp - F.col("tp"), fp - F.col("fp")
    tpr, tpr0 = F.try_divide(tp, pos), F.try_divide(tp0, pos)
    fpr, fpr0 = F.try_divide(fp, neg), F.try_divide(fp0, neg)
    precision = tp / (tp + fp)
    precision0 = F.when(tp0 + fp0 == 0, precision).otherwise(tp0 / (tp0 + fp0))
    roc = (fpr - fpr0) * (tpr + tpr0) / 2.0
    pr = (tpr - tpr0) * (precision + precision0) / 2.0
    areas = pts.select(roc.alias("roc"), pr.alias("pr")).agg(
        F.sum("roc").alias("roc_area"), F.sum("pr").alias("pr_area")
    )
    return areas.select(
        "roc_area",
        "pr_area",
        pos.cast("bigint").alias("positives"),
        neg.cast("bigint").alias("negatives"),
    )


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``mse``, ``rmse``, ``r2`` and ``explained_variance`` (mean of (p - mean label)^2) in one pass."""
    p, y = F.col(prediction).cast("double"), F.col(label).cast("double")
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((p - y) * (p - y)).alias("sse"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.sum(p).alias("sp"),
        F.sum(p * p).alias("spp"),
    )
    n = F.col("n").cast("double")
    m = F.col("sy") / n
    sst = F.col("syy") - n * m * m
    mse = F.col("sse") / n
    return s.select(
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"),
        ((F.col("spp") - 2.0 * m * F.col("sp")) / n + m * m).alias("explained_variance"),
    )


def zero_one_report(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``correct``, ``total``, ``accuracy``, ``pr_area``, ``roc_area`` of 0/1 predictions in one aggregation.

    With only two distinct scores the curves have at most two points, so both areas follow from the
    confusion counts: ROC goes (0, 0) -> (FPR, TPR) -> (1, 1); PR starts at recall 0 with the precision
    of the rows predicted 1, then reaches recall 1 at the share of positives. When no row is predicted
    1, the only point is the threshold 0, giving ROC 0.5 and PR equal to the share of positives.
    """
    p, y = F.col(prediction) == 1.0, F.col(label) == 1.0
    c = df.agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    )
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    pos, neg, n = tp + fn, fp + tn, F.col("total").cast("double")
    tpr, fpr = F.try_divide(tp, pos), F.try_divide(fp, neg)
    any_ones = (tp + fp) > 0
    roc = F.when(any_ones, fpr * tpr / 2.0 + (1.0 - fpr) * (tpr + 1.0) / 2.0).otherwise(F.lit(0.5))
    prec1, prec0 = tp / (tp + fp), F.try_divide(pos, n)
    pr = F.when(any_ones, tpr * prec1 + (1.0 - tpr) * (prec1 + prec0) / 2.0).otherwise(prec0)
    return c.select(
        "correct", "total", F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
        pr.alias("pr_area"), roc.alias("roc_area"),
    )
