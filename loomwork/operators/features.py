"""Feature preparation: reproducible splits, label indexing, category one-hot, standardization,
column summaries and the two-coordinate scatter reduction.

Fitted state (a category dictionary, per-position means and deviations) is computed by one distributed
aggregation; only model-sized results (one number per feature position) reach the driver, where they
become literals of the scoring projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.arrays import one_hot
from loomwork.functions.hashing import hash_fraction
from loomwork.operators.ordered import dense_index, running_totals

# Seed and train weight of the page splits.
DEFAULT_SEED = 12345
DEFAULT_TRAIN_WEIGHT = 0.9


def split_fraction(key: Column, seed: int = DEFAULT_SEED) -> Column:
    return hash_fraction(seed, key)


def assign_sides(
    df: DataFrame, key: Column, seed: int = DEFAULT_SEED, train_weight: float = DEFAULT_TRAIN_WEIGHT
) -> DataFrame:
    """Add ``u`` (hash fraction of the key) and ``side`` ('train' when ``u < train_weight``, else 'test')."""
    u = split_fraction(key, seed)
    return df.withColumn("u", u).withColumn(
        "side", F.when(F.col("u") < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))
    )


def index_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Labels numbered by frequency, most frequent first, ties by the label's text ascending."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).withColumn("__one", F.lit(1))
    ranked = running_totals(counts, [F.col("rows").desc(), F.col(label).cast("string").asc()], ["__one"])
    return ranked.select(label, (F.col("cum___one") - 1).cast("double").alias("label_index"), "rows")


def category_dictionary(df: DataFrame, column: str = "category") -> DataFrame:
    """Distinct categories numbered from 0 in ascending code-point order."""
    return dense_index(df, column)


def prefix_one_hot(points: DataFrame, column: str = "category") -> DataFrame:
    """Prefix ``features`` with a one-hot of ``column`` over the dictionary of these rows."""
    dictionary = category_dictionary(points, column).cache()
    width = dictionary.count()
    joined = points.join(dictionary, column, "left")
    return joined.withColumn("features", F.concat(one_hot(F.col("idx"), width), F.col("features"))).drop("idx")


def feature_width(df: DataFrame, features: str = "features") -> int:
    row = df.agg(F.max(F.size(features))).first()
    return int(row[0] or 0)


def position_stats(df: DataFrame, width: int, features: str = "features") -> tuple[list[float], list[float]]:
    """Per-position mean and sample standard deviation, from one aggregation."""
    aggs = []
    for k in range(width):
        aggs += [F.avg(F.col(features)[k]), F.stddev_samp(F.col(features)[k])]
    row = df.agg(*aggs).first()
    means = [float(row[2 * k] or 0.0) for k in range(width)]
    stds = [float(row[2 * k + 1] or 0.0) if row[2 * k + 1] is not None else 0.0 for k in range(width)]
    return means, stds


def standardize(df: DataFrame, features: str = "features") -> DataFrame:
    """Centre each position on its mean and divide by its sample deviation; constant positions give 0.0."""
    width = feature_width(df, features)
    means, stds = position_stats(df, width, features)
    scaled = F.array(
        *[
            ((F.col(features)[k] - F.lit(means[k])) / F.lit(stds[k])) if stds[k] > 0 else F.lit(0.0)
            for k in range(width)
        ]
    )
    return df.withColumn(features, scaled)


def column_summary(df: DataFrame, width: int, features: str = "features") -> DataFrame:
    """One row per feature position: mean, min, max, sample variance and non-zero count."""
    aggs = []
    for k in range(width):
        x = F.col(features)[k]
        aggs.append(
            F.struct(
                F.lit(k).alias("pos"),
                F.avg(x).alias("mean"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.var_samp(x).alias("variance"),
                F.count_if(x != 0.0).alias("nonzeros"),
            )
        )
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def log_half_sums(features: str = "features", n: int = 22) -> tuple[Column, Column]:
    """Log of the sums of positions [0, h) and [h - 1, n), h = n div 2; 0 sum gives 0.0, negative null."""
    h = n // 2
    first = F.aggregate(F.slice(F.col(features), 1, h), F.lit(0.0), lambda a, x: a + x)
    second = F.aggregate(F.slice(F.col(features), h, n - h + 1), F.lit(0.0), lambda a, x: a + x)

    def safe_log(s: Column) -> Column:
        return F.when(s == 0.0, F.lit(0.0)).when(s > 0.0, F.ln(s))

    return safe_log(first), safe_log(second)
