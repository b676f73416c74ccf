"""Per-row vector jobs over ``array<double>`` tables: profiles, norms, unit vectors and dot products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.functions.arrays import argmax, array_sum, count_nonzero, dot_literal, l1_norm, l2_norm


def profile(points: DataFrame, vector: str = "features", key: str = "line_no") -> DataFrame:
    v = F.col(vector)
    return points.select(
        key,
        F.size(v).alias("size"),
        count_nonzero(v).alias("nonzeros"),
        argmax(v).alias("argmax"),
        (array_sum(v) / F.size(v)).alias("mean"),
    )


def normalize(points: DataFrame, vector: str = "features", key: str = "line_no") -> DataFrame:
    """L1 and L2 norms and the unit vector; an all-zero vector is left unchanged."""
    v = F.col(vector)
    with_norms = points.select(key, v.alias("v"), l1_norm(v).alias("l1"), l2_norm(v).alias("l2"))
    unit = F.when(F.col("l2") == 0.0, F.col("v")).otherwise(F.transform("v", lambda x: x / F.col("l2")))
    return with_norms.select(key, "l1", "l2", unit.alias("unit"))


def dot_query(points: DataFrame, query: Sequence[float], width: int, vector: str = "features",
              key: str = "line_no") -> DataFrame:
    """Dot product of every row with a constant query vector of the table's width."""
    if len(query) != width:
        raise ValueError(f"query has length {len(query)}, vectors have length {width}")
    return points.select(key, dot_literal(F.col(vector), [float(q) for q in query]).alias("dot"))
