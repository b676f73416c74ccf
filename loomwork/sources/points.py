"""Sparse labelled point lines (``label index:value index:value ...``, indices from 1) of any width.

A line is cut into tokens once. Each token is checked and read on its own, so lines with hundreds of thousands of columns
parse in one pass. A line with any bad token is quarantined as a whole, never partly read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the dense feature array: indices 1 to 12.
NUM_FEATURES = 12
LARGEST_INDEX = 2**31 - 2
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"


def parse_sparse_points(lines: DataFrame, width: int = LARGEST_INDEX) -> tuple[DataFrame, DataFrame]:
    """Return (points with ``line_no``, ``label``, ``indices``, ``values``; quarantined ``line_no``, ``line``, ``reason``).

    ``indices`` are ascending positions from 0, ``values`` their numbers. Indices above ``width`` are bad tokens.
    """
    tokens = F.split(F.trim("line"), " +")
    # Exploding an array of one keeps the tokens from being cut again wherever they are used.
    cut = lines.select("line_no", "line", F.explode(F.array(tokens)).alias("tokens"))
    cut = cut.select("line_no", "line", F.col("tokens")[0].alias("label"), F.slice("tokens", 2, F.size("tokens")).alias("cells"))

    def cell(token: Column) -> Column:
        index = F.substring_index(token, ":", 1).try_cast("bigint")
        good = token.rlike(rf"^[0-9]+:{_NUMBER}\z") & index.between(1, width)
        return F.when(good, F.struct((index - 1).cast("int").alias("i"), F.substring_index(token, ":", -1).try_cast("double").alias("v")))

    cut = cut.select("line_no", "line", "label", F.explode(F.array(F.array_sort(F.transform("cells", cell)))).alias("cells"))
    indices = F.transform("cells", lambda c: c["i"])
    reason = (
        F.when(F.trim("line") == "", F.lit("blank line"))
        .when(~F.col("label").rlike(rf"^{_NUMBER}\z") | F.exists("cells", lambda c: c.isNull()), F.lit("bad token"))
        .when(F.size(F.array_distinct(indices)) != F.size("cells"), F.lit("repeated index"))
    )
    checked = cut.withColumn("reason", reason)
    points = checked.where(F.col("reason").isNull()).select(
        "line_no", F.col("label").cast("double").alias("label"), indices.alias("indices"), F.transform("cells", lambda c: c["v"]).alias("values")
    )
    return points, checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def parse_points(lines: DataFrame, num_features: int = NUM_FEATURES) -> tuple[DataFrame, DataFrame]:
    """The points of :func:`parse_sparse_points` with a dense array ``features`` of ``num_features`` numbers."""
    points, rejected = parse_sparse_points(lines, num_features)

    def value(k: int) -> Column:
        # Spark may work this out for rejected lines too, before it drops them, so it must not fail on missing or repeated indices.
        return F.coalesce(F.get("values", F.array_position("indices", F.lit(k)).cast("int") - 1), F.lit(0.0))

    features = F.array(*[value(k) for k in range(num_features)])
    return points.select("line_no", "label", features.alias("features")), rejected
