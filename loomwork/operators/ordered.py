"""Ordered computations without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` pulls every row into one task. These helpers instead
range-partition the rows by the ordering key, compute per-partition totals (one small row per
partition), turn them into offsets, and finish each partition independently. Only the per-partition
totals, a table of at most ``spark.sql.shuffle.partitions`` rows, is combined globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.session import checkpoint_dir

_PID = "__pid"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order over the rows (unique keys) for the totals to be well defined.
    """
    checkpoint_dir(df.sparkSession)
    # The rows are used twice and must be in the same partitions both times.
    ranged = df.repartitionByRange(_partitions(df), *order).withColumn(_PID, F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(_PID).agg(*[F.sum(v).alias(f"__tot_{v}") for v in values])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in values]
    )
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), _PID)
    return out.select(
        *df.columns, *[(F.col(f"__off_{v}") + F.sum(v).over(within)).alias(f"{prefix}{v}") for v in values]
    )


def dense_index(values: DataFrame, column: str, index_name: str = "idx") -> DataFrame:
    """Number the distinct non-null values of ``column`` 0, 1, 2, ... in ascending order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct().withColumn("__one", F.lit(1))
    numbered = running_totals(distinct, [F.col(column).asc()], ["__one"])
    return numbered.select(column, (F.col("cum___one") - 1).cast("int").alias(index_name))
