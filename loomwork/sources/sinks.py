"""Writers: clean tables, quarantine folders, CSV and plain text lines.

Writes run in parallel, one file per task, and overwrite what an earlier run left at the same path, so
a rerun replaces its output. Readers of a written table get a fresh scan of the files, which also cuts
the lineage of the plan that produced them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and return a reader of the written table."""
    # Rows of one partition are gathered first, so it gets few files however many tasks there are.
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also types the partition columns, so no partition value is re-inferred.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_quarantine(rejected: DataFrame, path: str, reason: Column | str | None = None) -> None:
    """Write rejected rows, original values kept, with a ``reason`` column."""
    if reason is not None:
        rejected = rejected.withColumn("reason", F.lit(reason) if isinstance(reason, str) else reason)
    rejected.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header line. ``single_file`` funnels all rows through one task; use it for
    small results only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_text_lines(df: DataFrame, path: str, *cols: str, sep: str = ",") -> None:
    """Write one text line per row, joining the given columns with ``sep``; a null is an empty field."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value")
    df.select(line).write.mode("overwrite").text(path)
