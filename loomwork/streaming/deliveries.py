"""Structured Streaming job that sets aside the rating lines of delivered files that cannot be used, and counts them.

Every micro-batch writes its rejected lines and their counts to folders of its own. A batch that runs again after a stop
replaces what it wrote before, so no line is lost or counted twice, and the report is the sum over all batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomwork.functions.text import star_rating, strict_int, strict_long
from loomwork.operators.merge import _exists
from loomwork.sources.tables import DELIVERY_LINES_SCHEMA


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines of the Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(DELIVERY_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def line_rejection_reason(line: Column) -> Column:
    """First check that a tab-separated rating line (viewer, film, rating, timestamp) fails, or null."""
    fields = F.split(line, "\t")
    user, film, rating, time = (F.get(fields, F.lit(k)) for k in range(4))
    return (
        F.when(F.size(fields) < 4, "bad_line")
        .when(strict_long(user).isNull() | strict_long(film).isNull(), "null_key")
        .when(strict_int(time).isNull(), "null_time")
        .when(star_rating(rating).isNull(), "bad_rating")
    )


def start_quarantine(lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Write rejected rating lines to ``root/quarantine`` and their counts by delivery and reason to ``root/counts``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/quarantine/batch_id={batch_id}"
        rejected = batch.where(F.col("file") == "ratings").withColumn("reason", line_rejection_reason(F.col("line")))
        rejected = rejected.where(F.col("reason").isNotNull()).select("line_no", "delivery", "line", "reason")
        rejected.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.schema(rejected.schema).parquet(folder)
        counts = written.groupBy("delivery", "reason").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines so far by ``delivery`` and ``reason``."""
    schema = "delivery BIGINT, reason STRING, rows BIGINT"
    if not _exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/counts").groupBy("delivery", "reason").agg(F.sum("rows").alias("rows"))
