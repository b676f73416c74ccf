"""Structured Streaming job that scores page lines with a saved linear model as they arrive.

Scores and lines that are no pages go to two tables, each written by a query of its own. Spark's file sink records which
files belong to a finished batch, so a restart from saved progress neither loses a page nor scores one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomwork.operators.linear import saved_weights, score_linear
from loomwork.sources.pages import page_features, parse_pages
from loomwork.sources.tables import LINES_SCHEMA


def page_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw page lines of the Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_scoring(
    spark: SparkSession, stream: DataFrame, model_path: str, root: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Score every page, labelled or not, into ``root/scores``; other lines go to ``root/quarantine`` with a reason.

    Weights are read from ``model_path`` once, when the queries start. With ``available_now`` the call returns when all
    lines that have arrived are scored.
    """
    scored = score_linear(page_features(stream), saved_weights(spark, model_path))
    _, rejected = parse_pages(stream)
    tables = {"scores": scored.select("line_no", "urlid", "margin", "prediction"), "quarantine": rejected}
    queries = []
    for name, table in tables.items():
        writer = table.writeStream.format("parquet").option("path", f"{root}/{name}")
        writer = writer.option("checkpointLocation", f"{root}/progress/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    if available_now:
        for query in queries:
            query.awaitTermination()
    return tuple(queries)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("line_no BIGINT, urlid BIGINT, margin DOUBLE, prediction DOUBLE").parquet(f"{root}/scores")
