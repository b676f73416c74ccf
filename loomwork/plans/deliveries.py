"""Named jobs that load the delivered text files, and quarantine lines that cannot be read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.plans.common import job_output
from loomwork.sources import deliveries, sinks, tables


def _load(spark: SparkSession, data_dir: str, file: str, parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> DataFrame:
    lines = tables.read_table(spark, data_dir, "delivery_lines").where(F.col("file") == file)
    rows, rejected = parse(lines)
    sinks.write_quarantine(rejected, job_output(spark, data_dir, f"load_{file}", "quarantine"))
    return rows


def load_rating_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating events, typed."""
    return _load(spark, data_dir, "ratings", deliveries.parse_ratings)


def load_viewer_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered viewers."""
    return _load(spark, data_dir, "viewers", deliveries.parse_viewers)


def load_film_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered films."""
    return _load(spark, data_dir, "films", deliveries.parse_films)
