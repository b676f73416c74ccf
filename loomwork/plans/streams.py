"""Named streaming jobs: run the rating stream over a folder's rating table until it is caught up.

Each job uses a checkpoint under its output folder, so running it again resumes from saved progress:
files already consumed are not read again and the result tables stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.operators.merge import _exists
from loomwork.plans import models
from loomwork.plans.common import job_output
from loomwork.sources.tables import table_path
from loomwork.streaming import deliveries as delivery_jobs
from loomwork.streaming import pages as page_jobs
from loomwork.streaming import ratings as stream_jobs


def _table_pattern(data_dir: str, name: str) -> str:
    """Path of a table for a stream, whether it is stored as one file or as a folder of part files."""
    # Only a pattern may stand for a single file as well as for a folder; this one matches just the table.
    return table_path(data_dir, name).removesuffix("t") + "[t]"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.rating_stream(spark, _table_pattern(data_dir, "film_ratings"))


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_output(spark, data_dir, "stream_ratings_ingest")
    stream_jobs.start_ingest(spark, _stream(spark, data_dir), root)
    return stream_jobs.read_ingested(spark, root)


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_output(spark, data_dir, "stream_ratings_upsert")
    stream_jobs.start_upsert(spark, _stream(spark, data_dir), root)
    return stream_jobs.read_upserted(spark, root)


def stream_film_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_output(spark, data_dir, "stream_film_daily_counts")
    stream_jobs.start_daily_counts(spark, _stream(spark, data_dir), root)
    return stream_jobs.read_daily_counts(spark, root)


def stream_rating_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what each delivery of rating lines had rejected, by reason, as the lines arrive."""
    root = job_output(spark, data_dir, "stream_rating_quarantine_report")
    lines = delivery_jobs.delivery_stream(spark, _table_pattern(data_dir, "delivery_lines"))
    delivery_jobs.start_quarantine(lines, root)
    return delivery_jobs.read_quarantine_report(spark, root)


def stream_page_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages as they arrive with the SVM that was fitted and saved before the first one."""
    root = job_output(spark, data_dir, "stream_page_scoring")
    if not _exists(spark, f"{root}/model/_SUCCESS"):
        models.save_svm(spark, data_dir, f"{root}/model")
    stream = page_jobs.page_stream(spark, _table_pattern(data_dir, "page_lines"))
    page_jobs.start_scoring(spark, stream, f"{root}/model", root)
    return page_jobs.read_scores(spark, root)
