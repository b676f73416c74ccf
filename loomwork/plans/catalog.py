"""Named jobs over the viewer and film tables: ingestion, profiling and year cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators import profile
from loomwork.plans.common import job_output
from loomwork.sources import sinks, tables


def ingest_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every viewer row; write the clean table and quarantine rows missing age, gender or occupation."""
    staged = profile.clean_viewers(tables.read_viewers(spark, data_dir), keep_raw=True)
    clean = staged.select("no", "age", "gender", "occupation", "zip_code", "valid")
    written = sinks.write_table(clean, job_output(spark, data_dir, "ingest_viewers", "clean"))
    invalid = staged.where(~F.col("valid")).select(
        "no",
        *[F.col(f"raw_{c}").alias(c) for c in ("age", "gender", "occupation", "zipCode")],
        profile.viewer_rejection_reason(staged).alias("reason"),
    )
    sinks.write_quarantine(invalid, job_output(spark, data_dir, "ingest_viewers", "quarantine"))
    return written


def ingest_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean film catalogue: numeric id, title without its year suffix, release year and url."""
    raw = tables.read_films(spark, data_dir)
    staged = profile.clean_films(raw)
    good = staged.where(F.col("movie_id").isNotNull()).select("movie_id", "title", "release_year", "url")
    bad = staged.where(F.col("movie_id").isNull()).select(
        "id", "name", "date", "unknown", F.col("raw_url").alias("url"), F.lit("id is not a whole number").alias("reason")
    )
    sinks.write_quarantine(bad, job_output(spark, data_dir, "ingest_films", "quarantine"))
    return sinks.write_table(good, job_output(spark, data_dir, "ingest_films", "clean"))


def viewer_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.viewer_profile_report(spark, tables.read_viewers(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return profile.first_rows(tables.read_viewers(spark, data_dir), "no", n)


def occupation_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.occupation_dictionary(tables.read_viewers(spark, data_dir))


def occupation_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.occupation_one_hot(tables.read_viewers(spark, data_dir))


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.movies_per_year(spark, tables.read_films(spark, data_dir))


def median_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.median_year(tables.read_films(spark, data_dir))


def impute_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.impute_year(tables.read_films(spark, data_dir))
