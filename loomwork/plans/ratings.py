"""Named jobs over the rating events: ingestion, typing, upserts, validation and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.text import DECIMAL_PATTERN
from loomwork.operators import analytics, profile, ratings
from loomwork.operators.merge import CurrentRatings
from loomwork.plans.common import job_output
from loomwork.sources import sinks, tables

EVENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "rated_month"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_film_ratings(spark, data_dir)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean event table partitioned by ``rated_month``; invalid rows quarantined with a reason."""
    raw = _raw(spark, data_dir)
    sinks.write_quarantine(ratings.rejected_rows(raw), job_output(spark, data_dir, "ingest_ratings", "quarantine"))
    clean = ratings.with_event_time(ratings.events(raw)).select(*EVENT_COLUMNS)
    return sinks.write_table(clean, job_output(spark, data_dir, "ingest_ratings", "events"), ["rated_month"])


def read_typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(userId, movieId, float rating) of every row whose rating is a decimal number; the rest quarantined."""
    raw = _raw(spark, data_dir)
    trimmed = F.trim("rating")
    ok = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & trimmed.rlike(DECIMAL_PATTERN)
    ok = F.coalesce(ok, F.lit(False))
    rejected = raw.where(~ok).withColumn("reason", F.lit("rating is not a decimal number or an id is missing"))
    sinks.write_quarantine(rejected, job_output(spark, data_dir, "read_typed_ratings", "quarantine"))
    return raw.where(ok).select(
        F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), trimmed.cast("float").alias("rating")
    )


def current_store(spark: SparkSession, data_dir: str, job: str = "upsert_ratings") -> CurrentRatings:
    return CurrentRatings(spark, job_output(spark, data_dir, job, "store"))


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every valid rating row into the current-ratings table and return the table."""
    store = current_store(spark, data_dir)
    store.merge(ratings.valid_rows(_raw(spark, data_dir)))
    return store.read()


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.quality_report(_raw(spark, data_dir), tables.read_viewers(spark, data_dir), tables.read_films(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_distribution(spark, _raw(spark, data_dir))


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_range(spark, _raw(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.events(_raw(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.current_ratings(_raw(spark, data_dir))


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.film_rating_stats(_current(spark, data_dir), tables.read_films(spark, data_dir))


def top_rated_films(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 20) -> DataFrame:
    return analytics.top_rated_films(_current(spark, data_dir), tables.read_films(spark, data_dir), k, min_ratings)


def ratings_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ratings_by_demographic(_current(spark, data_dir), tables.read_viewers(spark, data_dir))


def occupation_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.occupation_rating_profile(_current(spark, data_dir), tables.read_viewers(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_rating_trend(ratings.events(_raw(spark, data_dir), "user_id"))


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ratings_by_release_year(_current(spark, data_dir), tables.read_films(spark, data_dir))


def rating_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current rating beside its viewer's and its film's cleaned fields, written by month."""
    wide = analytics.wide_ratings(_current(spark, data_dir), tables.read_viewers(spark, data_dir), tables.read_films(spark, data_dir))
    return sinks.write_table(wide, job_output(spark, data_dir, "rating_wide_table"), ["rated_month"])


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new viewers who rate films in later months."""
    return analytics.viewer_retention(ratings.valid_rows(_raw(spark, data_dir)))


def viewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    # Dealt by viewer, since a viewer has few events beside the whole: all groupings then share one shuffle.
    ev = ratings.events(_raw(spark, data_dir), "user_id")
    return analytics.viewer_activity(ratings.current_from_events(ev, first=F.min("timestamp")))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_raters(ratings.valid_rows(_raw(spark, data_dir)))


def approx_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_activity_percentiles(_events(spark, data_dir))


def heavy_hitter_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.heavy_hitter_films(_events(spark, data_dir), k)
