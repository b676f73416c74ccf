"""Rating events: validation, redelivery removal, current ratings and a validation report.

Vocabulary used across the rating jobs:

- *valid row*: ``user_id``, ``movie_id`` and ``timestamp`` are present and the rating, trimmed of ASCII
  spaces, is exactly one of ``1`` to ``5``.
- *event*: a distinct valid ``(user_id, movie_id, rating, timestamp)``; exact redeliveries count once,
  a re-rating of the same pair is an event of its own.
- *current rating*: per ``(user_id, movie_id)``, the event with the latest timestamp, the higher rating
  on a tie, with ``versions`` = number of events of the pair.

Both tables are keyed by the pair, so they are built after a single shuffle on ``(user_id, movie_id)``:
the distinct step and the per-pair step reuse that partitioning. No key of the pair grows with the
heaviest film, because the film's rows spread over all of its viewers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.text import star_rating, strict_long

EVENT_KEY = ["user_id", "movie_id", "rating", "timestamp"]
PAIR_KEY = ["user_id", "movie_id"]
# Rows that one task groups at a time. Their hash tables take some hundred bytes a row.
ROWS_PER_TASK = 500_000


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """``YYYY-MM`` of epoch seconds in UTC, independent of the session time zone."""
    return F.date_format(utc_date(epoch_seconds), "yyyy-MM")


def rejection_reason(raw: DataFrame) -> Column:
    """First failed validation check of a raw rating row, or null when the row is valid."""
    return (
        F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit("null_key"))
        .when(F.col("timestamp").isNull(), F.lit("null_time"))
        .when(star_rating("rating").isNull(), F.lit("bad_rating"))
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Valid rows typed as ``user_id``, ``movie_id``, ``rating`` int, ``timestamp`` int."""
    return raw.where(rejection_reason(raw).isNull()).select(
        "user_id", "movie_id", star_rating("rating").alias("rating"), "timestamp"
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Invalid rows with their original values and a ``reason``."""
    return raw.withColumn("reason", rejection_reason(raw)).where(F.col("reason").isNotNull())


def dealt_tasks(rows: DataFrame, number: int) -> int:
    """How many tasks ``number`` rows are dealt into: one per core, or more if a task got over ``ROWS_PER_TASK`` then."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-number // ROWS_PER_TASK))


def dealt(rows: DataFrame, number: int, *keys: str) -> DataFrame:
    """Shuffle ``rows``, about ``number`` of them, by ``keys`` into so many tasks that each gets at most ``ROWS_PER_TASK`` or so.

    Groupings by these and further columns need no other shuffle. Their memory in a task stays the same as tables grow.
    """
    return rows.repartition(dealt_tasks(rows, number), *keys)


def events(raw: DataFrame, *keys: str) -> DataFrame:
    """Distinct valid events: ``user_id``, ``movie_id``, ``rating``, ``timestamp``.

    They are dealt by the pair, or by ``keys`` out of it. What is grouped by these columns afterwards reuses that shuffle.
    """
    return dealt(valid_rows(raw), raw.count(), *(keys or PAIR_KEY)).dropDuplicates(EVENT_KEY)


def with_event_time(ev: DataFrame) -> DataFrame:
    """Add ``rated_at`` (UTC instant) and ``rated_month`` ('YYYY-MM' in UTC)."""
    return ev.withColumn("rated_at", F.timestamp_seconds("timestamp")).withColumn(
        "rated_month", utc_month(F.col("timestamp"))
    )


def current_from_events(ev: DataFrame, **more: Column) -> DataFrame:
    """Current rating per pair from distinct events (``user_id``, ``movie_id``, ``rating``, ``timestamp``).

    ``more`` names further aggregates of a pair's events.
    """
    latest = F.max(F.struct("timestamp", "rating")).alias("latest")
    added = [value.alias(name) for name, value in more.items()]
    return ev.groupBy(*PAIR_KEY).agg(latest, F.count(F.lit(1)).alias("versions"), *added).select(
        *PAIR_KEY,
        F.col("latest.rating").alias("rating"),
        F.col("latest.timestamp").alias("timestamp"),
        "versions",
        *more,
    )


def current_ratings(raw: DataFrame) -> DataFrame:
    """Current rating per ``(user_id, movie_id)``: ``rating``, ``timestamp``, ``versions``."""
    return current_from_events(events(raw))


def quality_report(raw: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Count rating rows by their first failed check; ``rows`` sums to the input row count."""
    staged = raw.select(
        "user_id", "movie_id", "timestamp", F.trim("rating").alias("trimmed"), rejection_reason(raw).alias("reason")
    )
    failed = staged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    # Dealt by viewer before they are grouped: hardly any rows are copies, so partial groups would only fill memory.
    copies = (
        dealt(staged.where(F.col("reason").isNull()), raw.count(), "user_id")
        .groupBy("user_id", "movie_id", "timestamp", "trimmed")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    known_viewers = viewers.select(F.col("no").alias("user_id")).distinct().withColumn("known_viewer", F.lit(True))
    known_films = (
        films.select(strict_long("id").alias("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
        .withColumn("known_film", F.lit(True))
    )
    # Every copy but one is a repeat; the kept copy takes its viewer and film status.
    per_film = (
        copies.join(known_viewers, "user_id", "left")
        .groupBy("movie_id", "known_viewer")
        .agg(F.count(F.lit(1)).alias("kept"), F.sum(F.col("copies") - 1).alias("repeats"))
    )
    status = (
        F.when(F.col("known_viewer").isNull(), F.lit("unknown_viewer"))
        .when(F.col("known_film").isNull(), F.lit("unknown_film"))
        .otherwise(F.lit("ok"))
    )
    counted = per_film.join(known_films, "movie_id", "left").select(
        F.explode(
            F.array(
                F.struct(F.lit("repeat").alias("reason"), F.col("repeats").alias("rows")),
                F.struct(status.alias("reason"), F.col("kept").alias("rows")),
            )
        ).alias("r")
    ).select("r.reason", "r.rows")
    summed = counted.groupBy("reason").agg(F.sum("rows").alias("rows"))
    return summed.unionByName(failed).where(F.col("rows") > 0).select(
        "reason", F.col("rows").cast("bigint").alias("rows")
    )
