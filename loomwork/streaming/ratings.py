"""Structured Streaming jobs that keep the rating tables up to date from a stream of rating files.

Every job reads new Parquet files of raw rating rows as they arrive and processes each micro-batch with
``foreachBatch``. Exactly-once results come from two pieces working together:

- the streaming checkpoint records which files each batch consumed, so a restart resumes after the
  last committed batch and replays at most the batch that was running;
- each batch's writes are idempotent: new events are appended only if no equal event is stored yet
  (an anti-join against the partitions the batch touches), merged tables are recomputed from stored
  events, and quarantine output is written per batch id. A replayed batch therefore changes nothing.

Late rows need no watermark: a late event lands in its own month or day partition, whose stored rows
decide whether it is new, so results equal a batch run over the whole table however late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomwork.operators import ratings
from loomwork.operators.merge import EVENT_SCHEMA, CurrentRatings, _exists, _overwrite_partitions
from loomwork.session import checkpoint_dir
from loomwork.sources.tables import FILM_RATINGS_SCHEMA

EVENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "rated_month"]


def rating_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rating rows of the Parquet files in ``source_dir`` whose names match ``pattern``."""
    reader = spark.readStream.schema(FILM_RATINGS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def append_new_events(spark: SparkSession, events: DataFrame, path: str, partition: str, partition_type: str) -> DataFrame:
    """Append the distinct events not stored yet under ``path``; return the appended rows.

    ``events`` carries the event key columns and ``partition``. Only partitions named by the batch are
    read back, so the check costs the size of the touched partitions, not of the whole table.
    """
    checkpoint_dir(spark)
    batch = events.dropDuplicates([*ratings.EVENT_KEY, partition]).checkpoint(eager=True)
    touched = [r[0] for r in batch.select(partition).distinct().collect()]
    if not touched:
        return batch
    if _exists(spark, path):
        stored = (
            spark.read.schema(f"{EVENT_SCHEMA}, {partition} {partition_type}")
            .parquet(path)
            .where(F.col(partition).isin(touched))
            .select(*ratings.EVENT_KEY, partition)
        )
        batch = batch.join(stored, [*ratings.EVENT_KEY, partition], "left_anti").checkpoint(eager=True)
    batch.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)
    return batch


def _quarantine(batch: DataFrame, root: str, batch_id: int) -> None:
    rejected = ratings.rejected_rows(batch)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")


def _valid_by_month(batch: DataFrame) -> DataFrame:
    valid = ratings.valid_rows(batch).withColumn("rated_month", ratings.utc_month(F.col("timestamp")))
    # Dealt before repeats are dropped, so that a large batch makes more tasks, not larger ones.
    return ratings.dealt(valid, batch.count(), *ratings.PAIR_KEY)


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- clean append-only events


def start_ingest(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append clean distinct events to ``root/events`` (partitioned by ``rated_month``)."""
    root = root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        _quarantine(batch, root, batch_id)
        append_new_events(spark, _valid_by_month(batch), f"{root}/events", "rated_month", "STRING")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    return _run(writer, available_now)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/events"
    if not _exists(spark, path):
        return spark.createDataFrame([], "user_id BIGINT, movie_id BIGINT, rating INT, rated_at TIMESTAMP, rated_month STRING")
    stored = spark.read.schema(f"{EVENT_SCHEMA}, rated_month STRING").parquet(path)
    return stored.select("user_id", "movie_id", "rating", F.timestamp_seconds("timestamp").alias("rated_at"), "rated_month")


# ---------------------------------------------------------------- current ratings


def start_upsert(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the current-ratings table under ``root/store``."""
    root = root.rstrip("/")
    store = CurrentRatings(spark, f"{root}/store")

    def process(batch: DataFrame, batch_id: int) -> None:
        _quarantine(batch, root, batch_id)
        store.merge(ratings.valid_rows(batch))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    return _run(writer, available_now)


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    return CurrentRatings(spark, f"{root.rstrip('/')}/store").read()


# ---------------------------------------------------------------- per-film daily counts


DAILY_SCHEMA = "movie_id BIGINT, day DATE, ratings BIGINT, stars BIGINT, raters BIGINT"


def start_daily_counts(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-film, per-UTC-day counts in ``root/daily`` up to date.

    Events and counts are both partitioned by UTC month, so a batch recomputes the counts of the
    months it touched from the stored events of those months only.
    """
    root = root.rstrip("/")
    events_path, daily_path = f"{root}/events", f"{root}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new_events(spark, _valid_by_month(batch), events_path, "rated_month", "STRING")
        # All months of the batch, not only those with new events: a replay finds its events stored, but maybe not counted.
        month = ratings.utc_month(F.col("timestamp")).alias("rated_month")
        months = [r[0] for r in ratings.valid_rows(batch).select(month).distinct().collect()]
        if not months:
            return
        stored = (
            spark.read.schema(f"{EVENT_SCHEMA}, rated_month STRING")
            .parquet(events_path)
            .where(F.col("rated_month").isin(months))
        )
        # A film's day is one small group, even for the film with most ratings, so its raters are counted where it is dealt to.
        daily = ratings.dealt(stored.withColumn("day", ratings.utc_date(F.col("timestamp"))), stored.count(), "movie_id", "day")
        counts = daily.groupBy("movie_id", "day", "rated_month").agg(
            F.count(F.lit(1)).alias("ratings"),
            F.sum("rating").cast("bigint").alias("stars"),
            F.count_distinct("user_id").alias("raters"),
        )
        _overwrite_partitions(counts.checkpoint(eager=True), daily_path, "rated_month")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    return _run(writer, available_now)


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/daily"
    if not _exists(spark, path):
        return spark.createDataFrame([], DAILY_SCHEMA)
    stored = spark.read.schema(f"{DAILY_SCHEMA}, rated_month STRING").parquet(path)
    return stored.select("movie_id", "day", "ratings", "stars", "raters")
