"""The table of current ratings, kept up to date by small merges.

A merge writes only its own events, into a folder of its own. Readers combine what was merged since with the last base, which
holds every pair's current rating and its events. After some merges a new base is written beside the old one. No file is ever
changed or removed, and a folder counts only once it is complete. So a stop between any two writes loses nothing, and events
that are merged again after it are recognised as repeats. One writer at a time may merge; readers are never disturbed.

Folders: ``base/<number>-<id>`` and ``merged/<number of the base it follows>-<id>``. Those of earlier numbers may be archived.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.ratings import EVENT_KEY, PAIR_KEY

EVENT_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating INT, timestamp INT"
BASE_SCHEMA = f"{EVENT_SCHEMA}, versions BIGINT, events ARRAY<STRUCT<timestamp: INT, rating: INT>>"
MERGES = 16  # merges after which a new base is written


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` whose writing has finished, in ascending order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def _overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions that occur in ``df``; rows of one are gathered first, so each gets few files."""
    writer = df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(path)


def _with_current(events: DataFrame) -> DataFrame:
    """One row per pair from its events (``EVENT_KEY``, repeats allowed): the latest one, their number and all of them."""
    per_pair = events.groupBy(*PAIR_KEY).agg(F.array_sort(F.collect_set(F.struct("timestamp", "rating"))).alias("events"))
    latest = F.element_at("events", -1)
    return per_pair.select(*PAIR_KEY, latest["rating"].alias("rating"), latest["timestamp"].alias("timestamp"), F.size("events").cast("bigint").alias("versions"), "events")


class CurrentRatings:
    """Current rating per (user_id, movie_id) under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, merges: int = MERGES):
        self.spark, self.root, self.merges = spark, root.rstrip("/"), merges

    def _state(self) -> tuple[int, str | None, list[str]]:
        """Number of the last base, its path, and the paths of what was merged since."""
        bases = {int(name.split("-")[0]): f"{self.root}/base/{name}" for name in _complete_folders(self.spark, f"{self.root}/base")}
        number = max(bases, default=0)
        merged = [f"{self.root}/merged/{name}" for name in _complete_folders(self.spark, f"{self.root}/merged") if int(name.split("-")[0]) == number]
        return number, bases.get(number), merged

    def merge(self, valid_rows: DataFrame) -> None:
        """Merge valid rating rows (``user_id``, ``movie_id``, ``rating`` int, ``timestamp``)."""
        number, _, merged = self._state()
        events = valid_rows.select(*EVENT_KEY).distinct()
        events.write.parquet(f"{self.root}/merged/{number}-{uuid4().hex}")
        if len(merged) + 1 >= self.merges:
            self.rebase()

    def rebase(self) -> None:
        """Write a new base that holds everything merged so far."""
        number, _, _ = self._state()
        self._table().write.parquet(f"{self.root}/base/{number + 1}-{uuid4().hex}")

    def _table(self) -> DataFrame:
        _, base, merged = self._state()
        stored = self.spark.read.schema(BASE_SCHEMA).parquet(base) if base else self.spark.createDataFrame([], BASE_SCHEMA)
        if not merged:
            return stored
        new = self.spark.read.schema(EVENT_SCHEMA).parquet(*merged)
        if not base:
            return _with_current(new)
        # Only pairs with new events are worked out again.
        touched = new.select(*PAIR_KEY).distinct()
        old = stored.join(touched, PAIR_KEY, "left_semi").select(*PAIR_KEY, F.inline("events"))
        return stored.join(touched, PAIR_KEY, "left_anti").unionByName(_with_current(new.unionByName(old)))

    def read(self) -> DataFrame:
        return self._table().select(*PAIR_KEY, "rating", F.timestamp_seconds("timestamp").alias("rated_at"), "versions")
