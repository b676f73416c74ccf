"""Readers for the raw tables, each with an explicit schema.

Passing the schema skips inference, pins the types the cleaning rules expect, and lets the Parquet scan
prune columns and push filters. Every reader takes the folder that holds ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("no", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zipCode", T.StringType()),
    ]
)

FILMS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("unknown", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

FILM_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.StringType()),
        T.StructField("timestamp", T.IntegerType()),
    ]
)

LINES_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

DELIVERY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("delivery", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

MATRIX_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "viewers": VIEWERS_SCHEMA,
    "films": FILMS_SCHEMA,
    "film_ratings": FILM_RATINGS_SCHEMA,
    "page_lines": LINES_SCHEMA,
    "point_lines": LINES_SCHEMA,
    "delivery_lines": DELIVERY_LINES_SCHEMA,
    "matrix_entries": MATRIX_ENTRIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewers")


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def read_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def read_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_lines")


def read_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_lines")


def read_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_entries")
