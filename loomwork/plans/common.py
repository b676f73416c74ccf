"""Shared plumbing of the named jobs: where a job writes, and the parsed inputs several jobs start from."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from loomwork.session import output_path
from loomwork.sources import pages, points, tables


def job_output(spark: SparkSession, data_dir: str, job: str, *parts: str) -> str:
    """Output folder of ``job`` for the input folder ``data_dir``.

    Outputs of different inputs never share a folder, and a rerun on the same input replaces its own.
    """
    digest = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, job, digest, *parts)


def clean_pages(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return pages.clean_page_features(tables.read_page_lines(spark, data_dir), *fields)


def positional_points(spark: SparkSession, data_dir: str, with_keys: bool = False) -> DataFrame:
    pts, _ = pages.labeled_points(tables.read_page_lines(spark, data_dir), with_keys=with_keys)
    return pts


def sparse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, _ = points.parse_points(tables.read_point_lines(spark, data_dir))
    return pts
