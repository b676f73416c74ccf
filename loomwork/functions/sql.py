"""SQL functions for queries written against registered views.

The year and rating rules are registered as SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``).
Spark inlines such functions into the plan, so a query that calls them still runs as native expressions.
The bodies match :mod:`loomwork.functions.text`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Year from the last four characters of a date, else 1900.
CONVERT_YEAR_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION convert_year(date STRING) RETURNS INT
RETURN COALESCE(
  CASE WHEN RIGHT(date, 4) RLIKE '^[+-]?[0-9]+\\z' THEN TRY_CAST(RIGHT(date, 4) AS INT) END,
  1900)
"""

# Strict 32-bit integer, else 1.
CONVERT_RATING_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION convert_rating(rating STRING) RETURNS INT
RETURN COALESCE(
  CASE WHEN rating RLIKE '^[+-]?[0-9]+\\z' THEN TRY_CAST(rating AS INT) END,
  1)
"""


def register_cleaning_functions(spark: SparkSession) -> None:
    """Register ``convert_year`` and ``convert_rating`` for SQL queries of this session."""
    spark.sql(CONVERT_YEAR_SQL)
    spark.sql(CONVERT_RATING_SQL)
