"""Parsers for the delimited text files that the film-rating service delivers.

Viewer and film files separate fields by pipes and may quote a field; rating files separate them by tabs. Each parser
takes lines (``line_no``, ``delivery``, ``line``) and returns the rows it read and the lines it could not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.text import strict_int, strict_long

VIEWER_FIELDS = ["no", "age", "gender", "occupation", "zipCode"]
FILM_FIELDS = ["id", "name", "date", "unknown", "url"]
# A quoted field, with inner quotes doubled, or text that does not start with a quote.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^|]*+)'


def pipe_fields(line: Column) -> Column:
    """Fields of a pipe-delimited line without their quotes, or null if a quoted field does not end where a field can."""
    raw = F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(rf"\|({_FIELD})"), F.lit(1))
    inner = F.transform(raw, lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.rlike(rf"\A{_FIELD}(?:\|{_FIELD})*+\z"), inner)


def _parse(lines: DataFrame, fields: Column, columns: dict[str, Column], bad: Column) -> tuple[DataFrame, DataFrame]:
    split = lines.select("line_no", "delivery", "line", F.explode(F.array(fields)).alias("f")).withColumn("reason", bad)
    rows = split.where("reason is null").select("line_no", "delivery", *(c.alias(name) for name, c in columns.items()))
    return rows, split.where("reason is not null").select("line_no", "delivery", "line", "reason")


def _text(position: int) -> Column:
    return F.nullif(F.get("f", F.lit(position)), F.lit(""))


def parse_viewers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Viewers with ``no`` as a number and all other fields as delivered; missing and empty fields are null."""
    number = strict_long(F.get("f", F.lit(0)))
    bad = F.when(F.col("f").isNull(), "open quote").when(number.isNull(), "no is not a whole number")
    return _parse(lines, pipe_fields(F.col("line")), {"no": number} | {c: _text(k) for k, c in enumerate(VIEWER_FIELDS) if k}, bad)


def parse_films(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Films with their five named fields as delivered; the flags behind them are ignored."""
    bad = F.when(F.col("f").isNull(), "open quote").when(F.trim(F.get("f", F.lit(0))) == "", "no id")
    return _parse(lines, pipe_fields(F.col("line")), {c: _text(k) for k, c in enumerate(FILM_FIELDS)}, bad)


def parse_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rating events; a field that is no whole number of its column's type is null."""
    kinds = {"user_id": strict_long, "movie_id": strict_long, "rating": strict_int, "timestamp": strict_int}
    bad = F.when(F.size("f") < len(kinds), "too few fields")
    return _parse(lines, F.split("line", "\t"), {c: kind(F.get("f", F.lit(k))) for k, (c, kind) in enumerate(kinds.items())}, bad)
