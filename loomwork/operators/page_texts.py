"""Words of the pages' titles and bodies: a classifier and the themes that they fall into."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.ordered import dense_index
from loomwork.operators.wide import project, sparse_svd
from loomwork.session import computed_once

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def text_words(boilerplate: Column) -> Column:
    """Lower-case words of the texts ``title`` and ``body`` of a JSON object, repeats included."""
    json = F.replace(boilerplate, F.lit("\t"), F.lit(" "))  # JSON allows no raw tab in a text
    texts = F.concat_ws("\n", F.get_json_object(json, "$.title"), F.get_json_object(json, "$.body"))
    words = F.transform(F.regexp_extract_all(texts, F.lit(WORD), F.lit(0)), F.lower)
    # Of broken JSON the first fields could still be read.
    return F.when(F.json_object_keys(json).isNotNull(), words).otherwise(F.array().cast("array<string>"))


def count_words(pages: DataFrame, *columns: str) -> DataFrame:
    """``word`` and its count ``n`` for every page: ``columns`` must tell pages apart."""
    return pages.select(*columns, F.explode(text_words(F.col("boilerplate"))).alias("word")).groupBy(*columns, "word").agg(F.count("*").alias("n"))


def classify_by_words(pages: DataFrame, is_train: Column) -> DataFrame:
    """Naive Bayes on word counts: ``line_no``, ``margin``, ``prediction`` and ``label`` of the pages that do not train.

    ``pages`` has ``line_no``, ``label`` (0.0 or 1.0) and ``boilerplate``. Words that no training page has are ignored.
    """
    pages = pages.withColumn("train", is_train)
    words = computed_once(count_words(pages, "line_no", "label", "train"))
    by_class = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"c{k}") for k in (0, 1)]
    known = computed_once(words.where("train").groupBy("word").agg(*by_class))
    rows = pages.where("train").agg(*[F.count_if(F.col("label") == k).alias(f"n{k}") for k in (0, 1)]).first()
    total = known.agg(F.count("*").alias("v"), *[F.coalesce(F.sum(f"c{k}"), F.lit(0)).alias(f"c{k}") for k in (0, 1)]).first()
    chance = [F.log((F.col(f"c{k}") + 1) / F.lit(float(total[f"c{k}"] + total.v))) for k in (0, 1)]
    evidence = known.select("word", (chance[1] - chance[0]).alias("weight"))
    sums = words.where(~F.col("train")).join(evidence, "word").groupBy("line_no").agg(F.sum(F.col("n") * F.col("weight")).alias("sum"))
    prior = float(np.log((rows.n1 + 1) / (rows.n0 + 1)))
    scored = pages.where(~F.col("train")).select("line_no", "label").join(sums, "line_no", "left")
    scored = scored.withColumn("margin", F.lit(prior) + F.coalesce("sum", F.lit(0.0)))
    return scored.select("line_no", "margin", F.when(F.col("margin") > 0, 1.0).otherwise(0.0).alias("prediction"), "label")


def weighted_words(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The page-by-word matrix and its columns: (``line_no``, ``indices``, ``values``) and (``word``, ``idx``).

    An entry is the word's count times ln(pages / pages with the word). Rows have length 1, or 0 if all entries are.
    """
    counts = computed_once(count_words(pages, "line_no"))
    number = pages.count()
    columns = computed_once(dense_index(counts, "word"))
    spread = counts.groupBy("word").agg(F.log(F.lit(float(number)) / F.count("*")).alias("rarity")).where(F.col("rarity") > 0)
    cells = counts.join(spread, "word").join(columns, "word").select("line_no", "idx", (F.col("n") * F.col("rarity")).alias("v"))
    rows = cells.groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("idx", "v"))).alias("cells"), F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    rows = rows.select("line_no", F.col("cells.idx").alias("indices"), F.transform("cells", lambda c: c["v"] / F.col("length")).alias("values"))
    none = [F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c) for c, kind in (("indices", "int"), ("values", "double"))]
    return pages.select("line_no").join(rows, "line_no", "left").select("line_no", *none), columns


def find_themes(spark: SparkSession, pages: DataFrame, themes: int, top: int) -> tuple[DataFrame, DataFrame]:
    """Main themes of the pages and the ``top`` words that mark each, and every page's share of them.

    Returns (``theme``, ``rank``, ``singular_value``, ``word``, ``weight``) and (``line_no``, ``weights``).
    """
    rows, columns = weighted_words(pages)
    rows = computed_once(rows)
    s, v = sparse_svd(rows, columns.count(), themes)
    marked = []
    for theme, value in enumerate(s):
        size = np.abs(v[:, theme])
        # Columns are numbered in the order of their words, which decides between equal weights.
        first = np.lexsort((np.arange(len(size)), -size))[:top]
        marked += [(theme + 1, rank, float(value), int(i), float(v[i, theme])) for rank, i in enumerate(first, 1)]
    table = spark.createDataFrame(marked, "theme int, rank int, singular_value double, idx int, weight double")
    return table.join(columns, "idx").select("theme", "rank", "singular_value", "word", "weight"), project(rows, v)
