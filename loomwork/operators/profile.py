"""Profiling and cleaning of the viewer and film tables.

The profiling reports are written in SQL against registered views, calling the registered
``convert_year`` and ``convert_rating`` functions; the cleaning steps use the same rules as column
expressions. Every aggregate is computed on the executors (partial, then final aggregation), and the
only values that reach the driver are single numbers such as a dictionary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.arrays import one_hot
from loomwork.functions.sql import register_cleaning_functions
from loomwork.functions.text import INTEGER_PATTERN, blank_to_null, release_year, strict_int, strict_long
from loomwork.operators.ordered import dense_index

# Age histogram: 17 right-closed five-year bins (b, b + 5] for b = 0, 5, ..., 80.
AGE_BIN_WIDTH = 5
AGE_BIN_LAST = 80
# Valid cleaned age range.
MIN_AGE, MAX_AGE = 1, 120
# Valid cleaned genders.
GENDERS = ["M", "F"]
# Title suffix ' (YYYY)' removed from film names.
TITLE_YEAR_SUFFIX = r" \([0-9]{4}\)\z"


# ---------------------------------------------------------------- viewers


def clean_viewers(viewers: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Normalized viewers: ``no``, ``age``, ``gender``, ``occupation``, ``zip_code``, ``valid``.

    With ``keep_raw`` the stored fields come along as ``raw_age``, ``raw_gender``, ``raw_occupation``
    and ``raw_zipCode``, so one pass can feed both the clean table and the quarantine.
    """
    age = strict_int("age")
    gender = F.upper(F.trim("gender"))
    raw = [F.col(c).alias(f"raw_{c}") for c in ("age", "gender", "occupation", "zipCode")] if keep_raw else []
    out = viewers.select(
        "no",
        *raw,
        F.when((age >= MIN_AGE) & (age <= MAX_AGE), age).alias("age"),
        F.when(gender.isin(*GENDERS), gender).alias("gender"),
        F.lower(blank_to_null("occupation")).alias("occupation"),
        blank_to_null("zipCode").alias("zip_code"),
    )
    return out.withColumn(
        "valid", F.col("age").isNotNull() & F.col("gender").isNotNull() & F.col("occupation").isNotNull()
    )


def viewer_rejection_reason(clean: DataFrame) -> F.Column:
    return F.concat_ws(
        "; ",
        F.when(F.col("age").isNull(), F.lit("age")),
        F.when(F.col("gender").isNull(), F.lit("gender")),
        F.when(F.col("occupation").isNull(), F.lit("occupation")),
    )


VIEWER_PROFILE_SQL = f"""
WITH counts AS (
  SELECT 'rows' AS section, CAST(NULL AS STRING) AS label, COUNT(*) AS value FROM viewers
  UNION ALL
  SELECT 'gender', gender, COUNT(*) FROM viewers GROUP BY gender
  UNION ALL
  SELECT 'occupations', CAST(NULL AS STRING), COUNT(*) FROM (SELECT occupation FROM viewers GROUP BY occupation)
),
ages AS (
  SELECT TRY_CAST(age AS INT) AS age FROM viewers WHERE age RLIKE '{INTEGER_PATTERN.replace(chr(92), chr(92) * 2)}'
),
binned AS (
  SELECT (CAST(CEIL(age / {AGE_BIN_WIDTH}) AS INT) - 1) * {AGE_BIN_WIDTH} AS bin, COUNT(*) AS n
  FROM ages WHERE age BETWEEN 1 AND {AGE_BIN_LAST + AGE_BIN_WIDTH}
  GROUP BY 1
),
bins AS (SELECT CAST(id * {AGE_BIN_WIDTH} AS INT) AS bin FROM range(0, {AGE_BIN_LAST // AGE_BIN_WIDTH + 1}))
SELECT section, label, value FROM counts
UNION ALL
SELECT 'age_bin', CAST(bins.bin AS STRING), COALESCE(binned.n, 0)
FROM bins LEFT JOIN binned ON bins.bin = binned.bin
"""


def viewer_profile_report(spark: SparkSession, viewers: DataFrame) -> DataFrame:
    """Long-form viewer profile: row count, viewers per stored gender, distinct occupations, age bins."""
    viewers.createOrReplaceTempView("viewers")
    return spark.sql(VIEWER_PROFILE_SQL)


def first_rows(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, as stored, ordered by ``key`` (a top-k per partition)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def occupation_dictionary(viewers: DataFrame) -> DataFrame:
    """Distinct stored occupations numbered from 0 in code-point order; nulls are left out."""
    return dense_index(viewers, "occupation")


def occupation_one_hot(viewers: DataFrame) -> DataFrame:
    """Every viewer's occupation as a full-width zero-one vector over the dictionary."""
    dictionary = occupation_dictionary(viewers).cache()
    width = dictionary.count()
    encoded = viewers.select("no", "occupation").join(dictionary, "occupation", "left")
    return encoded.select("no", one_hot(F.col("idx"), width).alias("occupation_vec"))


# ---------------------------------------------------------------- ratings


def rating_distribution(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """Rows per cleaned rating value, through the registered ``convert_rating`` function."""
    register_cleaning_functions(spark)
    ratings.createOrReplaceTempView("ratings")
    return spark.sql(
        "SELECT convert_rating(rating) AS rating, COUNT(*) AS n FROM ratings GROUP BY convert_rating(rating)"
    )


def rating_range(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """Lowest and highest cleaned rating and the row count, through ``convert_rating``."""
    register_cleaning_functions(spark)
    ratings.createOrReplaceTempView("ratings")
    return spark.sql(
        "SELECT MIN(convert_rating(rating)) AS min_rating, MAX(convert_rating(rating)) AS max_rating, "
        "COUNT(*) AS rows FROM ratings"
    )


# ---------------------------------------------------------------- films


def film_id(films: DataFrame) -> F.Column:
    return strict_long(F.trim("id"))


def film_title(name: F.Column) -> F.Column:
    return blank_to_null(F.regexp_replace(F.trim(name), TITLE_YEAR_SUFFIX, ""))


def clean_films(films: DataFrame) -> DataFrame:
    """Clean catalogue rows (``movie_id``, ``title``, ``release_year``, ``url``) next to the raw fields."""
    return films.select(
        film_id(films).alias("movie_id"),
        film_title(F.col("name")).alias("title"),
        release_year("date").alias("release_year"),
        F.when(F.col("url") != "", F.col("url")).alias("url"),
        "id",
        "name",
        "date",
        "unknown",
        F.col("url").alias("raw_url"),
    )


def movies_per_year(spark: SparkSession, films: DataFrame) -> DataFrame:
    """Films per release year, ascending, through the registered ``convert_year`` function."""
    register_cleaning_functions(spark)
    films.createOrReplaceTempView("films")
    return spark.sql(
        "SELECT convert_year(date) AS release_year, COUNT(*) AS films FROM films "
        "GROUP BY convert_year(date) ORDER BY release_year"
    )


def median_year(films: DataFrame) -> DataFrame:
    """Exact median release year over all films, sentinels included, and the number of films.

    ``median`` keeps one counter per distinct year, so its state is bounded by the number of years.
    """
    return films.select(release_year("date").alias("y")).agg(
        F.median("y").cast("double").alias("median_year"), F.count(F.lit(1)).alias("films")
    )


def impute_year(films: DataFrame, sentinel: int = 1900) -> DataFrame:
    """Replace sentinel years by the median of the other years; flag the replaced rows."""
    years = films.select(film_id(films).alias("movie_id"), release_year("date").alias("release_year"))
    # The fill value is a scalar subquery: Spark computes it once and inlines it into the projection.
    fill = (
        years.where(F.col("release_year") != sentinel)
        .select(F.median("release_year").cast("double"))
        .scalar()
    )
    imputed = F.col("release_year") == sentinel
    return years.select(
        "movie_id",
        "release_year",
        F.when(imputed, fill).otherwise(F.col("release_year").cast("double")).alias("year"),
        imputed.alias("imputed"),
    )
