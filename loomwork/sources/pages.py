"""Labelled web-page lines: typed pages, cleaned feature tables and positional labelled points.

Two readings of the same tab-separated lines are supported:

- Quote-aware (:func:`parse_pages`): fields split on tabs outside double quotes and decoded. The
  classifiers use this reading, keeping the 21 named numeric features.
- Positional (:func:`labeled_points`): every tab splits and every quote is dropped, the way a plain
  ``split('\\t')`` reads the file. Features run from position 4 (the category score) to the field before
  the label, 22 values on a well-formed line.

Each line is parsed once with native array functions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.arrays import clamp_nonnegative
from loomwork.functions.text import DECIMAL_PATTERN, decimal_or_null, strict_long
from loomwork.functions.tsv import positional_fields, quote_aware_fields

# The 27 fields of a page line, in file order.
PAGE_FIELDS = [
    "url", "urlid", "boilerplate", "alchemy_category", "alchemy_category_score",
    "avglinksize", "commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3", "commonlinkratio_4",
    "compression_ratio", "embed_ratio", "framebased", "frameTagRatio", "hasDomainLink", "html_ratio",
    "image_ratio", "is_news", "lengthyLinkDomain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "numberOfLinks", "numwords_in_url", "parametrizedLinkRatio",
    "spelling_errors_ratio", "label",
]
# The 21 named numeric features the classifiers train on, in file order.
FEATURE_FIELDS = PAGE_FIELDS[5:26]
TEXT_FIELDS = {"url", "boilerplate", "alchemy_category"}
N_FIELDS = len(PAGE_FIELDS)
# First field of a header line.
HEADER_FIRST_FIELD = "url"
# Position of the first positional feature (the category score) and of the category.
POSITIONAL_FIRST_FEATURE = 4
CATEGORY_POSITION = 3
URLID_POSITION = 1


def _once(fields: Column) -> Column:
    """Split each line once: filters are not pushed below ``explode``, so none repeats the split."""
    return F.explode(F.array(fields))


def _split_pages(lines: DataFrame) -> DataFrame:
    """Quote-aware fields of every non-header line, with a well-formedness flag."""
    fields = quote_aware_fields("line")
    return (
        lines.select("line_no", "line", _once(fields).alias("f"))
        .where(F.col("f")[0] != F.lit(HEADER_FIRST_FIELD))
        .withColumn("well_formed", F.size("f") == N_FIELDS)
    )


def _typed_page_columns():
    cols = []
    for k, name in enumerate(PAGE_FIELDS):
        raw = F.col("f")[k]
        if name in TEXT_FIELDS:
            cols.append(raw.alias(name))
        elif name == "urlid":
            cols.append(strict_long(raw).alias(name))
        else:
            cols.append(decimal_or_null(raw).alias(name))
    return cols


def parse_pages(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed page rows and quarantined lines (``line_no``, ``line``, ``reason``) of a page-line table."""
    split = _split_pages(lines)
    pages = split.where("well_formed").select("line_no", *_typed_page_columns())
    rejected = split.where(~F.col("well_formed")).select(
        "line_no", "line", F.format_string("expected %d fields, found %d", F.lit(N_FIELDS), F.size("f")).alias("reason")
    )
    return pages, rejected


def page_features(lines: DataFrame, *fields: str) -> DataFrame:
    """Every page whatever its label: ``line_no``, ``urlid``, 21 named features (non-numbers as 0.0) and label or null.

    Text ``fields`` of the page can come along as they were decoded.
    """
    split = _split_pages(lines).where("well_formed")
    features = F.array(
        *[F.coalesce(decimal_or_null(F.col("f")[PAGE_FIELDS.index(n)]), F.lit(0.0)) for n in FEATURE_FIELDS]
    )
    return split.select(
        "line_no",
        strict_long(F.col("f")[URLID_POSITION]).alias("urlid"),
        features.alias("features"),
        decimal_or_null(F.col("f")[N_FIELDS - 1]).alias("label"),
        *[F.col("f")[PAGE_FIELDS.index(n)].alias(n) for n in fields],
    )


def clean_page_features(lines: DataFrame, *fields: str) -> DataFrame:
    """The pages of :func:`page_features` that are labelled 0 or 1."""
    return page_features(lines, *fields).where(F.col("label").isin(0.0, 1.0))


def nonnegative_page_features(lines: DataFrame) -> DataFrame:
    """Cleaned features with every negative value replaced by 0.0, as naive Bayes requires."""
    return clean_page_features(lines).withColumn("features", clamp_nonnegative("features"))


def missing_category_pages(lines: DataFrame) -> DataFrame:
    """Pages whose decoded category is exactly '?'."""
    split = _split_pages(lines).where("well_formed")
    return split.where(F.col("f")[CATEGORY_POSITION] == "?").select(
        "line_no", strict_long(F.col("f")[URLID_POSITION]).alias("urlid"), F.col("f")[0].alias("url")
    )


def _positional(lines: DataFrame) -> DataFrame:
    f = positional_fields("line")
    n_features = N_FIELDS - 1 - POSITIONAL_FIRST_FEATURE
    raw_features = F.slice(F.col("f"), POSITIONAL_FIRST_FEATURE + 1, n_features)
    bad_feature = F.exists(raw_features, lambda x: (x != "?") & ~x.rlike(DECIMAL_PATTERN))
    label = decimal_or_null(F.element_at(F.col("f"), -1))
    reason = (
        F.when(F.size("f") != N_FIELDS, F.lit("field count"))
        .when(~label.isin(0.0, 1.0) | label.isNull(), F.lit("label"))
        .when(bad_feature, F.lit("feature text"))
    )
    return (
        lines.select("line_no", "line", _once(f).alias("f"))
        .where(F.col("f")[0] != F.lit(HEADER_FIRST_FIELD))
        .select(
            "line_no",
            "line",
            reason.alias("reason"),
            label.alias("label"),
            F.transform(raw_features, lambda x: F.when(x == "?", F.lit(0.0)).otherwise(x.try_cast("double"))).alias(
                "features"
            ),
            F.col("f")[CATEGORY_POSITION].alias("category"),
            strict_long(F.col("f")[URLID_POSITION]).alias("urlid"),
        )
    )


def labeled_points(lines: DataFrame, with_keys: bool = False) -> tuple[DataFrame, DataFrame]:
    """Positional labelled points (``line_no``, ``label``, 22 ``features``) and quarantined lines.

    With ``with_keys`` the points also carry the unquoted ``category`` and ``urlid`` fields.
    """
    parsed = _positional(lines)
    extra = ["category", "urlid"] if with_keys else []
    points = parsed.where(F.col("reason").isNull()).select("line_no", "label", "features", *extra)
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return points, rejected


def labeled_points_nonnegative(lines: DataFrame) -> DataFrame:
    points, _ = labeled_points(lines)
    return points.withColumn("features", clamp_nonnegative("features"))
