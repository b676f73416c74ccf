"""Named jobs over the labelled web-page lines: parsing, feature tables, splits and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.hashing import hash_fraction
from loomwork.operators import features, metrics, page_texts
from loomwork.plans.common import clean_pages, job_output, positional_points
from loomwork.session import computed_once
from loomwork.sources import pages, sinks, tables

# Rule used to demonstrate the metrics: predict 1 when lengthyLinkDomain (feature 13) equals 1.
RULE_FEATURE = pages.FEATURE_FIELDS.index("lengthyLinkDomain")
# Score used to demonstrate the curve areas: commonlinkratio_1 (feature 1).
SCORE_FEATURE = pages.FEATURE_FIELDS.index("commonlinkratio_1")
# Pages whose urlid hashes to this share or more are held out.
TRAIN_WEIGHT = 0.9
SPLIT_SEED = 12345
POSITIONAL_WIDTH = pages.N_FIELDS - 1 - pages.POSITIONAL_FIRST_FEATURE


def parse_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, rejected = pages.parse_pages(tables.read_page_lines(spark, data_dir))
    sinks.write_quarantine(rejected, job_output(spark, data_dir, "parse_page_lines", "quarantine"))
    return parsed


def page_features_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pages(spark, data_dir)


def page_features_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.nonnegative_page_features(tables.read_page_lines(spark, data_dir))


def missing_category_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.missing_category_pages(tables.read_page_lines(spark, data_dir))


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, rejected = pages.labeled_points(tables.read_page_lines(spark, data_dir))
    sinks.write_quarantine(rejected, job_output(spark, data_dir, "labeled_points", "quarantine"))
    return pts


def labeled_points_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.labeled_points_nonnegative(tables.read_page_lines(spark, data_dir))


def category_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional points prefixed with the one-hot of their category (keys kept for splitting)."""
    return features.prefix_one_hot(positional_points(spark, data_dir, with_keys=True), "category")


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_points(spark, data_dir).select("line_no", "label", "features")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize(positional_points(spark, data_dir))


def scaled_category_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize(category_points(spark, data_dir))


def scaled_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_category_points(spark, data_dir).select("line_no", "label", "features")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.column_summary(positional_points(spark, data_dir), POSITIONAL_WIDTH)


def page_feature_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two log-sum coordinates per point, also written as 'x,y' text lines for plotting."""
    x, y = features.log_half_sums("features", POSITIONAL_WIDTH)
    coords = positional_points(spark, data_dir).select("line_no", x.alias("x"), y.alias("y"))
    out = job_output(spark, data_dir, "page_feature_scatter", "lines")
    sinks.write_text_lines(coords, out, "x", "y")
    return coords


def split_pages(spark: SparkSession, data_dir: str, train_weight: float = TRAIN_WEIGHT, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned pages with ``u`` and ``side`` by the hash of ``seed:urlid``."""
    return features.assign_sides(clean_pages(spark, data_dir), F.col("urlid"), seed, train_weight)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_pages(spark, data_dir).select("line_no", "urlid", "u", "side")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.index_labels(clean_pages(spark, data_dir))


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rule = F.when(F.col("features")[RULE_FEATURE] == 1.0, F.lit(1.0)).otherwise(F.lit(0.0))
    return clean_pages(spark, data_dir).select(rule.alias("prediction"), "label")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(_rule_predictions(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(_rule_predictions(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pages(spark, data_dir).select(F.col("features")[SCORE_FEATURE].alias("score"), "label")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.curve_areas(_scores(spark, data_dir)).select("roc_area", "positives", "negatives")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.curve_areas(_scores(spark, data_dir)).select("pr_area")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    typed, _ = pages.parse_pages(tables.read_page_lines(spark, data_dir))
    return computed_once(typed.select("line_no", "urlid", "label", "boilerplate"))


def page_text_classification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out pages by the words of their title and body."""
    labelled = _texts(spark, data_dir).where(F.col("label").isin(0.0, 1.0))
    u = hash_fraction(SPLIT_SEED, F.col("urlid"))
    return page_texts.classify_by_words(labelled, F.coalesce(u < TRAIN_WEIGHT, F.lit(True)))


def page_themes(spark: SparkSession, data_dir: str, themes: int = 10, words: int = 10) -> DataFrame:
    """The pages' main themes and the words that mark them; each page's part in them is written."""
    marked, parts = page_texts.find_themes(spark, _texts(spark, data_dir), themes, words)
    parts.write.mode("overwrite").parquet(job_output(spark, data_dir, "page_themes", "pages"))
    return marked
