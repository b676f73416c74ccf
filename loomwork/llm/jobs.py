"""Named jobs over a folder of tables: each takes (spark, data_dir) and returns its operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm import (
    collocations,
    cotraining,
    disclosure,
    fingerprints,
    line_dedup,
    mixing,
    near_dedup,
    pieces,
    quality_rules,
    secrets,
    substring_dedup,
)
from loomwork.session import checkpoint_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)  # operators cut long plans there
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(documents(spark, data_dir))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from rules whose accuracies are estimated without labels."""
    return quality_rules.score_quality(documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix to target weights takes of every document."""
    return mixing.mixture(documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_pieces(documents(spark, data_dir), piece_model())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive fingerprints of every document and of an edited copy."""
    return fingerprints.edit_report(documents(spark, data_dir))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that give it away."""
    return disclosure.span_report(disclosure.find_private(documents(spark, data_dir)))


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from two classifiers that teach each other."""
    return cotraining.classify_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    found = substring_dedup.remove_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.secret_report(secrets.find_secrets(documents(spark, data_dir)))


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most firmly."""
    return collocations.best_phrases(documents(spark, data_dir))
