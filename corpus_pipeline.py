"""From raw documents to piece ids for training: the stages of a corpus and how to run them.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loomwork.llm import cotraining, line_dedup, mixing, near_dedup, pieces
from loomwork.llm.jobs import documents, piece_model
from loomwork.session import checkpoint_dir, output_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    checkpoint_dir(spark)
    return cotraining.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line, and documents of which nothing is left."""
    checkpoint_dir(spark)
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    checkpoint_dir(spark)
    return near_dedup.without_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut sources so that each has its target share of the words."""
    checkpoint_dir(spark)
    return mixing.mixed_documents(docs)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return pieces.encode_pieces(docs, piece_model())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_targets),
    ("piece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over `documents`; each stage's table is written under the work folder and read by the next."""
    docs = documents(spark, data_dir)
    folder = output_path(spark, "corpus", uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
