"""Named jobs over the sparse point lines and the coordinate matrix entries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loomwork.operators import matrices, vectors
from loomwork.plans.common import job_output, sparse_points
from loomwork.sources import points, sinks, tables

WIDTH = points.NUM_FEATURES
# Default query vector of the dot-product job: 1, 2, ..., 12.
DEFAULT_QUERY = [float(k) for k in range(1, WIDTH + 1)]


def read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, rejected = points.parse_points(tables.read_point_lines(spark, data_dir))
    sinks.write_quarantine(rejected, job_output(spark, data_dir, "read_libsvm", "quarantine"))
    return parsed


def row_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.row_shape(sparse_points(spark, data_dir))


def indexed_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.indexed_shape(sparse_points(spark, data_dir))


def coordinate_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.coordinate_shape(tables.read_matrix_entries(spark, data_dir))


def _cells(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return matrices.cells(tables.read_matrix_entries(spark, data_dir), name)


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.add(_cells(spark, data_dir, "a"), _cells(spark, data_dir, "b"))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.transpose_multiply(_cells(spark, data_dir, "a"), _cells(spark, data_dir, "b"))


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.transpose(_cells(spark, data_dir, "a"))


def matrix_column(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    return matrices.column(_cells(spark, data_dir, "a"), k)


def compare_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.compare(_cells(spark, data_dir, "a"), _cells(spark, data_dir, "b"))


def svd(spark: SparkSession, data_dir: str, k: int = WIDTH) -> DataFrame:
    """Singular values and right vectors of the point matrix; U is written as a distributed table."""
    # Two passes read the points (Gram matrix, then U), so they are parsed once and persisted.
    pts = sparse_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        s, v = matrices.svd(pts, WIDTH, k)
        u = matrices.left_factor(pts, s, v)
        u.write.mode("overwrite").parquet(job_output(spark, data_dir, "svd", "u"))
    finally:
        pts.unpersist()
    return matrices.spectrum_table(spark, s, v, "singular_value", "v")


def gram_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigen-decomposition of the sample covariance matrix of the point features."""
    cov, _, _ = matrices.gram_matrix(sparse_points(spark, data_dir), WIDTH, centre=True)
    values, vecs = matrices.eigen_decomposition(cov)
    return matrices.spectrum_table(spark, values, vecs, "eigenvalue", "vector")


def vector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.profile(sparse_points(spark, data_dir))


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.normalize(sparse_points(spark, data_dir))


def vector_dot(spark: SparkSession, data_dir: str, query=None) -> DataFrame:
    return vectors.dot_query(sparse_points(spark, data_dir), DEFAULT_QUERY if query is None else query, WIDTH)
