"""Distributed matrices held as tables: coordinate entries ``(i, j, value)`` and row vectors.

Cell operations are grouped sums and joins on the cell or inner index, so they partition by key and
scale with the number of stored cells. Decompositions of tall, narrow matrices use the Gram route: one
distributed pass forms the d x d Gram (or covariance) matrix from per-partition BLAS products, the driver decomposes that small
matrix with NumPy, and the left factor ``U = A V / s`` is a per-row projection with the small V as
literals. Only d x d numbers ever reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.arrays import dot, double_array

# Singular values below this fraction of the largest are treated as zero.
RELATIVE_RANK_TOL = 1e-6


# ---------------------------------------------------------------- coordinate entries


def cells(entries: DataFrame, name: str) -> DataFrame:
    """Stored cells of one named matrix: null values dropped, repeated rows of a cell summed."""
    return (
        entries.where((F.col("name") == name) & F.col("value").isNotNull())
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
    )


def coordinate_shape(entries: DataFrame) -> DataFrame:
    """Per matrix name: rows (max i + 1), columns (max j + 1), stored entries and distinct cells."""
    valid = entries.where(F.col("value").isNotNull())
    per_cell = valid.groupBy("name", "i", "j").agg(F.count(F.lit(1)).alias("n"))
    return per_cell.groupBy("name").agg(
        (F.max("i") + 1).alias("num_rows"),
        (F.max("j") + 1).alias("num_cols"),
        F.sum("n").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("cells"),
    )


def add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise sum; a cell missing on one side counts as 0, zero sums are kept."""
    return a.unionByName(b).groupBy("i", "j").agg(F.sum("value").alias("value"))


def transpose(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def column(a: DataFrame, k: int) -> DataFrame:
    return a.where(F.col("j") == k).select("i", "value")


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Matrix product ``left * right``: join on the inner index, then a grouped sum per output cell."""
    l_ = left.select(F.col("i").alias("p"), F.col("j").alias("r"), F.col("value").alias("lv"))
    r_ = right.select(F.col("i").alias("r"), F.col("j").alias("q"), F.col("value").alias("rv"))
    return (
        l_.join(r_, "r")
        .groupBy(F.col("p").alias("i"), F.col("q").alias("j"))
        .agg(F.sum(F.col("lv") * F.col("rv")).alias("value"))
    )


def transpose_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """``transpose(a) * b``: join both on their row index r; C(p, q) = sum_r A(r, p) B(r, q)."""
    return multiply(transpose(a), b)


def compare(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise comparison masks over cells stored in either matrix; a missing cell is 0."""
    joined = a.withColumnRenamed("value", "a").join(b.withColumnRenamed("value", "b"), ["i", "j"], "full")
    av, bv = F.coalesce("a", F.lit(0.0)), F.coalesce("b", F.lit(0.0))
    return joined.select(
        "i", "j", av.alias("a"), bv.alias("b"),
        (av == bv).alias("eq"), (av < bv).alias("lt"), (av <= bv).alias("le"),
        (av > bv).alias("gt"), (av >= bv).alias("ge"),
    )


# ---------------------------------------------------------------- row matrices


def row_shape(rows: DataFrame, vector: str = "features") -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("num_rows"), F.max(F.size(vector)).cast("bigint").alias("num_cols"))


def indexed_shape(rows: DataFrame, index: str = "line_no", vector: str = "features") -> DataFrame:
    return rows.agg((F.max(index) + 1).alias("num_rows"), F.max(F.size(vector)).cast("bigint").alias("num_cols"))


def _partial_gram(width: int, shift: np.ndarray):
    """Per-partition row count, column sums and ``X^T X`` of an ``x`` array column less ``shift``, via BLAS."""
    import pyarrow as pa

    def fn(batches):
        n, sums, g = 0, np.zeros(width), np.zeros((width, width))
        for batch in batches:
            rows = batch.num_rows
            if rows == 0:
                continue
            xs = batch.column("x")
            flat = xs.flatten().to_numpy(zero_copy_only=False)
            x = flat.reshape(rows, width) if flat.size == rows * width else np.stack(
                [np.asarray(v, dtype=float) for v in xs.to_pylist()]
            )
            x = x - shift
            n += rows
            sums += x.sum(axis=0)
            g += x.T @ x
        if n:
            columns = [pa.array(range(width), pa.int32()), pa.array([n] * width, pa.int64()), pa.array(sums)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(g.tolist(), pa.list_(pa.float64()))], ["i", "n", "s", "g"])

    return fn


def gram_matrix(rows: DataFrame, width: int, vector: str = "features", centre: bool = False):
    """(G, n, means): G = A^T A, or the sample covariance when ``centre``.

    Every task sums its rows into a partial Gram matrix. The partial matrices are added on the
    executors, row by row, and the driver receives the d rows of the result. A covariance takes a pass for
    the means before: sums of centred rows stay small, so nothing is lost where means are large beside deviations.
    """
    shift = np.zeros(width)
    if centre:
        cells = rows.select(F.posexplode(F.col(vector).cast("array<double>")))
        for row in cells.groupBy("pos").agg(F.avg("col").alias("mean")).collect():
            shift[row["pos"]] = row["mean"]
    parts = rows.select(F.col(vector).cast("array<double>").alias("x")).mapInArrow(
        _partial_gram(width, shift), "i int, n bigint, s double, g array<double>"
    )
    added = vector_to_array(Summarizer.sum(array_to_vector("g")))
    n, sums, g = 0, np.zeros(width), np.zeros((width, width))
    for row in parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), added.alias("g")).collect():
        n, sums[row["i"]], g[row["i"]] = row["n"], row["s"], row["g"]
    means = sums / n if n else sums
    if centre:
        g = (g - n * np.outer(means, means)) / (n - 1) if n > 1 else np.full((width, width), np.nan)
    return g, n, means + shift


def _orient(vectors: np.ndarray) -> np.ndarray:
    """Sign each column so that its entry of largest magnitude (first on ties) is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        k = int(np.argmax(np.abs(out[:, c])))
        if out[k, c] < 0:
            out[:, c] = -out[:, c]
    return out


def eigen_decomposition(g: np.ndarray):
    """Eigenvalues (descending) and oriented unit eigenvectors (columns) of a symmetric matrix."""
    values, vectors = np.linalg.eigh(g)
    order = np.argsort(values)[::-1]
    return values[order], _orient(vectors[:, order])


def spectrum_table(spark: SparkSession, values, vectors, value_name: str, vector_name: str) -> DataFrame:
    rows = [(i + 1, float(values[i]), [float(v) for v in vectors[:, i]]) for i in range(len(values))]
    return spark.createDataFrame(rows, f"idx INT, {value_name} DOUBLE, {vector_name} ARRAY<DOUBLE>")


def svd(rows: DataFrame, width: int, k: int, vector: str = "features"):
    """Singular values (descending, at most k, tiny ones dropped) and right singular vectors V."""
    g, _, _ = gram_matrix(rows, width, vector)
    values, vectors = eigen_decomposition(g)
    s = np.sqrt(np.clip(values, 0.0, None))
    keep = [i for i in range(min(k, len(s))) if s[0] > 0 and s[i] >= RELATIVE_RANK_TOL * s[0]]
    return s[keep], vectors[:, keep]


def left_factor(rows: DataFrame, s, v, vector: str = "features", key: str = "line_no") -> DataFrame:
    """U = A V / s as one projection per row: ``key`` and ``u`` (array of length len(s))."""
    cols = [dot(F.col(vector), double_array(v[:, c])) / F.lit(float(s[c])) for c in range(len(s))]
    return rows.select(key, F.array(*cols).alias("u"))
