"""Singular value decomposition of sparse matrices with many columns.

The columns' Gram matrix would not fit, so it is never formed. Spark's row matrix finds the largest singular values by
iteration: each step is one pass in which every row multiplies one vector as long as the matrix is wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators.matrices import RELATIVE_RANK_TOL, _orient
from loomwork.session import computed_once


def sparse_svd(rows: DataFrame, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values and their right singular vectors (columns) of ``rows`` (``indices``, ``values``).

    Values below 1e-6 of the largest are left out. Each vector's entry of largest magnitude is positive. The driver holds a
    few vectors of length ``width``.
    """
    vector = F.udf(lambda i, v: Vectors.sparse(width, i, v), VectorUDT())
    filled = computed_once(rows.where(F.size("indices") > 0).select(vector("indices", "values").alias("row")))
    if not width or filled.isEmpty():
        return np.zeros(0), np.zeros((width, 0))
    found = RowMatrix(filled).computeSVD(min(k, width), computeU=False, rCond=RELATIVE_RANK_TOL)
    return found.s.toArray(), _orient(found.V.toArray())


def project(rows: DataFrame, v: np.ndarray, key: str = "line_no") -> DataFrame:
    """Multiply every row (``indices``, ``values``) by the columns of ``v``: ``key`` and the array ``weights``."""
    shared = rows.sparkSession.sparkContext.broadcast(v)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("indices").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            at, x = (batch.column(c).flatten().to_numpy() for c in ("indices", "values"))
            sums = np.stack([np.bincount(row, x * column[at], len(sizes)) for column in shared.value.T], 1)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * sums.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()))], [key, "weights"])

    return rows.select(key, "indices", "values").mapInArrow(multiply, f"{key} long, weights array<double>")
