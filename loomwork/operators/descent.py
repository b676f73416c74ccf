"""Gradient descent on sparse points, with mini-batches and start weights, for models of many thousand features.

Every iteration is one pass. A task adds up the gradient at the positions that its rows fill, these sums are added on the
executors, and the driver receives one number per position. Whether a row is in an iteration's mini-batch depends only on its
key, the seed and the iteration, so a run can be repeated whatever the partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.functions.hashing import hash_fraction

ROWS, LOSS = -1, -2  # positions under which the number of rows and their loss are added up


def as_sparse(points: DataFrame, features: str = "features") -> DataFrame:
    """Replace a dense array by ``indices`` and ``values`` of its entries other than 0."""
    cells = F.filter(F.transform(features, lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda c: c["v"] != 0)
    cells = points.select("line_no", "label", cells.alias("cells"))
    return cells.select("line_no", "label", F.col("cells.i").alias("indices"), F.col("cells.v").alias("values"))


def logistic_sums(points: DataFrame, weights: np.ndarray) -> tuple[int, float, np.ndarray]:
    """Number of rows, their logistic loss and its gradient, each as a sum."""
    shared = points.sparkSession.sparkContext.broadcast(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        rows, loss, gradient = 0, 0.0, np.zeros(len(w))
        for batch in batches:
            indices, y = batch.column("indices"), batch.column("label").to_numpy()
            row = np.repeat(np.arange(len(y)), indices.value_lengths().to_numpy())
            at, x = indices.flatten().to_numpy(), batch.column("values").flatten().to_numpy()
            margin = np.bincount(row, x * w[at], len(y))
            loss += float((np.logaddexp(0, margin) - y * margin).sum())
            gradient += np.bincount(at, (np.exp(-np.logaddexp(0, -margin)) - y)[row] * x, len(w))
            rows += len(y)
        filled = np.flatnonzero(gradient)
        sums = [np.append(filled, [ROWS, LOSS]), np.append(gradient[filled], [rows, loss])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["at", "part"])

    parts = points.select("label", "indices", "values").mapInArrow(add, "at long, part double")
    sums = parts.groupBy("at").agg(F.sum("part").alias("part")).toArrow()
    shared.destroy()
    at, part = sums["at"].to_numpy(), sums["part"].to_numpy()
    gradient = np.zeros(len(weights))
    gradient[at[at >= 0]] = part[at >= 0]
    return int(part[at == ROWS].sum()), float(part[at == LOSS].sum()), gradient


def fit_logistic(
    points: DataFrame,
    start: np.ndarray,
    step: float = 1.0,
    reg: float = 0.0,
    iterations: int = 100,
    fraction: float = 1.0,
    seed: int = 42,
    tol: float = 0.001,
) -> list[tuple[int, float, list[float]]]:
    """Fit ``points`` (``line_no``, ``label``, ``indices``, ``values``) from the weights ``start`` on, without an intercept.

    Returns iteration, loss before the update and weights after it. Iteration t takes the rows that hash below ``fraction``,
    averages their gradient g and sets w to w (1 - eta reg) - eta g with eta = step / sqrt(t); the loss includes
    reg ||w||^2 / 2. An iteration without rows is left out. From the second update on, the fit ends when the weights move by
    less than ``tol`` of their length (or of 1, if that is more).
    """
    w, history = np.asarray(start, float), []
    for t in range(1, iterations + 1):
        batch = points if fraction >= 1 else points.where(hash_fraction(f"{seed}:{t}", F.col("line_no")) < fraction)
        n, loss, gradient = logistic_sums(batch, w)
        if not n:
            continue
        eta = step / math.sqrt(t)
        new = w * (1 - eta * reg) - eta * gradient / n
        history.append((t, loss / n + reg * float(w @ w) / 2, new.tolist()))
        done = len(history) > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return history
