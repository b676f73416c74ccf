"""Linear models fitted by full-batch gradient descent, one distributed pass per iteration.

Each iteration scans the persisted points once. Every task turns its Arrow batches into a NumPy
matrix and returns the partial gradient sums of all candidates (a model-sized row); the driver adds
them and applies the update. Several candidate settings (steps, penalties, iteration counts) are fitted
in the same scan, each with its own weights and its own stopping point. Building a new expression
plan per iteration costs more than the scan itself on narrow data, which is why the per-row work
runs in a vectorized task function rather than as a fresh SQL expression each time. Scoring with
fitted weights is a native projection.

Update rule, for t = 1, 2, ...:

- logistic gradient: ``g = mean((sigmoid(w.x) - y) x)``;
- hinge gradient, with ``z = 2y - 1``: ``g = mean(-z x)`` over rows with ``z (w.x) < 1``;
- ``eta = step / sqrt(t)``, ``w <- w (1 - eta lambda) - eta g``;
- from t = 2, stop when ``||w_new - w_old|| < tol * max(||w_new||, 1)``.

The per-partition rows hold candidates x width doubles; for very wide vectors, combine them with a
tree reduction instead of on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.arrays import dot, double_array

LOGISTIC = "logistic"
HINGE = "hinge"
CONVERGENCE_TOL = 0.001


@dataclass
class Candidate:
    """One gradient-descent setting and, after fitting, its weights and history."""

    step: float = 1.0
    reg: float = 0.0
    iterations: int = 50
    record_at: tuple[int, ...] = ()
    weights: np.ndarray | None = None
    iterations_run: int = 0
    converged: bool = False
    history: list[tuple[int, float | None, list[float]]] = field(default_factory=list)
    snapshots: dict[int, list[float]] = field(default_factory=dict)


def linear_margin(x: Column, weights) -> Column:
    """``w . x`` with the weights as one array literal.

    An array literal is passed to generated code by reference, so a new weight vector in every
    iteration reuses the compiled code instead of compiling a new class.
    """
    return dot(x, F.lit([float(w) for w in weights]).cast("array<double>"))


def _partial_sums(weights: np.ndarray, loss: str, track_loss: bool):
    """Per-partition gradient (and loss) sums for every candidate's weights (rows of ``weights``).

    Runs inside each task on Arrow batches: the feature arrays become one NumPy matrix per batch
    without copying, and ``X^T r`` is a BLAS product. One small row per partition comes back.
    """
    import pyarrow as pa

    def fn(batches):
        c, d = weights.shape
        grad = np.zeros((c, d))
        loss_sum = np.zeros(c)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            xs = batch.column("x")
            flat = xs.flatten().to_numpy(zero_copy_only=False)
            x = flat.reshape(n, d) if flat.size == n * d else np.stack(
                [np.asarray(v, dtype=float) for v in xs.to_pylist()]
            )
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(float)
            m = x @ weights.T
            with np.errstate(over="ignore"):
                if loss == LOGISTIC:
                    r = 1.0 / (1.0 + np.exp(-m)) - y[:, None]
                    if track_loss:
                        loss_sum += (np.logaddexp(0.0, m) - y[:, None] * m).sum(axis=0)
                else:
                    z = (2.0 * y - 1.0)[:, None]
                    r = np.where(z * m < 1.0, -z, 0.0)
                    if track_loss:
                        loss_sum += np.maximum(0.0, 1.0 - z * m).sum(axis=0)
            grad += r.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array([grad.ravel().tolist()], pa.list_(pa.float64())), pa.array([loss_sum.tolist()], pa.list_(pa.float64()))],
            names=["g", "l"],
        )

    return fn


def fit_gradient_descent(
    points: DataFrame,
    width: int,
    candidates: list[Candidate],
    loss: str = LOGISTIC,
    features: str = "features",
    label: str = "label",
    track_loss: bool = False,
    tol: float = CONVERGENCE_TOL,
) -> list[Candidate]:
    """Fit every candidate on ``points``; weights start at zero and there is no intercept.

    Each iteration is one Spark job over the persisted points: every task returns its partial
    gradient sums for all active candidates and the driver adds the per-partition rows (one small
    row per partition) and applies the update.
    """
    if loss not in (LOGISTIC, HINGE):
        raise ValueError(f"unknown loss {loss!r}")
    data = points.select(F.col(features).cast("array<double>").alias("x"), F.col(label).cast("double").alias("y"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        for c in candidates:
            c.weights = np.zeros(width)
            c.iterations_run, c.converged = 0, False
            c.history, c.snapshots = [], {}
        if n == 0:
            return candidates
        max_t = max(c.iterations for c in candidates)
        for t in range(1, max_t + 1):
            active = [c for c in candidates if not c.converged and t <= c.iterations]
            if not active:
                break
            w = np.vstack([c.weights for c in active])
            parts = data.mapInArrow(_partial_sums(w, loss, track_loss), "g array<double>, l array<double>").collect()
            grads = np.sum([np.array(r["g"]) for r in parts], axis=0).reshape(len(active), width) / n
            losses = np.sum([np.array(r["l"]) for r in parts], axis=0) / n
            for ci, c in enumerate(active):
                eta = c.step / math.sqrt(t)
                old = c.weights
                new = old * (1.0 - eta * c.reg) - eta * grads[ci]
                loss_t = float(losses[ci]) + c.reg * float(old @ old) / 2.0 if track_loss else None
                c.weights = new
                c.iterations_run = t
                c.history.append((t, loss_t, new.tolist()))
                if t in c.record_at:
                    c.snapshots[t] = new.tolist()
                if t >= 2 and np.linalg.norm(new - old) < tol * max(np.linalg.norm(new), 1.0):
                    c.converged = True
        for c in candidates:
            # A run that stopped early gives its final weights for every later recording point.
            for t in c.record_at:
                if t not in c.snapshots:
                    c.snapshots[t] = c.weights.tolist()
        return candidates
    finally:
        data.unpersist()


def score_linear(points: DataFrame, weights, features: str = "features") -> DataFrame:
    """Add ``margin`` = w.x and ``prediction`` (1.0 when margin > 0) with constant weights."""
    return points.withColumn("margin", linear_margin(F.col(features), weights)).withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def weights_table(spark, weights) -> DataFrame:
    """Weights as rows of (``pos``, ``weight``), built from the model-sized weight vector."""
    return spark.range(len(weights)).select(
        F.col("id").cast("int").alias("pos"),
        double_array(weights)[F.col("id").cast("int")].alias("weight"),
    )


def saved_weights(spark, path: str) -> list[float]:
    """Weights that were written as a :func:`weights_table`."""
    return [r["weight"] for r in spark.read.parquet(path).orderBy("pos").collect()]
