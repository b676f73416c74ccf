"""Array arithmetic on feature vectors held as ``array<double>`` columns.

All helpers are higher-order native functions (``aggregate``, ``zip_with``, ``transform``), evaluated
per row without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(a: Column | str) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length arrays."""
    return array_sum(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def dot_literal(a: Column | str, weights: Sequence[float]) -> Column:
    """Dot product with a constant vector, unrolled into one sum of products."""
    a = _col(a)
    terms = [a[k] * F.lit(float(w)) for k, w in enumerate(weights) if w != 0.0]
    if not terms:
        return F.lit(0.0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def double_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def l1_norm(a: Column | str) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + F.abs(x))


def l2_norm(a: Column | str) -> Column:
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x))


def count_nonzero(a: Column | str) -> Column:
    return F.size(F.filter(_col(a), lambda x: x != 0.0))


def argmax(a: Column | str) -> Column:
    """0-based position of the largest entry, the first one on ties."""
    a = _col(a)
    return F.array_position(a, F.array_max(a)).cast("int") - 1


def clamp_nonnegative(a: Column | str) -> Column:
    """Entries below 0 become 0.0; nulls stay null."""
    return F.transform(_col(a), lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x))


def one_hot(index: Column, width: int) -> Column:
    """Zero-one vector of the given width with 1.0 at ``index``; all zeros when index is null."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)) if width > 0 else F.array().cast("array<int>"),
        lambda k: F.when(k == index, F.lit(1.0)).otherwise(F.lit(0.0)),
    )
