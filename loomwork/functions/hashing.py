"""Reproducible row assignment by hashing a key.

``randomSplit`` depends on partitioning and row order, so the same seed can put a row on different
sides in two runs. Here a row's side is a pure function of ``seed`` and its key: the first 8 hex digits
of ``md5('<seed>:<key>')`` read as an unsigned integer and divided by 2^32. Repeated rows of a key land
on the same side, and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def hash_fraction(seed: int | str, key: Column) -> Column:
    """Uniform number in [0, 1) determined by the seed and the key's text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def pair_key(*cols: Column | str) -> Column:
    """Text key ``a:b`` of several columns, as used for pairs such as (user_id, movie_id)."""
    return F.concat_ws(":", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])
