"""A filter of fixed size that spares rows without a partner a shuffle.

The filter is a bit table: it may let through rows that are not wanted, never the reverse, so an exact join must
follow. Its size does not depend on the data; on very many keys it fills up and spares less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # 4 MB


def key_filter(keys: DataFrame, key: str, slot: Column | None = None) -> np.ndarray:
    """Set one bit for every non-null long in `key`; the driver receives at most BITS / 32 numbers.

    `slot` is the bit of a key, from 0 to BITS - 1. Only filters with the default work with `maybe_in`.
    """
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS)) if slot is None else slot
    words = (
        keys.where(F.col(key).isNotNull())
        .select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 5).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(BITS // 32, np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return table


def maybe_in(rows: DataFrame, key: str, table: np.ndarray) -> DataFrame:
    """Keep the rows whose key may be in the filter."""
    shared = rows.sparkSession.sparkContext.broadcast(table)
    hashed = rows.withColumn("_slot", F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("_slot").to_numpy(zero_copy_only=False)
            hit = (shared.value[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1
            yield batch.drop_columns(["_slot"]).filter(pa.array(hit.astype(bool)))

    return hashed.mapInArrow(keep, rows.schema)
