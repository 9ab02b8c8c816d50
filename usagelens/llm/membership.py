"""A bitmap of fixed size that tells which hashes are certainly not in a set.

It lets a map task drop rows before a shuffle join. Its size is a constant,
so it can be broadcast whatever the size of the set; a set that outgrows it
lets more rows through, and the join that follows still decides exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24
"""The bitmap has 2**BITS bits, which is 2 MB."""


def membership_bitmap(df: DataFrame, value: Column) -> Broadcast:
    """Broadcast the bitmap of the ``bigint`` hashes in ``value``."""
    slot = F.shiftrightunsigned(value, 64 - BITS)
    words = (df.where(value.isNotNull()).select(slot.alias("slot"))
             .groupBy(F.shiftright("slot", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits"))
             .toPandas())
    bitmap = np.zeros(1 << (BITS - 5), np.uint32)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return df.sparkSession.sparkContext.broadcast(bitmap)


def maybe_in(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where an unsigned 64-bit hash is certainly not in the set."""
    slot = values >> np.uint64(64 - BITS)
    return (bitmap[(slot >> np.uint64(5)).astype(np.int64)]
            >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) != 0
