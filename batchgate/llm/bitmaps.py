"""Sets of hash slots as bitmaps of a fixed size, small enough to send to every task.

A bitmap answers "may this key be among them?" without moving the rows that ask. Other
keys of the same slot are let through by chance, so an exact step has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB at most, whatever the number of keys.
BITS = 1 << 27
_BUCKET_BITS = 1 << 15


def slot_of(key: Column) -> Column:
    """The slot of a 64-bit key, from 1 on."""
    return F.pmod(key, F.lit(BITS)) + 1


def bitmap(slots: DataFrame) -> DataFrame:
    """The bitmap of a column ``slot``."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def flagged(rows: DataFrame, slot: Column, bits: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the slot is in the bitmap, whose size is bounded, hence the broadcast."""
    byte = F.conv(F.hex(F.substring("bits", (F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("bucket", F.bitmap_bucket_number(slot))
        .withColumn("at", F.bitmap_bit_position(slot))
        .join(F.broadcast(bits), "bucket", "left")
        .withColumn(name, F.coalesce(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1, F.lit(False)))
        .drop("bucket", "at", "bits")
    )


def fetched(bits: DataFrame) -> np.ndarray:
    """The whole bitmap as bytes, for array code."""
    out = np.zeros((BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, part in bits.select("bucket", "bits").toLocalIterator():
        out[bucket - 1] = np.frombuffer(part, np.uint8)
    return out.reshape(-1)


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key's slot is in a fetched bitmap."""
    slot = keys & np.uint64(BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
