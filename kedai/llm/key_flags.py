"""Bitmaps that tell whether a 64-bit key may be in a set.

A bitmap has the same size for every input, so it can go to every task. It says
yes to every key of the set and to some others, the more the larger the set.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAG_BITS = 26


def flag_keys(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``2 ** FLAG_BITS`` bits, 8 MB, of the column ``key``; the first bits of each key choose the one that it sets."""
    slot = F.shiftrightunsigned("key", 64 - FLAG_BITS) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    flags = np.zeros(1 << FLAG_BITS - 3, np.uint8)
    for r in parts:
        bits = np.frombuffer(r.bits, np.uint8)
        flags[(r.bucket - 1) * len(bits):][:len(bits)] = bits
    return flags


def flagged(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (unsigned) may be in the set."""
    slot = keys >> np.uint64(64 - FLAG_BITS)
    return flags[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
