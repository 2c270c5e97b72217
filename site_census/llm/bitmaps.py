"""Sets of hashes as bitmaps of fixed size, to leave out early what cannot matter.

A hash outside the set may share a bit with one inside, so a bitmap only ever
keeps too much.  What it keeps is counted or joined exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a bitmap: 8 MB, however many hashes it holds.
BITS = 1 << 26
# Bits of one part of it, as Spark's bitmap functions make them.
_PART_BITS = 1 << 15


def empty_bitmap() -> np.ndarray:
    """A bitmap without any hash."""
    return np.zeros(BITS // 8, np.uint8)


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the 64-bit hashes in column ``item``, put together from parts of equal size."""
    bit = F.col("item").bitwiseAND(BITS - 1) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    out = empty_bitmap().reshape(-1, _PART_BITS // 8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the bitmap."""
    at = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
