"""Sets of 64-bit hashes as a bit map of fixed size, for tasks to rule rows out early.

A hash in the set is always found. One that is not may be found, too, so what
passes still has to be joined or counted exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_BITS = 27  # 16 MB, whatever the size of the set


def bit_map(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for every value of a long column. Spark joins the bits, so at most 2^MAP_BITS / 64 numbers come here."""
    at = F.shiftrightunsigned(column, 64 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
    words = hashes.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint8)


def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may be in the set."""
    at = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
