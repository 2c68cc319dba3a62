"""A set of hashes as a bitmap of fixed size.

The bitmap can hold hashes that were never put in, never the reverse.  Use it
to leave out work early where a later step decides exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, however many hashes it stands for.
BITS = 1 << 24


def bucket(hashes: np.ndarray) -> np.ndarray:
    """The bit that stands for each unsigned 64-bit hash: its lowest bits."""
    return (hashes & np.uint64(BITS - 1)).astype(np.int32)


def bitmap(rows: DataFrame, bit: Column) -> np.ndarray:
    """``BITS`` booleans, True where ``bit`` occurs in ``rows``; built on the executors in pieces of 4 KB."""
    pieces = (
        rows.select((bit + 1).cast("long").alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    found = np.zeros(BITS // 8, np.uint8)
    for piece, bits in pieces.toLocalIterator():
        found[(piece - 1) * len(bits) : piece * len(bits)] = np.frombuffer(bits, np.uint8)
    return np.unpackbits(found, bitorder="little").view(bool)
