"""Blocked Bloom filters: built by Spark, probed by tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block is 8 words of 32 bits (a cache line's half); a key sets one bit in each word.
WORDS = 8
BITS_PER_KEY = 12
MAX_FILTER_BYTES = 64 << 20
#: Keys that a filter of that size tells apart well.
MAX_KEYS = 8 * MAX_FILTER_BYTES // BITS_PER_KEY
#: Odd multipliers that pick one bit of each word from a key's hash.
SALTS = (0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31)


def build_filter(hashes: DataFrame) -> np.ndarray:
    """Filter of a single column of 64-bit key hashes: an array of blocks of 8 x 32 bits.

    Spark sets the bits of each block and sends only the blocks to the driver. The
    filter never exceeds 64 MB; more than ``MAX_KEYS`` keys make it fuller, so it lets more pass to the
    exact step behind it, and the results stay the same. ``hashes`` is read twice, so store what is costly to make.
    """
    hashes = hashes.toDF("h")
    count = hashes.count()
    blocks = int(np.clip(count * BITS_PER_KEY // (32 * WORDS) + 1, 1, MAX_FILTER_BYTES // (4 * WORDS)))
    low = F.col("h").bitwiseAND(F.lit(0x7FFFFFFF))
    bit = [F.shiftright((low * F.lit(salt)).bitwiseAND(F.lit(0xFFFFFFFF)), 27) for salt in SALTS]
    words = [F.bit_or(F.pow(F.lit(2.0), b).cast("bigint")).alias(f"w{i}") for i, b in enumerate(bit)]
    rows = (hashes.groupBy(F.pmod(F.shiftright("h", 32), F.lit(blocks)).alias("block")).agg(*words)).toArrow()
    table = np.zeros((blocks, WORDS), np.uint32)
    table[rows.column("block").to_numpy()] = np.stack(
        [rows.column(f"w{i}").to_numpy() for i in range(WORDS)], axis=1).astype(np.uint32)
    return table


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each key hash may be in the filter; never False for a key that is."""
    block = table[(hashes >> 32) % len(table)]
    low = (hashes & 0x7FFFFFFF).astype(np.uint64)[:, None]
    bit = (low * np.array(SALTS, np.uint64) & np.uint64(0xFFFFFFFF)) >> np.uint64(27)
    return ((block >> bit.astype(np.uint32)) & 1).all(axis=1)
