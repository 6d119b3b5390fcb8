"""Bitmaps of 64-bit hashes, of one fixed size whatever the number of hashes.

A task uses one to skip hashes that are surely not in a table before it sends
anything to a join. A bitmap that fills up skips less, but never too much.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def bitmap_of(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a long column, 2 MB; put together on Spark, 64 bits at a time."""
    word = F.shiftrightunsigned(column, 6).bitwiseAND((1 << (BITS - 6)) - 1)
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    rows = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    words[rows["word"].to_numpy().astype(np.int64)] = rows["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return words


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for every hash that is surely not in the bitmap."""
    word = (hashes >> np.uint64(6)) & np.uint64(len(bitmap) - 1)
    return (bitmap[word.astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1
