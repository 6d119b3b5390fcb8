"""Reproducible sampling without replacement.

Rows are ordered by a seeded 64-bit hash of their key, so the choice depends
only on the data, the seed and n - never on file order or partitioning - and
every row has the same chance. Per-stratum limits are ``row_number`` filters,
which Spark applies map-side (``WindowGroupLimit``) before the shuffle, so a
huge stratum sends at most n rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_stratum(df: DataFrame, strata: Sequence[str], key: str, n: int,
                       seed: int = 0) -> DataFrame:
    """Exactly min(n, stratum size) rows of each stratum (null is a stratum)."""
    order = [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]
    w = Window.partitionBy(*strata).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= n).drop("_pick")
