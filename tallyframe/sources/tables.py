"""Binding tables by name.

A data folder holds one Parquet dataset per table, named ``NAME.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan of
whatever a query finally asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unique_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key for tables whose rows equal in ``keys`` are copies.

    Redelivered rows are byte-identical, so de-duplicating on the key alone is
    exact and cheaper than comparing whole rows. The aggregation is partial
    (map-side) before its shuffle, so a redelivery storm does not multiply
    shuffle volume.
    """
    return df.dropDuplicates(keys)
