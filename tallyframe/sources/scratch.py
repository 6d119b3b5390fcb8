"""Intermediate tables of iterative jobs, in the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tallyframe.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    The table cuts the lineage: a lost executor costs no earlier step, and no row
    is computed twice. Clearing old folders is left to whoever looks after the
    checkpoint folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/steps/{name}-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
