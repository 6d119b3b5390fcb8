"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_non_null(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                     name_col: str, value_col: str) -> DataFrame:
    """One row per id and value column whose value is not null."""
    return (df.unpivot(list(ids), list(values), name_col, value_col)
            .where(F.col(value_col).isNotNull()))


def pivot_wide(df: DataFrame, index: Sequence[str], pivot_col: str, levels: Sequence,
               measure: Column, names: Sequence[str]) -> DataFrame:
    """Long to wide: one column per listed level, named ``names``.

    Listing the levels keeps the output schema fixed and saves Spark the extra
    job that discovers them. Cells with no rows are null.
    """
    wide = df.groupBy(*index).pivot(pivot_col, list(levels)).agg(measure)
    renamed = wide
    for level, name in zip(levels, names):
        renamed = renamed.withColumnRenamed(str(level), name)
    return renamed
