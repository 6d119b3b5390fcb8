"""Grouped counts, shares, bands and zero-filled grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def band_of(value: str | Column, bands: Sequence[tuple]) -> Column:
    """The label of the first band ``(label, lo, hi)`` (inclusive bounds, None
    meaning open) containing ``value``; null when none does."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_counts(df: DataFrame, value: str, bands: Sequence[tuple],
                label_col: str, count_col: str) -> DataFrame:
    """Rows per band, every band listed (0 when empty), in band order.

    The aggregate is partial before its shuffle; the band list is a literal of
    fixed size and is broadcast to the join.
    """
    spark = df.sparkSession
    counts = (df.select(band_of(value, bands).alias(label_col))
              .where(F.col(label_col).isNotNull())
              .groupBy(label_col).agg(F.count("*").alias("_n")))
    spine = spark.createDataFrame([(b[0], i) for i, b in enumerate(bands)],
                                  f"{label_col} string, _order int")
    return (F.broadcast(spine).join(counts, label_col, "left")
            .select(label_col, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_col),
                    "_order")
            .orderBy("_order").drop("_order"))


def shares(df: DataFrame, column: str, value_alias: str = "value") -> DataFrame:
    """Count and percent of all rows per value of ``column`` (null is a value),
    largest first, then by value."""
    counts = df.groupBy(F.col(column).alias(value_alias)).agg(F.count("*").alias("count"))
    total = df.agg(F.count("*")).scalar()  # scalar subquery, evaluated once
    return (counts.select(value_alias, "count", (F.lit(100.0) * F.col("count") / total).alias("percent"))
            .orderBy(F.col("count").desc(), F.col(value_alias).asc_nulls_last()))


def level_grid(df: DataFrame, row: str, col: str) -> DataFrame:
    """Every combination of the distinct values of ``row`` and ``col``.

    The grid has (#row levels) x (#col levels) rows; callers use it for
    categorical columns whose levels are few.
    """
    rows = df.select(row).distinct()
    cols = df.select(col).distinct()
    return rows.crossJoin(F.broadcast(cols))


def zero_filled_counts(df: DataFrame, row: str, col: str, counted: str | None = None,
                       count_col: str = "count") -> DataFrame:
    """Counts per (row, col) over the full grid of present levels, 0 when empty.

    ``counted`` counts only non-null values of that column; None counts rows.
    """
    measure = F.count(counted) if counted else F.count("*")
    counts = df.groupBy(row, col).agg(measure.alias("_n"))
    return (level_grid(df, row, col).join(counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_col)))


def stack_offsets(counts: DataFrame, bar: str, layer: str, count_col: str = "count",
                  bottom_col: str = "bottom") -> DataFrame:
    """Add the running sum of earlier layers within each bar (stack bottoms)."""
    w = Window.partitionBy(bar).orderBy(layer).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(bottom_col, F.coalesce(F.sum(count_col).over(w), F.lit(0)).cast("long"))
