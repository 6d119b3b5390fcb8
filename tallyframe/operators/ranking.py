"""Ranking, top-k and extreme-value operators.

Design notes for large inputs:

* Group statistics are computed with ``groupBy`` (partial aggregation before
  the shuffle) and joined back, rather than with a window over the group: a
  window puts a whole group in one task, while the aggregate-and-join plan
  lets adaptive execution broadcast the small side or split a skewed key.
* Per-group top-k uses ``row_number``/``rank`` filters, which Spark turns into
  a ``WindowGroupLimit`` that trims every group map-side before the shuffle.
* A global unique rank never sorts everything in one task: rows are range
  partitioned by the sort key and each partition's offset is added.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import ensure_checkpoint_dir

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int = 1, method: str = "row_number",
                    rank_col: str | None = None) -> DataFrame:
    """Rows whose rank within their group is at most ``n``.

    ``method`` is ``row_number`` (exactly n per group; ``order`` must end in a
    unique tie-breaker), ``rank`` or ``dense_rank`` (ties kept).
    """
    ranker = _RANKERS[method]
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, ranker().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def rows_at_extreme(df: DataFrame, value: str, keys: Sequence[str] = (),
                    largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the maximum (or minimum), per group or overall.

    Ties are all kept; null values never qualify.
    """
    agg = F.max if largest else F.min
    if keys:
        ext = df.groupBy(*keys).agg(agg(value).alias("_extreme"))
        return (df.join(ext, list(keys))
                .where(F.col(value) == F.col("_extreme")).drop("_extreme"))
    # The overall extreme is a scalar subquery, evaluated once.
    return df.where(F.col(value) == df.agg(agg(value)).scalar())


def nth_distinct_value(df: DataFrame, value: str, n: int, alias: str,
                       largest: bool = True) -> DataFrame:
    """One row holding the n-th largest (or smallest) distinct non-null value.

    Null when fewer than n distinct values exist or n <= 0. The distinct
    values are aggregated first; only the top n of them reach the final
    single-task sort (``TakeOrderedAndProject``).
    """
    spark = df.sparkSession
    if n <= 0:
        return spark.range(1).select(F.lit(None).cast(df.schema[value].dataType).alias(alias))
    order = F.col(value).desc() if largest else F.col(value).asc()
    top = (df.where(F.col(value).isNotNull()).select(value).distinct()
           .orderBy(order).limit(n))
    ranked = top.agg(F.count("*").alias("_k"),
                     (F.min(value) if largest else F.max(value)).alias("_v"))
    return ranked.select(F.when(F.col("_k") == n, F.col("_v")).alias(alias))


def value_at_position(df: DataFrame, value: str, position: int, alias: str,
                      descending: bool = True) -> DataFrame:
    """The value on row ``position`` (1-based) of the sorted non-null values.

    Repeated values each take a row. No row when there are fewer values.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    return (df.where(F.col(value).isNotNull()).select(F.col(value).alias(alias))
            .orderBy(order).offset(position - 1).limit(1))


def global_unique_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a gapless 1, 2, 3 ... rank over all rows in ``order``.

    ``order`` must be a total order (end in a unique column). The rows are
    range partitioned by ``order`` and sorted inside each partition; each
    partition numbers its own rows without a further shuffle and a
    per-partition offset (one small row per partition) is added, so no single
    task sees all rows even when many rows share a sort value.

    The numbered rows are checkpointed (to the session's checkpoint folder)
    before the offsets are taken: the partition sizes and the rows they are
    added to must come from one range partitioning, and two separate range
    shuffles may sample different bounds.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    # The generated id is the partition id in the upper bits and the row's
    # index within its partition in the lower 33 bits.
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33) + 1
    ensure_checkpoint_dir(df.sparkSession)
    numbered = sorted_df.select("*", pid.alias("_pid"), local.alias("_local")).checkpoint()
    return _after_earlier_partitions(numbered, rank_col)


def running_total(df: DataFrame, order: Sequence[Column], weight: str, total_col: str) -> DataFrame:
    """Add the sum of the long column ``weight`` over all rows up to each one in ``order``.

    ``order`` must be a total order. Works like ``global_unique_rank``: range
    partitions add up their own rows batch by batch and then get the total of
    the partitions before them. Over counts of distinct values this gives
    ranks and quantiles in which a value that half of all rows hold is one row.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = 0
        for batch in batches:
            if batch.num_rows:
                sums = pc.add(pc.cumulative_sum(batch.column(weight)), so_far)
                so_far = sums[-1].as_py()
                yield pa.RecordBatch.from_arrays([*batch.columns, sums], [*batch.schema.names, "_local"])

    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType([*ordered.schema.fields, T.StructField("_local", T.LongType())])
    ensure_checkpoint_dir(df.sparkSession)
    return _after_earlier_partitions(ordered.mapInArrow(add_up, schema).checkpoint(), total_col)


def _after_earlier_partitions(numbered: DataFrame, name: str) -> DataFrame:
    """``_local`` plus the largest ``_local`` of every partition before, as ``name``."""
    sizes = numbered.groupBy("_pid").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per shuffle partition: a proven small side.
    return (numbered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))
