"""Matching rows against other rows of the same group without listing pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_pair_below(df: DataFrame, keys: Sequence[str], value: str, limit: float,
                    out_col: str = "best_sum") -> DataFrame:
    """Per group, the largest sum of ``value`` over two different rows that is
    strictly below ``limit``; -1 when no such pair exists.

    An as-of lookup instead of a pair listing: the distinct values (with
    their counts) and one probe per distinct value, at ``limit - value``, are
    sorted together; a running maximum over the values met before a probe is
    the largest partner strictly below it. A value may partner itself only
    when it occurs on two rows; otherwise the next smaller distinct value
    takes its place.
    """
    keys = list(keys)
    data = df.where(F.col(value).isNotNull())
    groups = data.select(*keys).distinct()
    vals = data.groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_cnt"))
    by_value = Window.partitionBy(*keys).orderBy("_v")
    vals = vals.withColumn("_prev", F.lag("_v").over(by_value))
    events = (vals.select(*keys, F.col("_v").alias("_at"), F.lit(1).alias("_kind"), F.col("_v").alias("_val"),
                          F.lit(None).cast(vals.schema["_v"].dataType).alias("_probe"))
              .unionByName(vals.select(*keys, (F.lit(limit) - F.col("_v")).cast(vals.schema["_v"].dataType)
                                       .alias("_at"), F.lit(0).alias("_kind"),
                                       F.lit(None).cast(vals.schema["_v"].dataType).alias("_val"),
                                       F.col("_v").alias("_probe"))))
    # Probes sort before values at the same position: partners must be strictly below.
    upto = Window.partitionBy(*keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (events.withColumn("_best", F.max("_val").over(upto))
             .where(F.col("_kind") == 0).select(*keys, F.col("_probe").alias("_v"), "_best"))
    found = found.join(vals, keys + ["_v"])
    partner = (F.when(F.col("_best").isNull(), F.lit(None))
               .when((F.col("_best") != F.col("_v")) | (F.col("_cnt") >= 2), F.col("_best"))
               .otherwise(F.col("_prev")))
    sums = found.select(*keys, (F.col("_v") + partner).alias("_sum"))
    best = sums.groupBy(*keys).agg(F.max("_sum").alias("_best_sum"))
    return (groups.join(best, keys, "left")
            .select(*keys, F.coalesce(F.col("_best_sum"), F.lit(-1)).alias(out_col)))


def satisfiable_requests(requests: DataFrame, items: DataFrame, keys: Sequence[str], value: str,
                         out_col: str = "satisfied") -> DataFrame:
    """Per group, the most requests that can each be given a different item of
    at least the requested size.

    Greedy from the largest values down: walking values in descending order
    (items before requests at equal values), the requests that cannot be
    served equal the largest running excess of requests over items. Rows are
    first reduced to counts per distinct value, so the ordered walk is over
    distinct sizes, not rows.
    """
    keys = list(keys)
    req = (requests.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
           .agg(F.count("*").alias("_req")))
    sup = (items.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
           .agg(F.count("*").alias("_sup")))
    levels = req.join(sup, keys + ["_v"], "full").select(
        *keys, "_v", F.coalesce(F.col("_req"), F.lit(0)).alias("_req"),
        F.coalesce(F.col("_sup"), F.lit(0)).alias("_sup"))
    down = Window.partitionBy(*keys).orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, 0)
    # At one value, items are counted before requests, so the running excess
    # after a level is the largest excess reached within it.
    walk = levels.withColumn("_excess", F.sum(F.col("_req") - F.col("_sup")).over(down))
    per_group = walk.groupBy(*keys).agg(F.sum("_req").alias("_requests"), F.max("_excess").alias("_worst"))
    return per_group.select(*keys, (F.col("_requests") - F.greatest(F.lit(0), F.col("_worst")))
                            .cast("long").alias(out_col))
