"""The largest sums over lists of values, without adding up every candidate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import top_n_per_group
from tallyframe.sources.scratch import written


def _band(value: Column) -> Column:
    """Four bands for each doubling of a value of 1 or more."""
    return F.floor(F.log2(value) * 4).cast("int")


def likely_candidates(parts: DataFrame, values: DataFrame, n: int) -> DataFrame:
    """Every candidate that can be among the ``n`` largest sums of its key, with few others.

    Takes the inputs of :func:`largest_sums`. Returns ``key, candidate``, ``found``
    (the sum of its values of at least ``level``) and ``level``.

    A key with m parts has at most m - 1 of them in the list of another part. So
    the value in place n + m - 1 of any of its lists is reached by n candidates,
    and the largest such value bounds the sums from below. The bound is shared out
    over the lists, none getting more than its largest value: a candidate that
    stays below ``level`` in all lists stays below the bound. Of the others, those
    go that cannot reach the n-th largest ``found`` with what the lists in which
    they stay below ``level`` can add.
    """
    banded = values.withColumn("_band", _band(F.col("value")))
    steps = banded.groupBy("part", "_band").agg(
        F.count("*").alias("_n"), F.min("value").alias("_low"), F.max("value").alias("_high"))
    reached = F.sum("_n").over(Window.partitionBy("part").orderBy(F.desc("_band")))
    lists = steps.withColumn("_reached", reached).groupBy("part").agg(
        F.max("_high").alias("_top"), F.sort_array(F.collect_list(F.struct("_reached", "_low"))).alias("_steps"))

    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = (parts.repartition(tasks, "key").groupBy("key").agg(F.collect_list("part").alias("_parts"))
            .select("key", F.size("_parts").alias("_m"), F.explode("_parts").alias("part")).join(lists, "part"))
    sure = F.get(F.filter("_steps", lambda s: s["_reached"] >= F.col("_m") + (n - 1)), F.lit(0))["_low"]
    keys = each.withColumn("_sure", F.coalesce(sure, F.lit(0).cast("long"))).groupBy("key").agg(
        F.max("_sure").alias("_rest"), F.sort_array(F.collect_list(F.struct("_top", "part"))).alias("_lists"))
    # Lists that never reach an even share give what they have; the others share the rest.
    share = F.aggregate(
        "_lists", F.struct(F.col("_rest").alias("rest"), F.size("_lists").cast("long").alias("lists")),
        lambda s, x: F.when(x["_top"] * s["lists"] < s["rest"], F.struct(
            (s["rest"] - x["_top"]).alias("rest"), (s["lists"] - 1).alias("lists"))).otherwise(s))
    below = F.aggregate("_lists", F.lit(0).cast("long"), lambda s, x: s + F.least(x["_top"], F.col("level") - 1))
    levels = keys.withColumn("_share", share).withColumn(
        "level", F.greatest(F.ceil(F.col("_share.rest") / F.col("_share.lists")), F.lit(1)).cast("long")).select(
        "key", "level", below.alias("_below"), F.inline("_lists")).where(F.col("_top") >= F.col("level"))
    wanted = levels.select("key", "part", "level", "_below", F.explode(
        F.sequence(_band(F.col("level")), _band(F.col("_top")))).alias("_band"))
    found = (wanted.join(banded, ["part", "_band"]).where(F.col("value") >= F.col("level"))
             .groupBy("key", "candidate").agg(
                 F.sum("value").alias("found"), F.first("level").alias("level"),
                 (F.first("_below") - F.count("*") * (F.first("level") - 1)).alias("_more"))
             .join(parts.withColumnRenamed("part", "candidate"), ["key", "candidate"], "left_anti"))
    best = Window.partitionBy("key").orderBy(F.desc("found")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (found.withColumn("_nth", F.coalesce(F.nth_value("found", n).over(best), F.lit(0)))
            .where(F.col("found") + F.col("_more") >= F.col("_nth")).select("key", "candidate", "found", "level"))


def largest_sums(parts: DataFrame, values: DataFrame, n: int) -> DataFrame:
    """For each key the ``n`` candidates with the largest sum of values over the key's parts.

    ``parts`` has distinct rows ``key, part``. ``values`` has a long ``value`` of at
    least 1 for each ``part, candidate`` at most once; parts and candidates are of
    one kind, and none stands in its own list. A part of the key is no candidate
    for it. Ties go to the smaller candidate. Returns ``key, candidate, total,
    position``. Both inputs are read several times: pass written tables.

    Only likely candidates are added up over all lists, so a part whose list names
    nearly every candidate costs a key little.
    """
    likely = written(likely_candidates(parts, values, n), "candidates")
    whole = likely.where(F.col("level") == 1).select("key", "candidate", F.col("found").alias("total"))
    summed = (likely.where(F.col("level") > 1).select("key", "candidate").join(parts, "key")
              .join(values, ["part", "candidate"]).groupBy("key", "candidate").agg(F.sum("value").alias("total")))
    return top_n_per_group(whole.unionByName(summed), ["key"], [F.col("total").desc(), F.col("candidate").asc()], n,
                           rank_col="position")
