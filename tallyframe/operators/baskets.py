"""Counting which items occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.lookup import with_key_values

#: Most items of one basket that a task pairs with each other or with as many others.
BLOCK_ITEMS = 1000


def pair_counts(items: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Count in how many baskets each pair of different items lies together.

    ``items`` has distinct rows (basket, item) without nulls and is read several
    times. Returns ``item_a, item_b`` (in string order) and ``baskets``; every
    pair that occurs is there.

    A basket with more than ``block_items`` items is dealt into blocks by a hash
    of the item, and every two blocks meet in a group of their own. So no task
    holds a whole large basket, and a pair still meets exactly once.
    """
    sizes = items.groupBy(basket).agg(F.count("*").alias("_rows"))
    blocks = sizes.withColumn("_blocks", F.ceil(F.col("_rows") / block_items).cast("int"))
    dealt = with_key_values(items, blocks, basket, "_rows").withColumn(
        "_own", F.pmod(F.hash(item), F.col("_blocks")))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    first = F.col("_own") <= F.col("_other")
    groups = met.groupBy(basket, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")).agg(
        F.collect_list(F.when(first, F.col(item))).alias("_left"),
        F.collect_list(F.when(F.col("_own") >= F.col("_other"), F.col(item))).alias("_right"))
    same_block = F.col("_low") == F.col("_high")
    pairs = groups.select("_right", same_block.alias("_same"), F.explode("_left").alias("_a")).select(
        "_same", "_a", F.explode("_right").alias("_b")).where(~F.col("_same") | (F.col("_a") < F.col("_b")))
    return pairs.groupBy(F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b")).agg(
        F.count("*").alias("baskets"))
