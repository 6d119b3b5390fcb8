"""Matches between hosts (table ``supplier``) and guests (table ``customer``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table


def _gender(balance: str) -> Column:
    """The tables carry no gender: the sign of the account balance stands in for it."""
    return F.when(F.col(balance) < 0, "F").when(F.col(balance) >= 0, "M")


#: People of one side in a block, on average at most, and hosts that follow each other for a guest.
BLOCK, RUN = 1000, 256


def _in_blocks(people: DataFrame, key: list[str], blocks: DataFrame, own: str, other: str) -> DataFrame:
    """Lists ``<own>_ids`` of the people of a key, one row for each block of the other side."""
    return (people.join(blocks, key).withColumn(f"{own}_block", F.pmod(F.xxhash64(f"{own}_id"), f"{own}_blocks"))
            .groupBy(*key, f"{other}_blocks", f"{own}_block").agg(F.collect_list(f"{own}_id").alias(f"{own}_ids"))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)))
            .drop(f"{other}_blocks"))


def matching_hosts_and_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host and guest of the same nationality and gender; unknown values match nothing.

    The result itself grows with hosts times guests. Two attributes give few join
    keys, so both sides of a key are dealt into blocks, and every two blocks meet in
    a row of their own. Within it the same short run of hosts comes for one guest
    after another: columnar files keep such rows in a small part of the space that
    mixed ones take.
    """
    key = ["nationality", "gender"]
    hosts = read_table(spark, data_dir, "supplier").select(
        F.col("s_suppkey").alias("host_id"), F.col("s_nationkey").alias("nationality"), _gender("s_acctbal").alias("gender")).distinct()
    guests = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("guest_id"), F.col("c_nationkey").alias("nationality"), _gender("c_acctbal").alias("gender")).distinct()
    blocks = F.broadcast(  # one row per nationality and gender
        hosts.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("host_blocks"))
        .join(guests.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("guest_blocks")), key))
    met = [*key, "host_block", "guest_block"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (_in_blocks(guests, key, blocks, "guest", "host").repartition(tasks, *met)
             .join(_in_blocks(hosts, key, blocks, "host", "guest"), met))
    runs = F.transform(F.sequence(F.lit(1), F.size("host_ids"), F.lit(RUN)), lambda first: F.slice("host_ids", first, RUN))
    return (pairs.select("guest_ids", F.explode(runs).alias("run")).select("run", F.explode("guest_ids").alias("guest_id"))
            .select(F.explode("run").alias("host_id"), "guest_id"))


MATCHING_HOSTS_AND_GUESTS_SQL = """
SELECT s_suppkey AS host_id, c_custkey AS guest_id FROM (SELECT DISTINCT * FROM supplier)
JOIN (SELECT DISTINCT * FROM customer) ON s_nationkey = c_nationkey AND (s_acctbal < 0) = (c_acctbal < 0)
"""
