"""Matches of hosts and guests on made-up rows."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tallyframe.plans.hosting import matching_hosts_and_guests


def _tables(spark, folder, hosts, guests):
    for table, letter, name, n in (("supplier", "s", "supp", hosts), ("customer", "c", "cust", guests)):
        balance = F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 3 == 0, -1.0).otherwise(F.col("id") % 2)
        spark.range(n).select(F.col("id").alias(f"{letter}_{name}key"), F.when(F.col("id") % 11 > 0, F.col("id") % 2).alias(f"{letter}_nationkey"),
                              balance.alias(f"{letter}_acctbal")).write.parquet(f"{folder}/{table}.parquet")


def test_every_match_is_kept_once_in_little_space(spark, tmp_path):
    _tables(spark, tmp_path, 4000, 5000)
    matching_hosts_and_guests(spark, str(tmp_path)).write.parquet(f"{tmp_path}/out")

    def people(n):
        return [(i, i % 2, i % 3 == 0) for i in range(n) if i % 7 and i % 11]

    sizes = {}
    for _, *kind in people(5000):
        sizes[tuple(kind)] = sizes.get(tuple(kind), 0) + 1
    want = sum(sizes[nationality, gender] for _, nationality, gender in people(4000))
    out = spark.read.parquet(f"{tmp_path}/out")
    same = (F.col("host_id") % 2 == F.col("guest_id") % 2) & ((F.col("host_id") % 3 == 0) == (F.col("guest_id") % 3 == 0))
    assert out.where(same).count() == out.distinct().count() == out.count() == want
    assert sum(f.stat().st_size for f in Path(tmp_path, "out").glob("*.parquet")) < want / 2  # bytes
