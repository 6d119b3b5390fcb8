"""Global ranks on inputs large enough that range bounds come from a sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.operators.ranking import global_unique_rank, running_total


def test_global_unique_rank_is_gapless_and_ordered(spark):
    # 40k rows over few distinct leading values (heavy ties), in 6 input
    # partitions, so each partition is larger than the range sample.
    df = spark.range(40_000, numPartitions=6).select(
        (F.col("id") * 7919 % 13).alias("k"), (F.col("id") * 104729 % 40_000).alias("u"))
    ranked = global_unique_rank(df, [F.col("k").desc(), F.col("u").asc()], "r")
    rows = ranked.select("k", "u", "r").collect()
    assert sorted(r["r"] for r in rows) == list(range(1, 40_001))
    by_rank = [(r["k"], r["u"]) for r in sorted(rows, key=lambda r: r["r"])]
    assert by_rank == sorted(by_rank, key=lambda t: (-t[0], t[1]))


def test_running_total_over_many_partitions(spark):
    rows = [(k, k * 7 % 5, 2 ** 60 + k) for k in range(400)]
    df = spark.createDataFrame(rows, "k int, w long, big long").repartition(5)
    got = {r["k"]: (r["upto"], r["big"]) for r in running_total(df, [F.col("k").desc()], "w", "upto").collect()}
    assert got == {k: (sum(w for j, w, _ in rows if j >= k), big) for k, _, big in rows}
    assert running_total(df.where("k < 0"), [F.col("k").asc()], "w", "upto").count() == 0
