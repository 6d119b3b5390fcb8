"""Largest sums over lists against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyframe.operators.sums import largest_sums, likely_candidates


def _want(parts, values, n):
    out = {}
    for key in {k for k, _ in parts}:
        own = {p for k, p in parts if k == key}
        totals = Counter()
        for (part, candidate), value in values.items():
            if part in own and candidate not in own:
                totals[candidate] += value
        for position, (candidate, total) in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:n], 1):
            out[key, candidate] = (total, position)
    return out


def test_largest_sums_equal_brute_force(spark):
    rng = random.Random(5)
    items = [f"p{i:02}" for i in range(60)]
    for spread in (1, 3, 400):  # many ties, some, hardly any
        values = {(a, b): 1 + int(rng.random() ** 4 * spread * 60 / (1 + i)) for i, a in enumerate(items) for b in items
                  if a != b and rng.random() < 0.6}
        parts = {(k, items[int(rng.random() ** 2 * 60)]) for k in range(80) for _ in range(rng.choice([1, 2, 5, 30]))} | {(99, "x")}
        got = largest_sums(spark.createDataFrame(sorted(parts), "key long, part string"), spark.createDataFrame(
            [(a, b, v) for (a, b), v in values.items()], "part string, candidate string, value long"), 4).collect()
        want = _want(parts, values, 4)
        assert {(r["key"], r["candidate"]): (r["total"], r["position"]) for r in got} == want and len(got) == len(want)


def test_a_popular_part_makes_few_candidates(spark):
    lists = spark.range(1, 3001).select(F.lit(0).cast("long").alias("part"), F.col("id").alias("candidate"),
                                        F.floor(F.lit(1e6) / F.col("id")).cast("long").alias("value"))
    back = lists.select(F.col("candidate").alias("part"), F.col("part").alias("candidate"), "value")
    keys = spark.range(500)
    parts = keys.select(F.col("id").alias("key"), F.explode(F.array(F.lit(0).cast("long"), F.col("id") + 2000)).alias("part"))
    rows = likely_candidates(parts, lists.unionByName(back), 10).groupBy("key").count().collect()
    assert len(rows) == 500 and all(10 <= r["count"] < 40 for r in rows)  # of 2999 each
