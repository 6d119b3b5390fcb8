"""Shared neighbours against brute force on made-up links."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyframe.operators.neighbours import likely_partners, most_shared_neighbours


def test_most_shared_neighbours_equal_brute_force(spark):
    rng = random.Random(3)
    links = {(7, i) for i in range(20, 140)} | {(8, i) for i in range(100, 190)} | {(7, 8)}  # two that nearly all know
    links |= {tuple(sorted(rng.sample(range(200), 2))) for _ in range(260)}
    both = sorted(links | {(b, a) for a, b in links})
    near = {i: {b for a, b in both if a == i} for i in range(200)}
    want = {}
    for a in near:
        shared = {b: len(near[a] & near[b]) for b in near if b != a and b not in near[a] and near[a] & near[b]}
        for position, b in enumerate(sorted(shared, key=lambda x: (-shared[x], x))[:3], 1):
            want[a, b] = (shared[b], position)
    rows = spark.createDataFrame(both, "node long, hub long")
    got = most_shared_neighbours(rows, 3).collect()
    assert {(r["node"], r["other"]): (r["shared"], r["position"]) for r in got} == want and len(got) == len(want)
    in_blocks = {(r["node"], r["other"]): r["shared"] for r in likely_partners(rows, 3, block_nodes=9).collect()}
    assert all(in_blocks[pair] == shared for pair, (shared, _) in want.items())


def test_a_very_popular_node_makes_few_pairs(spark):
    fans = spark.range(1, 3001).select(F.lit(0).cast("long").alias("node"), F.col("id").alias("hub"))
    rows = fans.unionByName(fans.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    assert likely_partners(rows, 10).count() <= 3000 * 11  # of 9 million
