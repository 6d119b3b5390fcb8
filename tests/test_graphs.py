"""Communities, hierarchies and baskets against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tallyframe.operators.baskets import pair_counts
from tallyframe.operators.components import connected_components
from tallyframe.operators.hierarchy import totals_below


def test_chain_and_star_are_one_component_each(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(100_000).select(F.lit(5000).cast("long").alias("a"), (F.col("id") + 5001).alias("b"))
    odd = spark.createDataFrame([(2000, 2000), (2001, None), (None, 2002), (2004, 2003), (2003, 2004), (2003, 2004)],
                                "a long, b long")
    labels = connected_components(chain.unionByName(star).unionByName(odd))
    sizes = {r["component"]: r["count"] for r in labels.groupBy("component").count().collect()}
    assert sizes == {0: 1001, 5000: 100_001, 2003: 2}
    assert labels.select("node").distinct().count() == labels.count()


def test_components_equal_union_find(spark):
    rng = random.Random(11)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    root = list(range(400))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: root[n] for n in linked}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _below(parents):
    out = {}
    for node in parents:
        out[node] = set()
    for node in parents:
        above, seen = parents[node], set()
        while above in parents and above not in seen:
            seen.add(above)
            if above != node:
                out[above].add(node)
            above = parents[above]
    return out


def test_totals_in_chains_circles_and_trees_on_circles(spark):
    rng = random.Random(4)
    parents = {i: i - 1 for i in range(1, 300)} | {0: None}  # a long chain
    parents |= {400: 402, 401: 400, 402: 401, 500: 501, 501: 500}  # two circles
    parents |= {403: 400, 404: 403, 405: 403, 406: 402}  # trees that hang on one
    parents |= {600: 600, 601: 600, 602: 9999, 603: 602}  # their own parent, and a parent not on file
    parents |= {700 + i: rng.choice([None, *range(700, 700 + i)]) if i else None for i in range(200)}
    pay = {i: rng.choice([None, rng.randrange(1000)]) for i in parents}
    rows = spark.createDataFrame([(i, p, pay[i], "x") for i, p in parents.items()], "id long, boss long, pay long, node string")
    got = {r["id"]: (r["n"], r["total"]) for r in
           totals_below(rows, "id", "boss", {"n": F.lit(1), "total": F.col("pay")}).collect()}
    assert got == {i: (len(b), sum(pay[x] or 0 for x in b)) for i, b in _below(parents).items()}
    assert totals_below(rows.limit(0), "id", "boss", {"n": F.lit(1)}).count() == 0


def test_a_large_basket_is_paired_in_blocks(spark):
    rng = random.Random(2)
    baskets = {0: {f"p{i}" for i in range(90)}} | {b: {f"p{rng.randrange(40)}" for _ in range(rng.randrange(6))} for b in range(1, 60)}
    rows = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket long, item string")
    want = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    for block_items in (8, 1000):
        got = pair_counts(rows, "basket", "item", block_items).collect()
        assert {(r["item_a"], r["item_b"]): r["baskets"] for r in got} == want and len(got) == len(want)
