"""Totals over everything below a node, in hierarchies of any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.operators.lookup import with_key_values
from tallyframe.sources.scratch import written


def totals_below(nodes: DataFrame, node: str, parent: str, values: dict[str, Column]) -> DataFrame:
    """Sum whole numbers over all nodes below each node.

    ``nodes`` has one row per ``node``; ``parent`` names the node above it. A
    chain ends at a null parent, at one that is not a node, and at a node that
    is its own parent. ``values`` maps output names to long columns (null: 0).
    Returns ``node`` and the sums, 0 where nothing is below. In a circle of
    parents everyone is below everyone else, and nobody is below themselves.

    Every round looks twice as many steps down, so a chain of a million nodes
    takes about 20 rounds. Circles show as the nodes that are still pointed at
    when the number of such nodes no longer falls; each is added up as a whole.
    """
    names = list(values)
    own = written(nodes.select(
        F.col(node).alias("node"), F.when(F.col(parent) != F.col(node), F.col(parent)).alias("parent"),
        *[F.coalesce(v.cast("long"), F.lit(0).cast("long")).alias(n) for n, v in values.items()]), "hierarchy")
    on_file = own.select(F.col("node").alias("parent"), F.col("node").alias("up"))
    children = own.where("parent is not null").groupBy("parent").agg(F.count("*").alias("rows"))
    linked = with_key_values(own, on_file.join(children, "parent"), "parent", "rows").select("node", "up")
    # ``up`` is the node d steps above; the sums hold the node itself and all less than d steps below it.
    state = written(own.drop("parent").join(linked, "node", "left"), "hierarchy")
    first, pointed_before = state, None
    while True:
        pointed = written(state.where("up is not null").groupBy("up").agg(
            F.count("*").alias("rows"), *[F.try_sum(n).alias(f"more_{n}") for n in names]), "hierarchy")
        n_pointed = pointed.count()
        if n_pointed in (0, pointed_before):
            break
        pointed_before = n_pointed
        above = pointed.select("up", "rows").join(
            state.select(F.col("node").alias("up"), F.col("up").alias("next")), "up")
        moved = with_key_values(state.where("up is not null"), above, "up", "rows").drop("up").withColumnRenamed(
            "next", "up").unionByName(state.where("up is null"))
        # The sums of a circle's members grow with every round; they may overflow to null and are not used.
        state = written(moved.join(pointed.withColumnRenamed("up", "node").drop("rows"), "node", "left").select(
            "node", "up", *[F.try_add(n, F.coalesce(f"more_{n}", F.lit(0))).alias(n) for n in names]), "hierarchy")

    def below(totals: DataFrame) -> DataFrame:
        return totals.join(own.select("node", *[F.col(n).alias(f"own_{n}") for n in names]), "node").select(
            "node", *[(F.col(n) - F.col(f"own_{n}")).alias(n) for n in names])

    if not n_pointed:
        return below(state.drop("up")).withColumnRenamed("node", node)
    circular = pointed.select(F.col("up").alias("node"))
    in_circle = first.join(circular, "node")
    circles = written(connected_components(in_circle, "node", "up"), "circles")
    outside = written(state.drop("up").join(circular, "node", "left_anti"), "hierarchy")
    hanging = outside.join(first.select("node", "up"), "node").groupBy("up").agg(*[F.sum(n).alias(n) for n in names])
    parts = in_circle.drop("up").unionByName(hanging.withColumnRenamed("up", "node")).join(circles, "node")
    sums = parts.groupBy("component").agg(*[F.sum(n).alias(n) for n in names])
    sizes = circles.groupBy("component").agg(F.count("*").alias("members"))
    members = with_key_values(circles, sums.join(sizes, "component"), "component", "members").drop("component")
    return below(outside.unionByName(members)).withColumnRenamed("node", node)
