"""Nodes of a graph that share most neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.lookup import with_key_values
from tallyframe.operators.ranking import global_unique_rank, top_n_per_group
from tallyframe.sources.scratch import written

#: Most nodes on either side that a task brings together over one common neighbour.
BLOCK_NODES = 1000


def likely_partners(links: DataFrame, n: int, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Every node that can be among the ``n`` that share most neighbours with a node, and few others.

    ``links`` has distinct rows ``node, hub``, each link both ways and none from a
    node to itself. Returns distinct ``node, other`` with the exact number of
    ``shared`` neighbours; nodes linked already are among them.

    Whoever shares two neighbours with a node shares one besides its largest, the
    one with most links. So the links of the largest are not gone through: only
    its first few nodes in order of id can win with it alone. As many of them are
    taken as the node can have links to, and ``n`` more.
    """
    ranked = global_unique_rank(links.select("node", "hub"), [F.col("hub"), F.col("node")], "_place")
    hubs = written(ranked.groupBy("hub").agg(F.min("_place").alias("_start"), F.count("*").alias("_size")), "hubs")
    sized = with_key_values(links, hubs.select("hub", "_size", F.col("_size").alias("_rows")), "hub", "_rows")
    largest = written(sized.groupBy("node").agg(
        F.max(F.struct("_size", "hub"))["hub"].alias("largest"), F.count("*").alias("_links")), "largest")

    near = written(with_key_values(links, largest, "node", "_links").where(F.col("hub") != F.col("largest")), "near")
    blocks = written(near.groupBy("hub").agg(F.count("*").alias("_near")).join(hubs, "hub").select(
        "hub", "_near", "_size", F.ceil(F.col("_near") / block_nodes).cast("int").alias("_lefts"),
        F.ceil(F.col("_size") / block_nodes).cast("int").alias("_rights")), "blocks")
    left = with_key_values(near, blocks.drop("_size"), "hub", "_near").select(
        "node", "largest", "hub", F.pmod(F.hash("node"), F.col("_lefts")).alias("_left"),
        F.explode(F.sequence(F.lit(0), F.col("_rights") - 1)).alias("_right"))
    right = with_key_values(links, blocks.drop("_near"), "hub", "_size").select(
        F.col("node").alias("other"), "hub", F.pmod(F.hash("node"), F.col("_rights")).alias("_right"),
        F.explode(F.sequence(F.lit(0), F.col("_lefts") - 1)).alias("_left"))
    met = (left.join(right, ["hub", "_left", "_right"]).where(F.col("node") != F.col("other"))
           .groupBy("node", "largest", "other").agg(F.count("*").alias("_met")))
    of_largest = links.select(F.col("hub").alias("largest"), F.col("node").alias("other"), F.lit(1).alias("_also"))
    counted = met.join(of_largest, ["largest", "other"], "left").select(
        "node", "other", (F.col("_met") + F.coalesce("_also", F.lit(0))).alias("shared"))

    firsts = with_key_values(largest.withColumnRenamed("largest", "hub"), hubs.withColumn("_rows", F.col("_size")), "hub", "_rows")
    last = F.col("_start") + F.least(F.col("_links") + n, F.col("_size")) - 1
    first = (firsts.select("node", F.explode(F.sequence("_start", last)).alias("_place"))
             .join(ranked.select("_place", F.col("node").alias("other")), "_place")
             .where(F.col("node") != F.col("other")).select("node", "other", F.lit(1).cast("long").alias("shared")))
    return counted.unionByName(first).groupBy("node", "other").agg(F.max("shared").alias("shared"))


def most_shared_neighbours(links: DataFrame, n: int) -> DataFrame:
    """For each node the ``n`` nodes not linked with it that share most neighbours with it.

    ``links`` is as in :func:`likely_partners` and read several times: pass a written
    table. Ties go to the smaller id. Returns ``node, other, shared, position``.
    """
    strangers = likely_partners(links, n).join(links.withColumnRenamed("hub", "other"), ["node", "other"], "left_anti")
    return top_n_per_group(strangers, ["node"], [F.col("shared").desc(), F.col("other").asc()], n, rank_col="position")
