"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.lookup import with_key_values
from tallyframe.sources.scratch import written


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("low").alias("node"), F.col("node").alias("low"))


def _pull_up(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on the smallest node around it."""
    around = links.unionByName(_turned(links))
    smallest = around.groupBy("node").agg(
        F.least("node", F.min("low")).alias("root"), F.count("*").alias("links"))
    return with_key_values(around, smallest, "node", "links").where("low > node").select(
        F.col("low").alias("node"), F.col("root").alias("low")).distinct()


def _flatten(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of these."""
    smallest = links.groupBy("node").agg(F.min("low").alias("root"), F.count("*").alias("links"))
    moved = with_key_values(links, smallest, "node", "links").where("low > root").select(
        F.col("low").alias("node"), F.col("root").alias("low"))
    return moved.unionByName(smallest.select("node", F.col("root").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and checksum, equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``left`` and ``right`` hold the two ends of a link; direction, repeated rows
    and links of a node to itself do not matter, and rows with a null end are
    ignored. Returns ``node, component``, one row per node that has a link to
    another one; an empty input gives no rows.

    Two steps alternate until the links no longer change: larger neighbours move
    to the smallest node around, then smaller neighbours do. The number of rounds
    grows with the logarithm of the longest chain. A node with very many links is
    looked up by broadcast, so its links stay spread over tasks.
    """
    links = written(edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("low")).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        pulled = written(_pull_up(links), "links")
        # Nothing moves when all smaller ends are roots; then a node may still hang on two of them.
        if _fingerprint(pulled) == before and links.select("node").distinct().count() == before[0]:
            break
        links = written(_flatten(pulled), "links")
        before = _fingerprint(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(roots)
