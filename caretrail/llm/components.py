"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction,
    repeats and self-links do not matter. Returns ``node`` and ``root`` for
    every node with a link to another node.

    Alternates the two steps of Kiveris et al. (2014): every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows,
    until each component is a star around its smallest node. Every step is a
    grouped minimum with partial aggregation and an equi-join, so a node with
    very many links is never gathered in one task.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = _saved(links.distinct())
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct())
        links, after = _saved(links)
        if after == state:
            break
        state = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _saved(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links cut off from their lineage, with their number and a sum that identifies them."""
    links = links.checkpoint()
    return links, tuple(links.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
