"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewaylens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``component``).

    ``links`` has the columns ``a`` and ``b``.  Links are turned towards ever
    smaller neighbours, in two alternating ways, until every component is a star
    around its smallest node.  No step gathers a node's neighbours: only their
    minimum is joined back.
    """
    links = staged(_downwards(links), "links")
    before = None
    while True:
        after = _sum(links)
        if after == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionAll(links.select(F.col("b"), F.col("b"))).distinct())
        before = after
        links = staged(_to_smallest_below(_to_smallest(links)), "links")


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _sum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
    return _downwards(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return _downwards(links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionAll(least.select("a", F.col("least").alias("b"))))
