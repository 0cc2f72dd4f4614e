"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.staging import staged


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """The component of every node that has a link.

    ``links`` holds pairs ``a``, ``b`` of longs in either order, repeats allowed.
    Returns ``node``, ``component``, one row per node, where a component is named
    by its smallest node. Nodes without links, nulls and links of a node to
    itself give no rows.

    Each round points every neighbour of a node at the smallest node known
    around it, first for larger neighbours, then for smaller ones, until every
    node points at its component's smallest. Only minima are aggregated, so a
    node with very many links needs no more memory than one with few, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = staged(_downward(links.select(F.col("a").cast("long"), F.col("b").cast("long"))).distinct(), job)
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = _downward(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = edges.join(low, "a")
        edges = staged(_downward(near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                      .unionByName(low.select("a", F.col("low").alias("b")))).distinct(), job)
        seen = _state(edges)
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _downward(links: DataFrame) -> DataFrame:
    """The links between different nodes, from the larger ``a`` to the smaller ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the links; both stay when a round changes nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
