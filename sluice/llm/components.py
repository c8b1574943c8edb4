"""Distributed union-find: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.scratch import discard, saved


def _settled(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` only, which hangs below no other node."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("node").agg((F.sum("above") + F.max("below")).alias("roles"))
    return roles.agg(F.coalesce(F.max("roles"), F.lit(0))).first()[0] <= 1


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``a``, saved so that the join back on it can split a hot node."""
    return saved(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches.

    ``links`` has two bigint columns ``a`` and ``b``; null ends, loops and
    repeats are ignored. Returns ``node`` and ``component``, one row per node
    that has a link. Each pass hangs the neighbours of every node below the
    smallest one, first the larger neighbours, then the smaller; the number of
    passes grows with the logarithm of the longest chain.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        low = _lowest(both)
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        hung = saved(larger.distinct(), "links")
        discard(edges, low)
        low = _lowest(hung)
        smaller = hung.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.union(low).distinct(), "links")
        discard(hung, low)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
