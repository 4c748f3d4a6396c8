"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.session import cut_lineage


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Large star: every larger neighbour of a node is linked to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _gather_smaller(edges: DataFrame) -> DataFrame:
    """Small star: a node and its smaller neighbours are linked to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(smallest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    ``edges`` has two columns of node ids; direction and repeats do not matter, edges from
    a node to itself or with a null end are ignored. Returns ``node`` and ``component``,
    for all nodes but the smallest of each component.

    Large-star and small-star steps alternate until nothing changes, which takes a number
    of rounds that grows with the logarithm of the longest path. Each round's edges are
    stored, so no plan grows with the rounds.
    """
    first, second = (F.col(name) for name in edges.columns)
    current = cut_lineage(
        edges.where(first != second)
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        larger = _point_to_smallest(current).distinct()
        current = cut_lineage(_gather_smaller(larger).distinct())
