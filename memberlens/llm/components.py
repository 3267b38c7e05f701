"""Connected components of a large graph, as repeated joins over its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.common import materialize


def _nearest_root(edges: DataFrame) -> DataFrame:
    """Smallest node each node ``a`` touches (itself included)."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest_root(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (here ``a > b``)."""
    roots = _nearest_root(edges)
    moved = edges.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(roots.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with a link.

    ``links`` has two columns of one ordered type; self-links and repeats don't matter. Stars
    replace chains in every step, so the number of steps grows with the logarithm of the size.
    Neither links nor components are collected; a node with very many links is only ever
    aggregated or joined.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where("a <> b").distinct(), "links")
    state = None
    while True:
        new_state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                              F.bit_xor(F.xxhash64("b", "a"))).first()
        if new_state == state:
            break
        state = new_state
        edges = materialize(_small_star(_large_star(edges)), "links")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(members.select("root", "root").distinct())
