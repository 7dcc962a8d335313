"""Connected components of a graph given as a table of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import checkpoint_root, materialize

MOST_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``links`` has the bigint columns ``a`` and ``b``; direction, repeats and self-links
    do not matter. Nodes without a link to another node are left out.

    Alternates two steps until nothing changes. The large step links every larger
    neighbour of a node to the node's smallest neighbour; the small step does so for the
    smaller ones. Each step is an aggregation that combines before its shuffle and a
    join to its one row per node, so a node with very many links never gathers in one
    task. Every round is written to the shared checkpoint folder, so the plan stays short.
    """
    checkpoint_root(links.sparkSession)  # without a folder, every round would repeat all rounds before it
    edges = links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where("a != b").distinct()
    edges = materialize(edges, "components")
    before = None
    for _ in range(MOST_ROUNDS):
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = materialize(_small_step(_large_step(edges)), "components")
    raise RuntimeError(f"components did not settle within {MOST_ROUNDS} rounds")


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
