"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxflow.llm.common import saved


def _minimum_neighbour(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        both.join(_minimum_neighbour(both), "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    lows = _minimum_neighbour(down)
    return (
        down.join(lows, "node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .union(lows.select("node", F.col("low").alias("other")))
        .where("node <> other")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``node``, ``other``) with the smallest node it reaches.

    Returns ``node`` and ``component`` for nodes that have an edge to another
    node; one without is its own component. Alternates the large-star and
    small-star steps until each component is a star around its smallest node,
    which takes a number of rounds logarithmic in the size of a component.
    Every round is written to the shared checkpoint folder, and a node of very
    high degree is only ever aggregated or joined, never gathered in one row.
    Repeated edges and edges from a node to itself change nothing.
    """
    current = saved(edges.where("node <> other").select("node", "other").distinct(), "edges")
    before = None
    while True:
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if state == before:
            lowest = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return current.select("node", F.col("other").alias("component")).union(lowest)
        before = state
        current = saved(_small_star(_large_star(current)), "edges")
