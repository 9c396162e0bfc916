"""Connected components of an edge table, without gathering any component.

Alternates two steps until nothing changes. In the first every node hands its larger
neighbours to its smallest neighbour, in the second its smaller ones. What is left is
one star per component, with the smallest node in the middle. Both steps are an
aggregate (combined before the shuffle) and a join, so a node with very many neighbours
is spread over tasks like any skewed join key. Rounds grow with the logarithm of the
longest path. Every round is checkpointed to shared storage, which cuts the lineage and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.settings import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`; a component is named by its least node.

    edges: two columns `a`, `b` of one orderable type. Rows with a null end, loops and
    repeated edges are ignored; a node that has only those is not returned.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while state[0]:
        links = _to_least_smaller(_to_least_larger(links)).distinct().checkpoint()
        before, state = state, _fingerprint(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _to_least_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return (
        both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    ).distinct()


def _to_least_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select("b", "least")
    return least.union(moved).toDF("a", "b")


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
