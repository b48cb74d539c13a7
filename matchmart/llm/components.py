"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.runtime import Materializer, lookup_join


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute (node, component) from id pairs, where component is the minimum reachable id. Root nodes are omitted.

    The number of iterations is polylogarithmic in the node count. No step collects a node's neighbours: each uses a
    min with partial aggregation and a skew-safe join. The edges are materialized after every step.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS child", "least(a, b) AS parent").distinct()
    )
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to the minimum node in its neighbourhood.
        grandparents = materialize(_min_parents(edges)).withColumnRenamed(
            "child", "parent"
        )
        with_grandparents = lookup_join(
            edges, grandparents, ["parent"], ["child"], "left"
        )
        edges = materialize(
            with_grandparents.selectExpr(
                "child", "coalesce(least, parent) AS parent"
            ).distinct()
        )

        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_parents = materialize(_min_parents(edges))
        relinked_edges = (
            lookup_join(edges, min_parents, ["child"], ["parent"])
            .filter("parent != least")
            .select("parent", "least")
        )
        edges = materialize(
            min_parents.union(relinked_edges).toDF("child", "parent").distinct()
        )
    return edges.toDF("node", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, child, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
