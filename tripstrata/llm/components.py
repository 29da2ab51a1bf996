"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.sources.scratch import stage, staged


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1L AS parents), struct(parent AS node, 0L AS parents)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").count() == 0


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("centre")).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    with staged(_get_min_parents(edges)) as min_parents:
        joined_df = edges.join(min_parents, F.col("parent") == F.col("centre"), "left")
        return stage(
            joined_df.select(
                "node", F.coalesce("lowest", "parent").alias("parent")
            ).distinct()
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other parents to its minimum parent."""
    with staged(_get_min_parents(edges)) as min_parents:
        joined_df = edges.join(min_parents, F.col("node") == F.col("centre"))
        return stage(
            joined_df.selectExpr(
                "if(parent = lowest, node, parent) AS node", "lowest AS parent"
            ).distinct()
        )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where `root` is the smallest node in its component.

    `input_edges` must have non-null columns `a` and `b`. Each step is an aggregation and a join of two staged
    tables, so skew from high-degree nodes is handled by partial aggregation and skew join splitting.
    """
    edges = stage(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges))
    return edges.withColumnRenamed("parent", "root")
