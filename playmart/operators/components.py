"""Connected components of nodes linked by shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize

MAX_ITERATIONS = 100


def with_connected_components(
    nodes: DataFrame, attributes: DataFrame, id_col: str, join_keys: list[str]
) -> DataFrame:
    """Add ``group_id`` and ``group_size`` to ``nodes``, which must be unique on ``id_col``.

    Nodes are connected if their rows in ``attributes`` match on ``join_keys``. Each group is a connected
    component, identified by its smallest node ID. Each node gets an edge only to the smallest node with
    the same key, so the edge count is linear rather than quadratic, even for keys shared by millions.
    """
    id_bounds = attributes.groupBy(*join_keys).agg(
        F.min(id_col).alias("low"), F.max(id_col).alias("last")
    )
    edges = skew_join(attributes, id_bounds.filter("low < last"), join_keys).select(
        col(id_col).alias("high"), "low"
    )
    roots = find_component_roots(edges.filter("high > low")).toDF(id_col, "group_id")
    component_sizes = roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    labelled_nodes = nodes.join(roots, id_col, "left").withColumn(
        "group_id", coalesce("group_id", id_col)
    )
    return skew_join(labelled_nodes, component_sizes, "group_id", "left").select(
        *nodes.columns, "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges from ``high`` to a smaller ``low``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The steps shorten paths geometrically without increasing the edge count. Each is a grouped
    minimum and a join, so no adjacency list is ever collected in a single task.
    """
    for _ in range(MAX_ITERATIONS):
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges
        # Large-star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
        min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
        edges = skew_join(edges, min_neighbours, "low", "left").selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        # Small-star: connect each node and its smaller neighbours to the minimum of those neighbours.
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        edges = skew_join(edges, min_neighbours, "high").selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
    raise RuntimeError(f"components did not settle within {MAX_ITERATIONS} passes")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
