"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, greatest, least

from demandloom.llm.grouping import with_group_aggregates
from demandloom.sources.scratch import stage


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected, two-column edge list to its component's ``root``.

    The root is the smallest id and has no row of its own. The number of iterations is logarithmic
    in the longest path. Each is materialized, so losing an executor recomputes only one iteration.
    """
    src, dst = edge_list.columns
    edges = stage(
        _deduplicate_edges(edge_list.select(greatest(src, dst), least(src, dst)))
    )
    while not _is_star_forest(edges):
        edges = stage(
            _deduplicate_edges(_small_star(_deduplicate_edges(_large_star(edges))))
        )
    return edges.withColumnRenamed("other", "root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates from edges that link a ``node`` to a smaller ``other``."""
    return edges.toDF("node", "other").filter("node != other").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = _with_smallest_neighbour(
        edges.union(edges.select("other", "node"))
    )
    return symmetric_edges.filter("other > node").select(
        "other", least("node", "smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    src = expr("if(other = smallest, node, other)")
    return _with_smallest_neighbour(edges).select(src, "smallest")


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", minima={"smallest": col("other")}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("node", "true AS is_leaf").union(
        edges.selectExpr("other", "false")
    )
    is_unconverged = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
