"""Per-node triangle counts and the clustering metrics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.functions.numbers import pair_count, safe_divide
from tricorn.graph import Graph
from tricorn.operators.triangles import (
    triangles,
    edges_with_node_values,
    triangles_with_node_values,
)
from tricorn.plans.rows import aggregate, union_by_name

CLUSTERING_COEFFICIENT_SQL = safe_divide(
    "2 * triangles", "double(degree) * (degree - 1)"
)


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``id, degree, triangles, clustering`` for every node.

    Each triangle counts towards all three of its vertices. ``clustering`` is the fraction of a
    node's neighbour pairs that are adjacent, or 0 for nodes of degree 1.
    """
    triangle_vertices = triangles(graph).selectExpr(
        "explode(array(apex, v, w)) AS id", "1 AS corner"
    )
    counts = aggregate(
        union_by_name(graph.nodes.df, triangle_vertices),
        ["id"],
        degree="max(degree)",
        triangles="count(corner)",
    )
    return counts.selectExpr("*", f"{CLUSTERING_COEFFICIENT_SQL} AS clustering")


def graph_summary(graph: Graph) -> DataFrame:
    """Return one row with the graph's size, triangle count, transitivity and mean clustering."""
    totals = aggregate(
        local_clustering(graph),
        [],
        nodes="count(*)",
        edges="sum(degree) div 2",
        triangles="sum(triangles) div 3",
        max_degree="max(degree)",
        two_paths=f"sum({pair_count('degree')})",
        transitivity=safe_divide("sum(triangles)", f"sum({pair_count('degree')})"),
        mean_clustering="avg(clustering)",
    )
    return totals.fillna(0)


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Return the node count, summed triangle counts and mean clustering for each degree.

    ``share_at_least`` is the fraction of nodes with that degree or higher.
    """
    degree_stats = aggregate(
        local_clustering(graph), ["degree"], nodes="count(*)", corners="sum(triangles)"
    )
    # The unpartitioned window is safe: one row per distinct degree, at most 2 * sqrt(edges).
    return degree_stats.selectExpr(
        "degree",
        "nodes",
        "sum(nodes) OVER (ORDER BY degree DESC) / sum(nodes) OVER () AS share_at_least",
        "corners",
        f"{safe_divide('2 * corners', 'double(nodes) * degree * (degree - 1)')} AS mean_clustering",
    )


def ego_network_profile(graph: Graph) -> DataFrame:
    """Return internal and outgoing edge counts and two brokerage metrics for each ego network.

    A node that bridges separate groups has a large ``effective_size`` and a small
    ``network_constraint`` (Burt, Structural Holes, 1992).
    """
    adjacency = graph.adjacency_with(
        graph.nodes.select("id", "degree", "degree AS value")
    )
    indirect_paths = triangles_with_node_values(graph, adjacency).selectExpr(
        "stack(3, v, w, apex_value, apex, w, v_value, apex, v, w_value) AS (src, dst, via_degree)"
    )
    edge_stats = aggregate(
        union_by_name(edges_with_node_values(adjacency), indirect_paths),
        ["src", "dst"],
        src_degree="max(src_value)",
        dst_degree="max(dst_value)",
        support="count(via_degree)",
        indirect="coalesce(sum(1 / via_degree), 0)",
    )
    endpoints_expr = (
        "stack(2, src, src_degree, dst_degree, dst, dst_degree, src_degree)"
    )
    ego_stats = aggregate(
        edge_stats.selectExpr(
            f"{endpoints_expr} AS (src, src_degree, dst_degree)", "support", "indirect"
        ),
        ["src", "src_degree"],
        inner_edges="sum(support) div 2",
        outward_edges="sum(dst_degree - 1 - support)",
        network_constraint="sum(pow((1 + indirect) / src_degree, 2))",
    )
    return ego_stats.selectExpr(
        "src AS id",
        "src_degree AS degree",
        "inner_edges",
        "outward_edges",
        "src_degree - 2 * inner_edges / src_degree AS effective_size",
        "network_constraint",
    )
