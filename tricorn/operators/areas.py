"""Triangle statistics grouped by the home area of each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.operators.triangles import (
    triangles,
    edges_with_node_values,
    triangles_with_node_values,
)
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import top_n_per_group
from tricorn.plans.storage import materialize


def area_cohesion(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Count nodes, and inner and cut (cross-area) edges and triangles, per ``home_area``.

    ``cohesion`` is the fraction of triangles with a vertex in the area that lie entirely within it.
    """
    home_areas = accounts.selectExpr("account_id AS id", "home_area AS value").dropna()
    nodes = materialize(graph.nodes.df.join(home_areas, "id", "left"))
    adjacency = graph.adjacency_with(nodes)
    counts = union_by_name(
        nodes.df.selectExpr("value AS home_area", "1L AS nodes"),
        _count_by_area(edges_with_node_values(adjacency), "edges"),
        _count_by_area(triangles_with_node_values(graph, adjacency), "triangles"),
    )
    sums = {name: f"coalesce(sum({name}), 0)" for name in counts.columns[1:]}
    return aggregate(
        counts.where("home_area IS NOT NULL"), ["home_area"], **sums
    ).selectExpr(
        "*", "inner_triangles / nullif(inner_triangles + cut_triangles, 0) AS cohesion"
    )


def top_accounts_by_area(graph: Graph, accounts: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` accounts in each area by triangle count, breaking ties by lowest ID."""
    vertices = triangles(graph).selectExpr("explode(array(apex, v, w)) AS account_id")
    counts = aggregate(vertices, ["account_id"], triangles="count(*)")
    candidates = counts.join(accounts.where("home_area IS NOT NULL"), "account_id")
    top_accounts = top_n_per_group(
        candidates, "home_area", "triangles DESC, account_id", top
    )
    return top_accounts.select(
        "home_area", "place", "account_id", "handle", "triangles"
    )


def _count_by_area(df: DataFrame, metric: str) -> DataFrame:
    """Count edges or triangles as inner or cut, once per distinct area among their vertices."""
    area_cols = [column for column in df.columns if column.endswith("_value")]
    area_set_counts = aggregate(df, area_cols, found="count(*)").selectExpr(
        "found", f"array_distinct(array({', '.join(area_cols)})) AS mix"
    )
    return area_set_counts.selectExpr(
        "explode(mix) AS home_area",
        f"IF(size(mix) = 1, found, 0) AS inner_{metric}",
        f"IF(size(mix) > 1, found, 0) AS cut_{metric}",
    )
