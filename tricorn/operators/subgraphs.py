"""Extract the subgraphs around apexes and accounts, as edge lists or relationships for export.

A subgraph's *rim* is the set of edges among the centre node's neighbours; a *spoke* is an edge
from the centre to a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.graph import Graph
from tricorn.operators.triangles import corners, triangles, triangles_by_apex
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import lookup, no_hot_keys
from tricorn.plans.storage import MaterializedTable, materialize
from tricorn.sources.graph_store import FRIENDS_WITH


def apex_subgraphs(graph: Graph, apexes: MaterializedTable | None = None) -> DataFrame:
    """Return ``apex, rim``: the edges ``(v, w)`` opposite each apex in its triangles, sorted by id."""
    rim_expr = "sort_array(collect_list(struct(v, w)))"
    return aggregate(triangles(graph, apexes), ["apex"], rim=rim_expr)


def first_apexes(graph: Graph, n: int = 1) -> MaterializedTable:
    """Return the ``n`` lowest node ids that are the ``apex`` of a triangle."""
    return materialize(triangles_by_apex(graph).select("apex").orderBy("apex").limit(n))


def take_subgraphs(graph: Graph, n: int = 1) -> DataFrame:
    """Return the subgraphs of the ``n`` lowest apex ids, without aggregating any other apex's rim."""
    return apex_subgraphs(graph, first_apexes(graph, n))


def subgraph_relationships(
    subgraphs: DataFrame, rel_type: str = FRIENDS_WITH
) -> DataFrame:
    """Return ``apex, src, dst, kind, rel_type`` for each rim edge and one spoke per rim endpoint.

    ``subgraphs`` holds either nested ``apex, rim`` rows or flat ``apex, v, w`` triangle rows.
    """
    if "rim" in subgraphs.columns:
        subgraphs = subgraphs.selectExpr("apex", "inline(rim)")
    edges_expr = (
        "stack(3, v, w, 'rim', apex, v, 'spoke', apex, w, 'spoke') AS (src, dst, kind)"
    )
    return (
        subgraphs.selectExpr("apex", edges_expr)
        .distinct()
        .withColumn("rel_type", F.lit(rel_type))
    )


def subgraph_nodes(graph: Graph, relationships: DataFrame) -> DataFrame:
    """Return ``id, degree`` for the relationships' endpoints, with degrees from the full graph."""
    endpoint_ids = materialize(
        relationships.selectExpr("explode(array(src, dst)) AS id").distinct()
    )
    return lookup(graph.nodes.df, endpoint_ids, "id", "left_semi", no_hot_keys)


def ego_relationships(
    graph: Graph, egos: DataFrame, rel_type: str = FRIENDS_WITH
) -> DataFrame:
    """Return ``ego, src, dst, kind, rel_type`` for the full ego network of each ``id`` in ``egos``."""
    ego_ids = materialize(egos.selectExpr("id AS ego").distinct())
    spokes = graph.arcs().selectExpr("src AS ego", "src", "dst", "'spoke' AS kind")
    rims = corners(triangles(graph)).selectExpr(
        "id AS ego", "src", "dst", "'rim' AS kind"
    )
    ego_edges = lookup(spokes.unionByName(rims), ego_ids, "ego", "left_semi")
    return ego_edges.withColumn("rel_type", F.lit(rel_type))
