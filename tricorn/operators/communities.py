"""Community detection based on connectivity, shared triangles or neighbourhood similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tricorn.functions.pairs import ordered_triple
from tricorn.graph import Graph
from tricorn.operators.cleaning import add_reverse_edges
from tricorn.operators.components import connected_components, label_components
from tricorn.operators.kernels import count_ego_circles
from tricorn.operators.ties import ties
from tricorn.operators.triangles import (
    numbered_edges,
    numbered_triangles,
    triangles_by_apex,
)
from tricorn.plans.blocks import map_blocks_to_rows, block_count, deal
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import lookup, no_hot_keys
from tricorn.plans.storage import materialize

# Maximum degree at which the edges among a node's neighbours fit in a single block.
ORDINARY_DEGREE = 2_000


def node_components(graph: Graph) -> DataFrame:
    """Return ``id, component``, labelling each connected component with its lowest node id."""
    return label_components(graph.edges.df).df


def component_triangles(graph: Graph, components: DataFrame) -> DataFrame:
    """Return ``component, nodes, edges, triangles``, given the graph's ``node_components``."""
    apex_counts = triangles_by_apex(graph).selectExpr("apex AS id", "triangles")
    node_stats = aggregate(
        union_by_name(components, graph.nodes.df, apex_counts),
        ["id"],
        component="max(component)",
        degree="max(degree)",
        triangles="max(triangles)",
    )
    return aggregate(
        node_stats,
        ["component"],
        nodes="count(*)",
        edges="sum(degree) div 2",
        triangles="coalesce(sum(triangles), 0)",
    )


def triangle_communities(graph: Graph) -> DataFrame:
    """Find overlapping communities of triangles connected by shared edges (clique percolation).

    A community is identified by its smallest edge, ``community_src, community_dst``. There is one
    row per member ``id``, with its number of ``triangles`` in that community. Connected components
    run over edge ids with two links per triangle, which avoids pairing up the triangles that
    share an edge.
    """
    triangle_table = materialize(numbered_triangles(graph))
    labels = connected_components(
        triangle_table.df.selectExpr(
            "apex_v AS src", "explode(array(apex_w, v_w)) AS dst"
        )
    )
    triangles_with_root = lookup(
        triangle_table.df, labels.select("id AS apex_v", "root"), "apex_v"
    )
    triangle_vertices = triangles_with_root.selectExpr(
        "root", *ordered_triple("apex", "v", "w")
    ).selectExpr("root", "a", "b", "explode(array(a, b, c)) AS id")
    members = materialize(
        aggregate(
            triangle_vertices,
            ["root", "id"],
            triangles="count(*)",
            next="min(IF(id = a, b, NULL))",
        )
    )
    min_edge_exprs = {"community_src": "min(id)", "community_dst": "min_by(next, id)"}
    community_ids = materialize(aggregate(members.df, ["root"], **min_edge_exprs))
    return lookup(members, community_ids, "root").select(
        *min_edge_exprs, "id", "triangles"
    )


def ego_circles(graph: Graph, ordinary_degree: int = ORDINARY_DEGREE) -> DataFrame:
    """Return the component count, singleton count and largest component size per neighbourhood.

    Each (ego, neighbour) pair gets an *arc id*, and a triangle links two arcs at each vertex.
    Neighbourhoods of up to ``ordinary_degree`` nodes are processed within a single task. Hub
    neighbourhoods share one distributed connected components run.
    """
    triangle_table = materialize(numbered_triangles(graph))
    hubs = materialize(graph.nodes.df.where(f"degree > {ordinary_degree}").select("id"))

    def encode_arc(ego: str, neighbor: str, edge_id: str) -> str:
        return f"2 * {edge_id} + int({ego} > {neighbor})"

    links = triangle_table.df.selectExpr(f"""stack(3,
              apex, {encode_arc("apex", "v", "apex_v")}, {encode_arc("apex", "w", "apex_w")},
              v, {encode_arc("v", "apex", "apex_v")}, {encode_arc("v", "w", "v_w")},
              w, {encode_arc("w", "apex", "apex_w")}, {encode_arc("w", "v", "v_w")}
            ) AS (id, src, dst)""")
    num_blocks = block_count(graph.spark, 3 * triangle_table.rows)
    non_hub_circles = map_blocks_to_rows(
        deal(graph.lookup(links, hubs, "id", "left_anti"), num_blocks),
        num_blocks,
        lambda inbox: count_ego_circles(*inbox.columns("rows")[:3]),
        "id BIGINT, circles BIGINT, members BIGINT, largest BIGINT",
    )
    labels = connected_components(graph.lookup(links, hubs, "id", "left_semi"))
    component_sizes = materialize(aggregate(labels.df, ["root"], members="count(*)"))
    arcs = add_reverse_edges(numbered_edges(graph)).selectExpr(
        "src AS id", f"{encode_arc('src', 'dst', 'label')} AS root"
    )
    hub_circles = lookup(
        graph.lookup(arcs, hubs, "id", "left_semi"),
        component_sizes,
        "root",
        hot=no_hot_keys,
    )
    hub_circles = hub_circles.selectExpr(
        "id", "1L AS circles", "members", "members AS largest"
    )
    singleton_count_expr = "max(degree) - coalesce(sum(members), 0)"
    return aggregate(
        union_by_name(graph.nodes.df, non_hub_circles, hub_circles),
        ["id"],
        degree="max(degree)",
        circles=f"coalesce(sum(circles), 0) + {singleton_count_expr}",
        lone_friends=singleton_count_expr,
        largest_circle="coalesce(max(largest), 1)",
    )


def structural_clusters(
    graph: Graph, similarity: float = 0.7, min_similar: int = 2
) -> DataFrame:
    """Return ``id, role, cluster_id`` using SCAN (Xu, Yuruk, Feng and Schweiger, 2007).

    Adjacent nodes are similar if the cosine similarity of their closed neighbourhoods is at least
    ``similarity``. A ``core`` has at least ``min_similar`` similar neighbours, and connected
    similar cores form a cluster, labelled with its lowest core id. A ``border`` is similar to a
    core and joins the lowest such cluster. Any other node is a ``bridge`` if its neighbours span
    multiple clusters, otherwise an ``outlier``.
    """
    # Square and cross-multiply the comparison to avoid rounding errors.
    squared_threshold = Fraction(str(similarity)) ** 2
    is_similar = f"""CAST(support + 2 AS DECIMAL(38, 0)) * (support + 2) * {squared_threshold.denominator}
        >= CAST(src_degree + 1 AS DECIMAL(38, 0)) * (dst_degree + 1) * {squared_threshold.numerator}"""
    similar_edges = materialize(ties(graph).where(is_similar).select("src", "dst")).df
    similar_counts = aggregate(add_reverse_edges(similar_edges), ["src"], n="count(*)")
    cores = graph.nodes.derive(
        similar_counts.where(f"n >= {min_similar}").selectExpr("src AS id")
    )
    # Add self-loops so a core with no similar cores still forms its own cluster.
    core_edges = graph.at_both_ends(similar_edges, cores, "left_semi")
    clusters = label_components(
        core_edges.unionByName(cores.df.selectExpr("id AS src", "id AS dst"))
    )

    core_clusters = clusters.select("id AS src", "component")
    candidate_clusters = graph.lookup(
        add_reverse_edges(similar_edges), core_clusters, "src"
    )
    members = materialize(
        aggregate(
            union_by_name(
                clusters.df,
                candidate_clusters.selectExpr("dst AS id", "component AS offered"),
            ),
            ["id"],
            is_core="count(component) > 0",
            cluster_id="coalesce(min(component), min(offered))",
        )
    )
    neighbor_clusters = graph.lookup(
        graph.arcs(), members.select("id AS dst", "cluster_id"), "dst", "left"
    )
    nodes = aggregate(
        neighbor_clusters.withColumnRenamed("src", "id"),
        ["id"],
        spans="min(cluster_id) < max(cluster_id)",
    )
    role_expr = """CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border'
                   WHEN spans THEN 'bridge' ELSE 'outlier' END AS role"""
    return graph.lookup(nodes, members, "id", "left").selectExpr(
        "id", role_expr, "cluster_id"
    )
