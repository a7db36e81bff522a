"""Motif counting: directed triangles, four-node motifs and butterflies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tricorn.functions.numbers import pair_count
from tricorn.functions.pairs import ordered_pair
from tricorn.graph import Graph
from tricorn.operators.cliques import triangle_extensions, four_clique_extensions
from tricorn.operators.triangles import (
    labelled_triangles,
    explode_triangle_edges,
    wedges,
)
from tricorn.plans.blocks import block_count, count_occurrences
from tricorn.plans.rows import aggregate, union_by_name, pad_groups
from tricorn.plans.skew import hot_keys, lookup
from tricorn.plans.storage import materialize

DIRECTED_KINDS = (
    "cycle",
    "transitive",
    "mutual_out",
    "mutual_in",
    "mutual_through",
    "two_mutual",
    "three_mutual",
)

# For each four-node motif, densest first: how often it occurs as a subgraph of each denser motif.
SUBGRAPH_MULTIPLICITIES = {
    "clique": {},
    "diamond": {"clique": 6},
    "cycle": {"diamond": 1, "clique": 3},
    "tailed_triangle": {"diamond": 4, "clique": 12},
    "star": {"tailed_triangle": 1, "diamond": 2, "clique": 4},
    "path": {"tailed_triangle": 2, "cycle": 4, "diamond": 6, "clique": 12},
}


def directed_triangle_census(edges: DataFrame) -> DataFrame:
    """Return ``kind, triangles`` for the seven triangle types in the directed graph ``src, dst``."""
    arcs = edges.where("src != dst").selectExpr(
        *ordered_pair(), "IF(src < dst, 1, -1) AS flow"
    )
    # The label encodes direction: 1 for lower to higher id, -1 for the reverse, 0 for reciprocal.
    graph = Graph(
        aggregate(arcs, ["src", "dst"], label="(min(flow) + max(flow)) div 2")
    )
    directions = labelled_triangles(graph).selectExpr(
        "IF(apex < v, apex_v, -apex_v) AS x",
        "IF(v < w, v_w, -v_w) AS y",
        "IF(w < apex, apex_w, -apex_w) AS z",
    )
    classified = directions.selectExpr(
        """CASE abs(x) + abs(y) + abs(z)
             WHEN 0 THEN 'three_mutual'
             WHEN 1 THEN 'two_mutual'
             WHEN 3 THEN IF(abs(x + y + z) = 3, 'cycle', 'transitive')
             ELSE CASE WHEN x + y + z != 0 THEN 'mutual_through'
                       WHEN greatest(x - z, y - x, z - y) = 2 THEN 'mutual_out'
                       ELSE 'mutual_in' END
           END AS kind""",
        "1 AS found",
    )
    return aggregate(
        pad_groups(classified, "kind", DIRECTED_KINDS),
        ["kind"],
        triangles="count(found)",
    )


def four_node_motif_census(graph: Graph) -> DataFrame:
    """Return ``shape, node_sets``, the induced subgraph count of each connected four-node motif.

    Only cliques and cycle diagonals are enumerated. The other counts are derived from degrees
    and edge supports, and occurrences inside denser motifs are then subtracted (Pinar,
    Seshadhri and Vishal, ESCAPE, 2017).
    """

    def to_decimal(expr: str) -> str:
        return f"CAST({expr} AS DECIMAL(38, 0))"

    extensions = materialize(
        triangle_extensions(graph).where("size(candidates) > 0")
    ).df
    triangle_edges = explode_triangle_edges(
        extensions.selectExpr("apex", "v", "explode(candidates) AS w")
    )
    supports = count_occurrences(
        triangle_edges, block_count(graph.spark, graph.edges.rows), "t"
    )
    # Per node: its triangle count and the two-hop paths through its lower-ranked neighbours.
    node_triangles = extensions.selectExpr(
        "size(candidates) AS n",
        "posexplode(concat(array(apex, v), candidates)) AS (at, id)",
    ).selectExpr("id", "IF(at < 2, n, 1) AS corners")
    two_hop_counts = graph.adjacency.df.selectExpr(
        "explode(higher) AS id", "degree - 1 AS onward"
    )
    node_stats = aggregate(
        union_by_name(graph.nodes.df, node_triangles, two_hop_counts),
        ["id"],
        d=to_decimal("max(degree)"),
        corners="coalesce(sum(corners), 0)",
        onward="coalesce(sum(onward), 0)",
    )
    four_cliques = four_clique_extensions(graph, extensions)
    # Scale the counts by six so that every term is an integer.
    scaled_counts = union_by_name(
        aggregate(
            four_cliques, [], clique=f"6 * {to_decimal('sum(size(candidates))')}"
        ),
        aggregate(
            _four_cycle_diagonals(graph),
            [],
            cycle=f"3 * sum({to_decimal('halves')} * (halves - 1))",
        ),
        aggregate(supports, [], diamond=f"3 * sum({to_decimal('t')} * (t - 1))"),
        aggregate(
            node_stats,
            [],
            tailed_triangle="6 * sum((d - 2) * corners)",
            star="sum(d * (d - 1) * (d - 2))",
            path="6 * sum((d - 1) * onward - corners)",
        ),
    )
    counts = aggregate(
        scaled_counts,
        [],
        **{
            motif: to_decimal(f"coalesce(sum({motif}), 0) / 6")
            for motif in SUBGRAPH_MULTIPLICITIES
        },
    )
    for motif, multiplicities in SUBGRAPH_MULTIPLICITIES.items():
        induced_expr = " - ".join(
            [
                motif,
                *(
                    f"{n} * only_{supergraph}"
                    for supergraph, n in multiplicities.items()
                ),
            ]
        )
        counts = counts.selectExpr("*", f"{to_decimal(induced_expr)} AS only_{motif}")
    stack_args = ", ".join(
        f"'{motif}', only_{motif}" for motif in SUBGRAPH_MULTIPLICITIES
    )
    return counts.selectExpr(
        f"stack({len(SUBGRAPH_MULTIPLICITIES)}, {stack_args}) AS (shape, node_sets)"
    )


def four_cycle_wedges(graph: Graph) -> DataFrame:
    """Return the wedges ``top - middle - other`` in which ``top`` is highest in degree order.

    Any two wedges with the same endpoints form a four-cycle, and each cycle is formed exactly
    once. A hub is rarely the middle node, which avoids enumerating all pairs of its neighbours
    (Chiba and Nishizeki, 1985).
    """
    apex_wedges = wedges(graph).selectExpr("w AS top", "apex AS middle", "v AS other")
    first_hops = graph.adjacency.df.selectExpr(
        "id AS other", "explode(higher) AS middle"
    )
    ascending_paths = graph.lookup(
        first_hops, graph.adjacency.select("id AS middle", "higher"), "middle"
    )
    return apex_wedges.unionByName(
        ascending_paths.selectExpr("explode(higher) AS top", "middle", "other")
    )


def _four_cycle_diagonals(graph: Graph) -> DataFrame:
    """Return ``other, top, halves`` for endpoints shared by two or more ``four_cycle_wedges``."""
    max_wedges = graph.adjacency.df.selectExpr(
        "coalesce(sum(degree * size(higher)), 0)"
    ).first()[0]
    # Few nodes rank above a hub, so no single ``other`` key can overload a block.
    endpoints = four_cycle_wedges(graph).select("other", "top")
    return count_occurrences(
        endpoints, block_count(graph.spark, max_wedges), "halves", least=2
    )


def butterflies(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Return ``key, degree, butterflies`` for each node on one ``side`` of a bipartite graph.

    A butterfly is a complete 2x2 bipartite subgraph. The same key value may occur on both sides.
    """
    distinct_edges = materialize(
        df.select(side, other_side).toDF("own", "far").dropna().distinct()
    )
    endpoints = distinct_edges.df.selectExpr(
        "posexplode(array(own, far)) AS (side, key)"
    )
    # Surrogate ids distinguish the sides: positive on the reported side, negative on the other.
    surrogate_id = "IF(side = 0, 1, -1) * (monotonically_increasing_id() + 1) AS id"
    degrees = aggregate(endpoints, ["side", "key"], degree="count(*)")
    nodes = materialize(degrees.selectExpr("*", surrogate_id))
    edges = distinct_edges.df
    for side_index, join_key in enumerate(("own", "far")):
        ids = nodes.where(f"side = {side_index}").select(
            f"key AS {join_key}", f"id AS {join_key}_id"
        )
        edges = lookup(
            edges, ids, join_key, hot=partial(hot_keys, distinct_edges.df, join_key)
        )
    graph = Graph(
        edges.selectExpr(*ordered_pair("own_id", "far_id")),
        nodes.select("id", "degree"),
    )

    # A butterfly's two reported nodes are either the endpoints or the middle nodes of its wedges.
    cycle_wedges = four_cycle_wedges(graph)
    diagonals = materialize(
        _four_cycle_diagonals(graph).withColumnRenamed("halves", "n")
    )
    endpoint_counts = diagonals.df.where("top > 0").selectExpr(
        "explode(array(top, other)) AS id", f"{pair_count('n')} AS found"
    )
    other_side_diagonals = materialize(diagonals.df.where("top < 0"))
    middle_counts = lookup(
        cycle_wedges.where("middle > 0"), other_side_diagonals, ["top", "other"]
    ).selectExpr("middle AS id", "n - 1 AS found")
    return aggregate(
        union_by_name(nodes.df.where("side = 0"), endpoint_counts, middle_counts),
        ["id"],
        key="max(key)",
        degree="max(degree)",
        butterflies="coalesce(sum(found), 0)",
    ).drop("id")
