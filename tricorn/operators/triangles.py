"""Triangle enumeration and counting.

A triangle's vertices in degree order are ``apex, v, w``. Each triangle is found once, from the
edge ``apex -> v``, by intersecting the higher neighbours of its endpoints. Candidate triangles
(wedges) are kept as array elements and exploded into rows only when they are part of the output.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import pair_count
from tricorn.functions.pairs import IS_FORWARD, slice_after, ordered_pair
from tricorn.graph import Graph
from tricorn.plans.rows import aggregate, explode_pairs, add_row_index
from tricorn.plans.skew import hot_keys, lookup
from tricorn.plans.storage import MaterializedTable

CLOSERS = "array_intersect(candidates, v_higher)"
APEXES_PER_RANGE = 100_000
MAX_RANGES = 1_000


def triangle_candidates(
    graph: Graph, apexes: MaterializedTable | None = None
) -> DataFrame:
    """Return each edge ``apex -> v`` that could start a triangle, optionally filtered to ``apexes``.

    ``candidates`` holds the apex's neighbours ranked above ``v``, and ``v_higher`` holds the higher
    neighbours of ``v``. The ``CLOSERS`` expression gives the third vertices, in degree order.
    """
    adjacency = graph.adjacency.df
    if apexes is not None:
        adjacency = graph.lookup(
            adjacency, apexes.select("apex AS id"), "id", "left_semi"
        )
    apex_edges = adjacency.selectExpr(
        "*", "posexplode(slice(higher, 1, size(higher) - 1)) AS (i, v)"
    )
    apex_edges = apex_edges.selectExpr(
        "id AS apex",
        "degree AS apex_degree",
        "v",
        f"{slice_after('higher', 'i')} AS candidates",
    )
    v_adjacency = graph.adjacency.select(
        "id AS v", "degree AS v_degree", "higher AS v_higher"
    )
    return graph.lookup(apex_edges, v_adjacency, "v")


def triangles(graph: Graph, apexes: MaterializedTable | None = None) -> DataFrame:
    """Return ``apex, v, w`` for each triangle, optionally filtered to ``apexes``."""
    return triangle_candidates(graph, apexes).selectExpr(
        "apex", "v", f"explode({CLOSERS}) AS w"
    )


def labelled_triangles(graph: Graph) -> DataFrame:
    """Return each triangle with its edge labels as ``apex_v``, ``apex_w`` and ``v_w``.

    Labels are read from the adjacency lists to avoid skew. Joining them afterwards would send all
    triangles that share an edge between two hubs to one task.
    """
    apex_edges = graph.adjacency.df.selectExpr(
        "*", "posexplode(slice(higher, 1, size(higher) - 1)) AS (i, v)"
    ).selectExpr(
        "id AS apex",
        "v",
        "labels[i] AS apex_v",
        f"{slice_after('higher', 'i')} AS candidates",
        f"{slice_after('labels', 'i')} AS labels",
    )
    v_adjacency = graph.adjacency.select(
        "id AS v", "higher AS v_higher", "labels AS v_labels"
    )
    triangles_df = graph.lookup(apex_edges, v_adjacency, "v").selectExpr(
        "*", f"explode({CLOSERS}) AS w"
    )
    return triangles_df.selectExpr(
        "apex",
        "v",
        "w",
        "apex_v",
        "labels[int(array_position(candidates, w)) - 1] AS apex_w",
        "v_labels[int(array_position(v_higher, w)) - 1] AS v_w",
    )


def numbered_edges(graph: Graph) -> DataFrame:
    """Return each edge ``src < dst`` with its index in ``Graph.numbered_lists`` as ``label``."""
    edges = graph.numbered_lists.df.selectExpr(
        "id", "first", "posexplode(higher) AS (i, other)"
    )
    return edges.selectExpr(*ordered_pair("id", "other"), "first + i AS label")


def numbered_triangles(graph: Graph) -> DataFrame:
    """Return the rows of ``labelled_triangles``, using the labels from ``numbered_edges``."""
    adjacency = graph.numbered_lists
    apex_edges = adjacency.df.selectExpr(
        "*", "posexplode(slice(higher, 1, size(higher) - 1)) AS (i, v)"
    )
    apex_edges = apex_edges.selectExpr(
        "id AS apex",
        "v",
        "first + i AS apex_v",
        f"{slice_after('higher', 'i')} AS candidates",
    )
    v_adjacency = adjacency.select("id AS v", "higher AS v_higher", "first")
    triangles_df = graph.lookup(apex_edges, v_adjacency, "v").selectExpr(
        "*", f"explode({CLOSERS}) AS w"
    )
    return triangles_df.selectExpr(
        "apex",
        "v",
        "w",
        "apex_v",
        "apex_v + array_position(candidates, w) AS apex_w",
        "first + array_position(v_higher, w) - 1 AS v_w",
    )


def edges_with_node_values(adjacency: MaterializedTable) -> DataFrame:
    """Return each edge of ``Graph.adjacency_with`` in degree order, with ``src_value, dst_value``."""
    edges = adjacency.df.selectExpr("*", "posexplode(higher) AS (i, dst)")
    value_exprs = ("value AS src_value", "higher_values[i] AS dst_value")
    return edges.selectExpr("id AS src", "dst", *value_exprs)


def triangles_with_node_values(graph: Graph, adjacency: MaterializedTable) -> DataFrame:
    """Return each triangle of ``Graph.adjacency_with``, with ``apex_value, v_value, w_value``."""
    apex_edges = adjacency.df.selectExpr(
        "*", "posexplode(slice(higher, 1, size(higher) - 1)) AS (i, v)"
    )
    apex_edges = apex_edges.selectExpr(
        "id AS apex",
        "value AS apex_value",
        "v",
        f"{slice_after('higher', 'i')} AS candidates",
    )
    v_adjacency = adjacency.select(
        "id AS v", "value AS v_value", "higher AS v_higher", "higher_values"
    )
    triangles_df = graph.lookup(apex_edges, v_adjacency, "v").selectExpr(
        "*", f"explode({CLOSERS}) AS w"
    )
    w_value_expr = "higher_values[int(array_position(v_higher, w)) - 1] AS w_value"
    return triangles_df.selectExpr(
        "apex", "v", "w", "apex_value", "v_value", w_value_expr
    )


def corners(found: DataFrame) -> DataFrame:
    """Return three rows per triangle: the ``id`` of ``corner`` 0, 1 or 2, and the opposite edge."""
    passthrough_columns = [
        column for column in found.columns if column not in ("apex", "v", "w")
    ]
    left_expr = "IF(corner = 0, v, apex)"
    right_expr = "IF(corner = 2, v, w)"
    return found.selectExpr("*", "explode(array(0, 1, 2)) AS corner").selectExpr(
        "corner",
        "CASE corner WHEN 0 THEN apex WHEN 1 THEN v ELSE w END AS id",
        f"least({left_expr}, {right_expr}) AS src",
        f"greatest({left_expr}, {right_expr}) AS dst",
        *passthrough_columns,
    )


def explode_triangle_edges(found: DataFrame) -> DataFrame:
    """Explode each triangle into its three edges, as ``src, dst`` in degree order."""
    return found.selectExpr("*", "explode(array(0, 1, 2)) AS corner").selectExpr(
        "IF(corner = 0, v, apex) AS src", "IF(corner = 2, v, w) AS dst"
    )


def join_node_attributes(
    found: DataFrame, table: MaterializedTable, how: str = "inner"
) -> DataFrame:
    """Join each column ``x`` of a table keyed by ``id`` as ``apex_x``, ``v_x`` and ``w_x``.

    Hot keys are sampled from the triangles, since a node of modest degree can be in most of them.
    """
    get_hot_keys = cache(partial(hot_keys, corners(found), "id"))
    for corner in ("apex", "v", "w"):
        found = lookup(found, table.keyed_as("id", corner), corner, how, get_hot_keys)
    return found


def total_triangles(graph: Graph) -> DataFrame:
    """Return one row with the exact count of ``triangles``, or 0 if there are none."""
    return triangle_candidates(graph).selectExpr(
        f"coalesce(sum(size({CLOSERS})), 0) AS triangles"
    )


def triangles_by_apex(graph: Graph) -> DataFrame:
    """Return ``apex, apex_degree, triangles``, counting each triangle once, at its apex."""
    counts = aggregate(
        triangle_candidates(graph),
        ["apex", "apex_degree"],
        triangles=f"sum(size({CLOSERS}))",
    )
    return counts.where("triangles > 0")


def wedges(graph: Graph) -> DataFrame:
    """Return ``apex, v, w`` for each pair of a node's higher neighbours, adjacent or not."""
    return explode_pairs(
        graph.adjacency.df.selectExpr("id AS apex", "higher"), "higher", "v", "w"
    )


def wedge_groups(graph: Graph, slices: int = 1) -> DataFrame:
    """Return ``v, w, apexes`` for each pair, adjacent or not, with common lower-ranked neighbours.

    Two hubs can share more neighbours than one array should hold. With ``slices`` above 1, a
    pair's list is split across up to that many rows, built by different tasks.
    """
    return _collect_apex_lists(graph, wedges(graph), slices)


def closing_edges(graph: Graph, slices: int = 1) -> DataFrame:
    """Return the rows of ``wedge_groups`` where ``v, w`` is an edge."""
    return _collect_apex_lists(graph, triangles(graph), slices)


def wedge_workload(graph: Graph) -> DataFrame:
    """Report how many wedges a triangle count checks with no ordering, id order and degree order."""
    fanouts = aggregate(
        graph.with_degrees(graph.arcs()),
        ["src"],
        none="count(*)",
        id="count_if(src < dst)",
        degree=f"count_if({IS_FORWARD})",
    )
    reports_expr = ", ".join(
        f"""struct('{order}' AS node_order,
                   coalesce(sum({pair_count(order)}), 0) AS wedges,
                   coalesce(max({order}), 0) AS max_fanout,
                   min_by(src, struct(-{order}, src)) AS busiest_node)"""
        for order in ("none", "id", "degree")
    )
    return fanouts.selectExpr(f"array({reports_expr}) AS reports").selectExpr(
        "inline(reports)"
    )


def degree_ranks(graph: Graph) -> DataFrame:
    """Return ``id, degree, new_id``, where ``new_id`` is the zero-based rank in degree order."""
    return add_row_index(graph.nodes.df, ["degree", "id"], "new_id")


def renumbered_edges(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Remap edge endpoints to the ids from ``degree_ranks``, so id order matches degree order."""
    new_ids = graph.nodes.derive(ranks.select("id", "new_id"))
    return graph.at_both_ends(graph.edges.df, new_ids).selectExpr(
        "least(src_new_id, dst_new_id) AS src",
        "greatest(src_new_id, dst_new_id) AS dst",
    )


def _collect_apex_lists(graph: Graph, found: DataFrame, slices: int) -> DataFrame:
    """Collect the sorted apex ids of each ``v, w`` pair into up to ``slices`` rows.

    Two hubs can share a very large number of apexes, so their apex ids are range-partitioned and
    sorted in parallel. This requires a second shuffle, which all other pairs skip.
    """
    salted = found.selectExpr("*", f"pmod(xxhash64(apex), {slices}) AS slice")
    group_keys = ["v", "w", "slice"]
    apexes_expr = "sort_array(collect_list(apex))"
    hub_degrees = dict(
        graph.nodes.where(f"degree >= {APEXES_PER_RANGE}").df["id", "degree"].collect()
    )
    if len(hub_degrees) < 2:
        return aggregate(salted, group_keys, apexes=apexes_expr).drop("slice")
    num_ranges = min(
        sorted(hub_degrees.values())[-2] // APEXES_PER_RANGE + 1, MAX_RANGES
    )
    probabilities = [n / num_ranges for n in range(1, num_ranges)]
    bounds = graph.adjacency.df.approxQuantile("id", probabilities, 0.1 / num_ranges)
    lower_bounds_expr = (
        f"filter(array({', '.join(f'{b}D' for b in bounds)}), bound -> bound < apex)"
    )
    # If v is a hub then so is w, since w follows v in degree order.
    is_hub_pair = F.col("v").isin(list(hub_degrees))
    bucketed = salted.where(is_hub_pair).selectExpr(
        "*", f"size({lower_bounds_expr}) AS range"
    )
    partial_lists = aggregate(bucketed, [*group_keys, "range"], part=apexes_expr)
    hub_pair_lists = aggregate(
        partial_lists, group_keys, apexes="flatten(sort_array(collect_list(part)))"
    )
    return (
        aggregate(salted.where(~is_hub_pair), group_keys, apexes=apexes_expr)
        .unionByName(hub_pair_lists)
        .drop("slice")
    )
