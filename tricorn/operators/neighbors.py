"""Find common neighbours of given node pairs without enumerating all triangles in the graph."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import safe_divide
from tricorn.functions.pairs import IS_FORWARD, EDGE_COLUMNS, ordered_pair
from tricorn.graph import Graph
from tricorn.operators.cleaning import add_reverse_edges
from tricorn.operators.probing import probe_common_neighbors
from tricorn.plans.blocks import block_count
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import (
    fits_broadcast,
    hot_keys,
    lookup,
    skew_inner_join,
    no_hot_keys,
)
from tricorn.plans.storage import MaterializedTable, materialize
from tricorn.sources.versioned import build_pruning_filter

# Nodes above this degree would overload a block and are handled as hubs.
MAX_BLOCK_DEGREE = 500_000


def common_neighbors(
    pairs: MaterializedTable, edges: DataFrame, degrees: MaterializedTable | None = None
) -> DataFrame:
    """Return ``src, dst, w`` for each common neighbour ``w`` of each distinct pair ``src < dst``.

    The lower-degree endpoint's neighbours are enumerated and checked against the other endpoint,
    so pairing a node with a hub costs only that node's degree. A small set of pairs is
    broadcast, so that ``edges`` is scanned without a shuffle.
    """
    arcs = add_reverse_edges(edges.select(*EDGE_COLUMNS))
    if degrees is None:
        endpoints = lookup(
            arcs.selectExpr("src AS id"), _distinct_endpoints(pairs), "id", "left_semi"
        )
        degrees = materialize(aggregate(endpoints, ["id"], degree="count(*)"))
    paths = skew_inner_join(
        _orient_by_degree(pairs, degrees), arcs.toDF("low", "w"), "low"
    ).where("w != high")
    probes = materialize(paths.selectExpr(*ordered_pair("high", "w"), "low", "high"))
    return skew_inner_join(
        probes, edges.select(*EDGE_COLUMNS), EDGE_COLUMNS
    ).selectExpr(*ordered_pair("low", "high"), "IF(high = src, dst, src) AS w")


def find_common_neighbors(
    pairs: MaterializedTable, arcs: DataFrame, degrees: MaterializedTable
) -> DataFrame:
    """Return ``src, dst, w`` per common neighbour, plus a null ``w`` row if the pair is an edge.

    ``arcs`` must be sorted and hold each edge in both directions. Reads are pruned to the pages
    covering each pair's lower-degree endpoint and its neighbours, unless there are too many to
    broadcast. Extra integer columns of ``pairs`` are passed through.
    """
    extra_columns = [
        column for column in pairs.df.columns if column not in EDGE_COLUMNS
    ]
    oriented = _orient_by_degree(
        pairs, degrees, *extra_columns, "least(src_degree, dst_degree) AS friends"
    )
    query_pairs = materialize(oriented.df, probes="coalesce(sum(friends), 0)")
    query_pairs, num_probes = (
        query_pairs.select("low", "high", *extra_columns),
        query_pairs.stats["probes"],
    )
    if fits_broadcast(
        query_pairs.derive(
            query_pairs.df, growth=1 + num_probes // max(query_pairs.rows, 1)
        )
    ):
        paths = _join_common_neighbors(query_pairs, arcs)
    else:
        hub_degrees = aggregate(arcs, ["src"], n="count(*)").where(
            f"n > {MAX_BLOCK_DEGREE}"
        )
        hubs = [row.src for row in hub_degrees.collect()]
        num_blocks = block_count(arcs.sparkSession, arcs.count() + num_probes)
        is_hub_pair = F.col("low").isin(hubs)
        paths = probe_common_neighbors(
            query_pairs.df.where(~is_hub_pair), arcs, hubs, num_blocks
        )
        if hubs and (hub_pairs := materialize(query_pairs.df.where(is_hub_pair))).rows:
            paths = paths.unionByName(_join_common_neighbors(hub_pairs, arcs))
    return paths.selectExpr(
        *ordered_pair("low", "high"), "nullif(w, high) AS w", *extra_columns
    )


def find_incident_triangles(
    labelled_edges: MaterializedTable, edges: DataFrame
) -> DataFrame:
    """Return each triangle of ``edges`` that contains a labelled edge, exactly once.

    ``labelled_edges`` is a subset of the edges as ``src, dst, label``. The result has the nodes
    ``src, dst, w`` and the labels ``src_dst, src_w, dst_w``, which are null for unlabelled edges.
    """
    return label_triangle_edges(labelled_edges, common_neighbors(labelled_edges, edges))


def label_triangle_edges(
    labelled_edges: MaterializedTable, found: DataFrame
) -> DataFrame:
    """Build the ``find_incident_triangles`` result from the common neighbours in ``found``."""
    if not fits_broadcast(labelled_edges):
        found = materialize(found).df
    triangles = found
    for left, right in (("src", "dst"), ("src", "w"), ("dst", "w")):
        key_exprs = (f"least({left}, {right}) AS x", f"greatest({left}, {right}) AS y")
        labels = labelled_edges.select(
            "src AS x", "dst AS y", f"label AS {left}_{right}"
        )
        get_hot_keys = partial(hot_keys, found.selectExpr(*key_exprs), ["x", "y"])
        triangles = lookup(
            triangles.selectExpr("*", *key_exprs),
            labels,
            ["x", "y"],
            "left",
            get_hot_keys,
        )
        triangles = triangles.drop("x", "y")
    # Deduplicate: a triangle appears once per labelled edge, so keep the row with the lowest ids.
    return triangles.where("(src_w IS NULL OR w > dst) AND (dst_w IS NULL OR w > src)")


def mutual_friends(
    graph: Graph, rows: DataFrame, node: str = "src", other: str = "dst"
) -> DataFrame:
    """Add ``mutual_friends`` and ``already_friends`` to each row with two different ids."""

    def score_pairs(pairs: MaterializedTable) -> DataFrame:
        shared = common_neighbors(
            pairs, graph.edges.df, _endpoint_degrees(graph, pairs)
        )
        return _aggregate_per_pair(graph, pairs, shared, mutual_friends="count(w)")

    return _score_distinct_pairs(rows, node, other, score_pairs)


class NeighborIndex:
    """Index of a static graph's degrees and arcs, sorted by node for repeated small lookups.

    Building the index costs more than one ``mutual_friends`` call, but each later call reads only
    the Parquet pages covering its nodes. A hub's arcs are also sorted and span multiple files.
    """

    def __init__(self, graph: Graph):
        self._nodes = materialize(graph.nodes.df.sort("id")).df
        self._arcs = materialize(
            graph.arcs().select(*EDGE_COLUMNS).sort(*EDGE_COLUMNS)
        ).df

    def mutual_friends(
        self, rows: DataFrame, node: str = "src", other: str = "dst"
    ) -> DataFrame:
        """Add ``mutual_friends`` and ``already_friends`` to each row with two different ids."""
        return _score_distinct_pairs(rows, node, other, self._count_mutual)

    def _count_mutual(self, pairs: MaterializedTable) -> DataFrame:
        endpoints = _distinct_endpoints(pairs)
        nodes = self._nodes.where(build_pruning_filter(endpoints, "id"))
        degrees = endpoints.derive(
            lookup(nodes, endpoints, "id", "left_semi", no_hot_keys)
        )
        paths = find_common_neighbors(pairs, self._arcs, degrees)
        combined = union_by_name(pairs.df, paths.selectExpr("*", "w IS NULL AS joined"))
        agg_exprs = {
            "already_friends": "count_if(joined) > 0",
            "mutual_friends": "count(w)",
        }
        return aggregate(combined, EDGE_COLUMNS, **agg_exprs)


def add_link_prediction_scores(
    graph: Graph, rows: DataFrame, node: str = "src", other: str = "dst"
) -> DataFrame:
    """Add link prediction scores to each row with two different ids.

    The new columns are ``already_friends``, ``common_neighbors``, ``jaccard``, ``adamic_adar``,
    ``lower_degree`` and ``higher_degree``.
    """

    def score_pairs(pairs: MaterializedTable) -> DataFrame:
        degrees = _endpoint_degrees(graph, pairs)
        shared = materialize(common_neighbors(pairs, graph.edges.df, degrees))
        totals = _aggregate_per_pair(
            graph,
            pairs,
            skew_inner_join(shared, graph.nodes.df.withColumnRenamed("id", "w"), "w"),
            common_neighbors="count(w)",
            adamic_adar="coalesce(sum(1 / ln(degree)), 0)",
        )
        jaccard = safe_divide(
            "common_neighbors", "src_degree + dst_degree - common_neighbors"
        )
        return _with_degrees(totals, pairs, degrees).selectExpr(
            *totals.columns,
            f"{jaccard} AS jaccard",
            "least(src_degree, dst_degree) AS lower_degree",
            "greatest(src_degree, dst_degree) AS higher_degree",
        )

    return _score_distinct_pairs(rows, node, other, score_pairs)


def _join_common_neighbors(
    query_pairs: MaterializedTable, arcs: DataFrame
) -> DataFrame:
    """Compute the ``probe_common_neighbors`` result with skew-aware joins and page pruning."""
    low_neighbors = arcs.selectExpr("src AS low", "dst AS src").where(
        build_pruning_filter(query_pairs, "low")
    )
    # A neighbour of ``low`` is a common neighbour if it also has an arc to ``high``.
    probes = materialize(
        skew_inner_join(query_pairs, low_neighbors, "low").withColumnRenamed(
            "high", "dst"
        )
    )
    shared = skew_inner_join(
        probes, arcs.where(build_pruning_filter(probes, *EDGE_COLUMNS)), EDGE_COLUMNS
    )
    paths = shared.unionByName(probes.df.where("src = dst"))
    return paths.withColumnsRenamed({"src": "w", "dst": "high"})


def _score_distinct_pairs(
    rows: DataFrame,
    node: str,
    other: str,
    score_pairs: Callable[[MaterializedTable], DataFrame],
) -> DataFrame:
    """Deduplicate the pairs, score each once, and join the scores back to ``rows``."""
    join_keys = ["_src", "_dst"]
    keyed_rows = rows.where(f"{node} != {other}").selectExpr(
        "*", f"least({node}, {other}) AS _src", f"greatest({node}, {other}) AS _dst"
    )
    pairs = materialize(keyed_rows.select(*join_keys).toDF(*EDGE_COLUMNS).distinct())
    scores = score_pairs(pairs).withColumnsRenamed(dict(zip(EDGE_COLUMNS, join_keys)))
    return lookup(keyed_rows, pairs.derive(scores, growth=2), join_keys).drop(
        *join_keys
    )


def _aggregate_per_pair(
    graph: Graph, pairs: MaterializedTable, shared: DataFrame, **agg_exprs: str
) -> DataFrame:
    """Return one row per pair with ``already_friends`` and aggregates over its common neighbours."""
    existing_edges = skew_inner_join(pairs, graph.edges.df, EDGE_COLUMNS).selectExpr(
        *EDGE_COLUMNS, "true AS joined"
    )
    combined = union_by_name(pairs.df, shared, existing_edges)
    return aggregate(
        combined, EDGE_COLUMNS, already_friends="count(joined) > 0", **agg_exprs
    )


def _distinct_endpoints(pairs: MaterializedTable) -> MaterializedTable:
    return pairs.derive(
        pairs.df.selectExpr("explode(array(src, dst)) AS id").distinct(), growth=2
    )


def _endpoint_degrees(graph: Graph, pairs: MaterializedTable) -> MaterializedTable:
    """Return the node table, filtered to the pairs' endpoints if that avoids shuffling it."""
    endpoints = _distinct_endpoints(pairs)
    if fits_broadcast(graph.nodes) or not fits_broadcast(endpoints):
        return graph.nodes
    return materialize(
        lookup(graph.nodes.df, endpoints, "id", "left_semi", no_hot_keys)
    )


def _orient_by_degree(
    pairs: MaterializedTable, degrees: MaterializedTable, *extra_exprs: str
) -> MaterializedTable:
    """Return each pair's endpoints as ``low, high`` in degree order."""
    endpoint_exprs = (
        f"IF({IS_FORWARD}, src, dst) AS low",
        f"IF({IS_FORWARD}, dst, src) AS high",
    )
    return pairs.derive(
        _with_degrees(pairs.df, pairs, degrees).selectExpr(
            *endpoint_exprs, *extra_exprs
        )
    )


def _with_degrees(
    rows: DataFrame, pairs: MaterializedTable, degrees: MaterializedTable
) -> DataFrame:
    """Add both endpoint degrees to rows corresponding to ``pairs``, using 0 for isolated nodes."""
    for join_key in EDGE_COLUMNS:
        degree_lookup = degrees.keyed_as("id", join_key)
        rows = lookup(
            rows, degree_lookup, join_key, "left", partial(hot_keys, pairs.df, join_key)
        )
    return rows.fillna(0, ["src_degree", "dst_degree"])
