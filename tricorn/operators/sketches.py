"""Estimate neighbourhood sizes and overlaps with sketches whose size does not grow with degree."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.functions.pairs import ordered_pair
from tricorn.graph import Graph
from tricorn.operators.cleaning import add_reverse_edges
from tricorn.plans.blocks import block_count, count_occurrences
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import lookup
from tricorn.plans.storage import MaterializedTable, materialize

HASH_RANGE = 2**63


def approx_hub_degrees(
    rows: DataFrame, threshold: int = 100, error: float = 0.02
) -> DataFrame:
    """Return ``id, degree_estimate`` from raw edge rows, for estimates of at least ``threshold``.

    Edges are never deduplicated. The row count is an upper bound on degree and filters out most
    nodes; only the remaining nodes get a HyperLogLog sketch with relative standard ``error``.
    """
    arcs = add_reverse_edges(rows.where("src != dst").select("src", "dst"))
    # Prefilter with a margin so that the result depends only on the sketch, not on duplicate rows.
    candidate_hubs = aggregate(arcs, ["src"], n="count(*)").where(
        f"n >= {threshold * (1 - 5 * error):f}"
    )
    estimates = aggregate(
        lookup(arcs, materialize(candidate_hubs), "src", "left_semi").withColumnRenamed(
            "src", "id"
        ),
        ["id"],
        degree_estimate=f"approx_count_distinct(dst, {error}D)",
    )
    return estimates.where(f"degree_estimate >= {threshold}")


def approx_edge_overlap(
    graph: Graph, sketch_size: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate the Jaccard index of the closed neighbourhoods of each edge's endpoints.

    Returns ``src, dst, similarity``. The two samples are compared over their common hash range.
    The standard error is at most 0.5 / sqrt(sketch_size), and the result is exact when both
    neighbourhoods are smaller than ``sketch_size``.
    """
    sketches = _neighborhood_samples(graph, sketch_size, seed)
    # The first endpoint's sample is shuffled with the edge, so it should be the smaller one.
    pairs = graph.at_both_ends(graph.toward_heavy(graph.edges.df), sketches).selectExpr(
        *ordered_pair(),
        "size(array_intersect(src_sample, dst_sample)) AS shared",
        f"""size({_trim_sample_sql("src_sample", "src_cutoff", "dst_cutoff", seed)})
            + size({_trim_sample_sql("dst_sample", "dst_cutoff", "src_cutoff", seed)}) AS listed""",
    )
    return pairs.selectExpr(
        "src", "dst", "IF(shared = 0, 0D, shared / (listed - shared)) AS similarity"
    )


def approx_two_hop_reach(
    graph: Graph, sketch_size: int = 400, seed: int = 0
) -> DataFrame:
    """Estimate the number of other nodes within two hops, returning ``id, degree, reach_estimate``.

    A node's *anchor* is the highest-degree node among itself and its neighbours. The anchor's
    degree gives its exact neighbourhood size, so only nodes outside that neighbourhood are
    estimated, at the anchor's sampling rate. A higher anchor degree means less work, and the
    relative standard error stays under 0.5 / sqrt(sketch_size).
    """
    sketches = _neighborhood_samples(graph, sketch_size, seed)
    neighbors = _arcs_with_self_loops(graph).withColumnRenamed("src", "id")
    neighbor_degrees = graph.lookup(
        neighbors, graph.nodes.select("id AS dst", "degree"), "dst"
    )
    expected_rows_expr = (
        f"(paths - anchor.degree) * least(1, {sketch_size} / (anchor.degree + 1))"
    )
    anchors = materialize(
        aggregate(
            neighbor_degrees,
            ["id"],
            degree="count(*) - 1",
            anchor="max(struct(degree, dst))",
            paths="sum(degree + 1)",
        ),
        offers=f"ceil(coalesce(sum({expected_rows_expr}), 0))",
    )
    non_anchor_neighbors = graph.lookup(
        neighbors,
        anchors.select("id", "anchor.dst AS anchor", "anchor.degree AS inside"),
        "id",
    ).where("dst != anchor")
    samples = graph.lookup(
        non_anchor_neighbors, sketches.select("id AS dst", "cutoff", "sample"), "dst"
    )
    samples = samples.selectExpr(
        "*", f"{_cutoff_sql('inside', sketch_size)} AS wanted"
    ).selectExpr(
        "id",
        "anchor",
        f"{_trim_sample_sql('sample', 'cutoff', 'wanted', seed)} AS seen",
    )
    anchor_samples = sketches.select("id AS anchor", "sample")
    outside_anchor = graph.lookup(
        samples.where("size(seen) > 0"), anchor_samples, "anchor"
    ).selectExpr("id", "explode(array_except(seen, sample)) AS member")
    rate_expr = f"{_cutoff_sql('anchor.degree', sketch_size)} / {HASH_RANGE}D AS rate"
    exact_counts = anchors.df.selectExpr(
        "id", "degree", "anchor.degree AS inside", rate_expr
    )
    num_blocks = block_count(graph.spark, anchors.stats["offers"])
    return aggregate(
        union_by_name(
            exact_counts, count_occurrences(outside_anchor, num_blocks, "ways")
        ),
        ["id"],
        degree="max(degree)",
        reach_estimate="max(inside) + bigint(round(count(member) / max(rate)))",
    )


def _arcs_with_self_loops(graph: Graph) -> DataFrame:
    """Return each edge in both directions, plus a self-loop for each node."""
    self_loops = graph.nodes.df.selectExpr("id AS src", "id AS dst")
    return graph.arcs().select("src", "dst").unionByName(self_loops)


def _neighborhood_samples(graph: Graph, size: int, seed: int) -> MaterializedTable:
    """Return ``id, cutoff, sample``: closed-neighbourhood members with a hash up to ``cutoff``.

    The cutoff retains about ``size`` members. It is derived from the degree, so a hub's unsampled
    neighbours are filtered out before the shuffle.
    """
    hubs = materialize(graph.nodes.df.where(f"degree >= {size}")).select(
        "id AS src", "degree"
    )
    hashed_arcs = graph.lookup(
        _arcs_with_self_loops(graph), hubs, "src", "left"
    ).selectExpr(
        "src AS id",
        f"{_cutoff_sql('degree', size)} AS cutoff",
        f"IF({_hash_sql('dst', seed)} <= {_cutoff_sql('degree', size)}, dst, NULL) AS member",
        "src = dst AS is_loop",
    )
    # Keep the self-loop so that every node has a row, even if its sample is empty.
    sampled_arcs = hashed_arcs.where("member IS NOT NULL OR is_loop").repartition(
        graph.tasks(2), "id"
    )
    return materialize(
        aggregate(sampled_arcs, ["id", "cutoff"], sample="collect_list(member)")
    )


def _hash_sql(node: str, seed: int) -> str:
    """Build SQL for a node's hash, computed on demand because ids compress and hashes do not."""
    return f"shiftrightunsigned(xxhash64({seed}L, {node}), 1)"


def _cutoff_sql(degree: str, size: int) -> str:
    max_hash = f"{HASH_RANGE - 1}L"
    return f"IF({degree} >= {size}, {max_hash} div ({degree} + 1) * {size}, {max_hash})"


def _trim_sample_sql(sample: str, cutoff: str, target_cutoff: str, seed: int) -> str:
    """Build SQL that downsamples ``sample`` to ``target_cutoff`` if that is below ``cutoff``."""
    filter_expr = (
        f"filter({sample}, member -> {_hash_sql('member', seed)} <= {target_cutoff})"
    )
    return f"IF({cutoff} <= {target_cutoff}, {sample}, {filter_expr})"
