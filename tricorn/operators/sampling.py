"""Triangle and wedge sampling. All randomness comes from hashing the seed and node ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import pair_count, safe_divide, uniform
from tricorn.functions.pairs import (
    IS_FORWARD,
    EDGE_COLUMNS,
    ordered_pair,
    ordered_triple,
)
from tricorn.graph import Graph
from tricorn.operators.triangles import triangles
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import fits_broadcast, lookup, skew_inner_join
from tricorn.plans.storage import materialize, scratch_scope

# Z-score for a two-sided 99.9% confidence interval.
CONFIDENCE_Z = 3.3
NEIGHBORS_PER_SLICE = 2_000


def sample_triangles(graph: Graph, n: int = 1000, seed: int = 0) -> DataFrame:
    """Sample ``n`` triangles ``a < b < c`` uniformly without replacement."""
    triangles_df = triangles(graph).selectExpr(*ordered_triple("apex", "v", "w"))
    return triangles_df.orderBy(
        F.expr(uniform(seed, "a", "b", "c")), "a", "b", "c"
    ).limit(n)


def approx_total_triangles(
    graph: Graph, relative_error: float = 0.04, absolute_error: float = 8, seed: int = 0
) -> DataFrame:
    """Estimate the triangle count, returning one row of ``estimate, lower_bound, upper_bound``.

    Each triangle corresponds to exactly one closed wedge in degree order. One in every ``stride``
    wedges is sampled, so the variance is at most (stride - 1) times the triangle count, however the
    triangles are distributed. The stride shrinks until the bounds meet either error tolerance.
    Adjacency lists are built only for nodes selected for sampling.
    """
    graph.prepare(adjacency=False)
    target_count = math.ceil((CONFIDENCE_Z / relative_error) ** 2)
    stride = max(graph.edges.rows // (2 * target_count), 1)
    while True:
        with scratch_scope():
            sampled_pairs = _sample_pairs_stratified(
                _allocate_apex_samples(graph, 1 / stride, seed), stride, seed
            )
            pairs = materialize(aggregate(sampled_pairs, EDGE_COLUMNS, n="count(*)"))
            closed_count = (
                skew_inner_join(pairs, graph.edges.df, EDGE_COLUMNS)
                .selectExpr("sum(n)")
                .first()[0]
                or 0
            )
        estimate = closed_count * stride
        # The correction term accounts for missed triangles when the sample has no closed wedges.
        margin = CONFIDENCE_Z * math.sqrt(
            (stride - 1) * stride * (closed_count + CONFIDENCE_Z**2 / 2)
        )
        if margin <= max(relative_error * estimate, absolute_error):
            return graph.spark.range(1, numPartitions=1).selectExpr(
                f"{estimate}D AS estimate",
                f"{max(estimate - margin, 0)}D AS lower_bound",
                f"{estimate + margin}D AS upper_bound",
            )
        stride = max(
            min(stride * (closed_count + 1) // (2 * target_count), stride // 2), 1
        )


def approx_clustering_by_degree(
    graph: Graph, draws: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate ``closed_share`` per power-of-two ``degree_band``, with exact ``nodes, two_paths``.

    About ``draws`` two-paths are sampled uniformly from each band, for a standard error of at most
    0.5 / sqrt(draws). A hub's neighbours are first hash-partitioned into slices of bounded size;
    a random pair from one slice is still a random pair from the full neighbourhood.
    """
    nodes = graph.nodes.df.where("degree >= 2").selectExpr(
        "*", "shiftleft(1L, length(bin(degree)) - 1) AS degree_band"
    )
    path_count_expr = pair_count("degree")
    bands = materialize(
        aggregate(
            nodes,
            ["degree_band"],
            nodes="count(*)",
            two_paths=f"sum({path_count_expr})",
        )
    )
    quota_expr = (
        f"floor({path_count_expr} / two_paths * {draws} + {uniform(seed, 'id')})"
    )
    centres = materialize(
        lookup(nodes, bands, "degree_band")
        .selectExpr(
            "id AS src",
            "degree_band",
            f"{quota_expr} AS quota",
            f"ceil(degree / {NEIGHBORS_PER_SLICE}) AS slices",
        )
        .where("quota > 0")
    )
    sliced_arcs = graph.lookup(graph.arcs(), centres, "src").selectExpr(
        "*", f"pmod(xxhash64({seed}, src, dst), slices) AS slice"
    )
    sliced_arcs = sliced_arcs.selectExpr(
        "src AS id",
        "slice",
        "degree_band",
        "(quota + slice) div slices AS draws",
        "dst",
    ).where("draws > 0")
    adjacency = aggregate(
        sliced_arcs, sliced_arcs.columns[:-1], neighbors="sort_array(collect_list(dst))"
    )
    pairs = materialize(
        aggregate(
            _sample_pairs(adjacency, seed),
            ["degree_band", "src", "dst"],
            drawn="count(*)",
        )
    )
    closed_pairs = skew_inner_join(pairs, graph.edges.df, EDGE_COLUMNS).selectExpr(
        "degree_band", "drawn AS closed"
    )
    return aggregate(
        union_by_name(bands.df, pairs.df, closed_pairs),
        ["degree_band"],
        nodes="max(nodes)",
        two_paths="max(two_paths)",
        closed_share=safe_divide("sum(closed)", "sum(drawn)"),
    )


def _allocate_apex_samples(graph: Graph, rate: float, seed: int) -> DataFrame:
    """Return ``id, neighbors, draws``: each selected node's higher neighbours and sample size.

    On average, ``draws`` is ``rate`` times the number of pairs of those neighbours.
    """

    def build_quota_sql(neighbor_count: str) -> str:
        return f"{neighbor_count} * ({neighbor_count} - 1D) * {rate / 2!r}D"

    # Prune nodes that would get no samples even if all their neighbours ranked higher.
    selected_nodes = graph.nodes.where(
        f"{build_quota_sql('degree')} + {uniform(seed, 'id')} >= 1"
    )
    if fits_broadcast(graph.nodes):
        arcs = graph.lookup(
            graph.arcs(), selected_nodes.select("id AS src"), "src", "left_semi"
        )
        arcs_with_degrees = graph.with_degrees(arcs)
    else:
        arcs = graph.at_both_ends(graph.arcs(), materialize(selected_nodes.df), "left")
        # A quota of 1 guarantees selection, so a hub's unselected neighbours all rank lower.
        may_be_forward = f"dst_degree >= src_degree OR (dst_degree IS NULL AND {build_quota_sql('src_degree')} < 1)"
        candidate_arcs = materialize(arcs.where(may_be_forward).drop("dst_degree"))
        arcs_with_degrees = skew_inner_join(
            candidate_arcs, graph.nodes.df.toDF("dst", "dst_degree"), "dst"
        )
    adjacency = aggregate(
        arcs_with_degrees.where(IS_FORWARD),
        ["src"],
        neighbors="sort_array(collect_list(dst))",
    )
    draws_expr = (
        f"floor({build_quota_sql('size(neighbors)')} + {uniform(seed, 'id')}) AS draws"
    )
    return adjacency.withColumnRenamed("src", "id").selectExpr("*", draws_expr)


def _sample_pairs_stratified(adjacency: DataFrame, stride: int, seed: int) -> DataFrame:
    """Sample one ``neighbors`` pair from each of a row's first ``draws`` strata of ``stride`` pairs."""
    samples = adjacency.where("draws > 0").selectExpr(
        "*", "size(neighbors) AS n", "explode(sequence(0, draws - 1)) AS draw"
    )
    stratum_size_expr = f"least({stride}L, {pair_count('n')} - draw * {stride}L)"
    pair_index_expr = f"draw * {stride}L + floor({uniform(seed, 'id', 'draw')} * {stratum_size_expr}) AS pair"
    # Pairs are indexed by the circular distance between their positions in the array.
    endpoint_exprs = (
        "neighbors[int(pair % n)]",
        "neighbors[int((pair + 1 + pair div n) % n)]",
    )
    return samples.selectExpr("*", pair_index_expr).selectExpr(
        *ordered_pair(*endpoint_exprs)
    )


def _sample_pairs(adjacency: DataFrame, seed: int) -> DataFrame:
    """Sample ``draws`` pairs ``src < dst`` of distinct ``neighbors`` per row, with replacement."""
    keys = [
        column for column in adjacency.columns if column not in ("neighbors", "draws")
    ]
    samples = adjacency.where("draws > 0 AND size(neighbors) >= 2").selectExpr(
        "*", "size(neighbors) AS n", "explode(sequence(1, draws)) AS draw"
    )
    sampled_indices = samples.selectExpr(
        "*",
        f"int({uniform(seed, *keys, 'draw', '0')} * n) AS one",
        f"1 + int({uniform(seed, *keys, 'draw', '1')} * (n - 1)) AS gap",
    )
    return sampled_indices.selectExpr(
        *keys, *ordered_pair("neighbors[one]", "neighbors[(one + gap) % n]")
    )
