"""Tests for message serialization and block-based operators, using much smaller blocks than the default."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import BruteForceGraph
from tests.helpers import assert_rows_equal, build_graph, get_executed_plan, rows
from tricorn import Graph
from tricorn.operators import (
    baskets,
    communities,
    motifs,
    ranking,
    rewiring,
    sketches,
)
from tricorn.plans import blocks

LEAST, MOST = -(2**63), 2**63 - 1


@pytest.fixture(scope="module")
def known() -> BruteForceGraph:
    """Build a reference graph of overlapping communities and two adjacent hubs with int64 min/max IDs."""
    rng = random.Random(7)
    groups = [rng.sample(range(-150, 150), rng.randint(3, 9)) for _ in range(60)]
    edges = [
        pair
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.8
    ]
    edges += [
        (hub, node)
        for hub in (LEAST, MOST)
        for node in rng.sample(range(-150, 150), 170)
    ]
    return BruteForceGraph([*edges, (LEAST, MOST)])


@pytest.fixture(scope="module")
def graph(spark, known):
    return build_graph(spark, known.edges)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 400)


@pytest.mark.parametrize("rising", [0, 1, 2])
@pytest.mark.parametrize("values", [[], [0], [MOST, LEAST, -1, 0, MOST, 5, 5, LEAST]])
def test_message_round_trip_preserves_ids(values, rising):
    columns = np.array([values, values[::-1]], np.int64)
    unpacked = blocks.unpack(blocks.make_message("ids", 0, columns, rising=rising))
    assert unpacked.tolist() == [values, values[::-1]]


def test_distinct_handles_rows_too_wide_for_one_packed_key():
    columns = np.tile(np.random.default_rng(0).integers(LEAST, MOST, (7, 3_000)), 2)
    expected = [[*row, n] for row, n in sorted(Counter(zip(*columns.tolist())).items())]
    assert blocks.distinct(columns).T.tolist() == expected


def test_ranking_joins_only_for_triangle_enumeration(graph, known, small_blocks):
    graph.prepare()
    with patch.object(
        Graph, "lookup", autospec=True, side_effect=Graph.lookup
    ) as lookup_spy:
        actual = rows(ranking.triangle_weighted_rank(graph))
    assert {node: score for node, _, score in actual} == pytest.approx(
        known.ranks(), rel=5e-4
    )
    assert all(strength == 2 * known.corners[node] for node, strength, _ in actual)
    assert lookup_spy.call_count == 1


def test_rewiring_pairs_stubs_across_blocks_without_materializing_trials(
    graph, known, small_blocks
):
    expected = [(0, len(known.edges), len(known.triangles))]
    for trial in (1, 2):
        hashed_stubs = rows(
            graph.arcs().selectExpr(f"xxhash64(9L, {trial}L, src, dst)", "src")
        )
        stubs = [node for _, node in hashed_stubs]
        rewired = BruteForceGraph(zip(stubs[::2], stubs[1::2]))
        expected.append((trial, len(rewired.edges), len(rewired.triangles)))
    with patch.object(Graph, "from_rows", side_effect=AssertionError("stored")):
        actual = rewiring.triangle_significance(graph, n=2, seed=9)
    assert rows(actual.drop("z_score")) == expected
    assert rows(rewiring.rewire_graph(graph, 2, seed=9).edges.df) == rewired.edges


def test_basket_triangle_count_avoids_array_intersect(spark, known, small_blocks):
    line_items = [
        (basket, item) for basket, edge in enumerate(known.edges * 2) for item in edge
    ]
    totals = baskets.cooccurrence_totals(
        spark.createDataFrame(line_items, "basket LONG, item LONG")
    )
    assert "array_intersect" not in get_executed_plan(totals)
    assert rows(totals) == [(len(known.near), len(known.edges), len(known.triangles))]


def test_butterfly_wedges_are_counted_in_blocks(spark, known, small_blocks):
    edges = [
        (node, neighbor)
        for node, neighbors in known.near.items()
        for neighbor in neighbors
    ]
    expected = Counter()
    for pair in combinations(known.near, 2):
        expected.update(dict.fromkeys(pair, math.comb(len(known.common(*pair)), 2)))
    with patch.object(blocks, "deal", wraps=blocks.deal) as partition_spy:
        actual = motifs.butterflies(
            spark.createDataFrame(edges, "a LONG, b LONG"), "a", "b"
        )
    assert_rows_equal(
        actual, [(node, known.degree(node), n) for node, n in expected.items()]
    )
    assert partition_spy.call_args.args[1] > 1


def test_motif_census_enumerates_triangles_once(
    odd_graph, odd, no_broadcast, small_blocks
):
    census = motifs.four_node_motif_census(odd_graph)
    # One join extends triangles to cliques, and one extends edges to wedges for counting 4-cycles.
    assert get_executed_plan(census).count("Join") == 2
    assert dict(rows(census)) == odd.shapes()


def test_communities_are_labeled_without_joining_edges(graph, known, no_broadcast):
    edge_pairs = (
        pair for triangle_edges in known.sides for pair in pairwise(triangle_edges)
    )
    labels = brute_force.components(known.support, edge_pairs)
    members = Counter(
        (*labels[a, b], node) for a, b, c in known.triangles for node in (a, b, c)
    )
    with patch.object(communities, "lookup", wraps=communities.lookup) as lookup_spy:
        actual = communities.triangle_communities(graph)
    assert_rows_equal(actual, [(*key, n) for key, n in members.items()])
    assert "label" not in [call.args[2] for call in lookup_spy.call_args_list]


def test_ego_circles_use_distributed_components_only_for_hubs(
    graph, known, small_blocks
):
    expected = []
    for node, neighbors in known.near.items():
        ego_edges = [(u, v) for u in neighbors for v in known.common(node, u)]
        sizes = list(
            Counter(brute_force.components(neighbors, ego_edges).values()).values()
        )
        expected.append((node, len(neighbors), len(sizes), sizes.count(1), max(sizes)))
    components_fn = communities.connected_components
    with patch.object(
        communities, "connected_components", wraps=components_fn
    ) as components_spy:
        assert_rows_equal(communities.ego_circles(graph, ordinary_degree=100), expected)
    assert (
        components_spy.call_args.args[0].count()
        == known.corners[LEAST] + known.corners[MOST]
    )


def test_untruncated_samples_contain_ids_and_give_exact_reach(
    graph, known, no_broadcast
):
    samples = sketches._neighborhood_samples(graph, 400, seed=0).df.select(
        "id", "sample"
    )
    assert {node: set(sample) - {node} for node, sample in rows(samples)} == known.near
    reach = {
        u: neighbors.union(*(known.near[v] for v in neighbors))
        for u, neighbors in known.near.items()
    }
    expected = [
        (node, known.degree(node), len(reachable) - 1)
        for node, reachable in reach.items()
    ]
    assert_rows_equal(sketches.approx_two_hop_reach(graph), expected)


def test_sampling_looks_up_only_degrees_that_need_a_cutoff(graph, known):
    with patch.object(
        Graph, "lookup", autospec=True, side_effect=Graph.lookup
    ) as lookup_spy:
        actual = rows(sketches.approx_edge_overlap(graph, sketch_size=100))
    assert lookup_spy.call_args_list[0].args[2].rows == 2
    assert [row[:2] for row in actual] == known.edges
    for src, dst, similarity in actual:
        src_nbrs = known.near[src] | {src}
        dst_nbrs = known.near[dst] | {dst}
        assert (
            src == LEAST
            or dst == MOST
            or similarity == len(src_nbrs & dst_nbrs) / len(src_nbrs | dst_nbrs)
        )
