"""Test that estimates are close to exact values and independent of row order and partitioning."""

from __future__ import annotations

import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.brute_force import BruteForceGraph
from tests.helpers import rows, settings
from tricorn import Graph
from tricorn.operators import cliques, rewiring, sampling, sketches
from tricorn.sources.tables import load_table


@pytest.fixture(scope="module")
def rearranged_rows(spark, data_root):
    """Return the social graph's edges unioned with a reversed copy and repartitioned."""
    friendships_df = load_table(spark, f"{data_root}/sf0.01", "friendships")
    return (
        friendships_df.selectExpr("dst AS src", "src AS dst")
        .union(friendships_df)
        .repartition(7)
    )


@pytest.fixture(scope="module")
def estimate(social_graph, rearranged_rows):
    """Return a function that runs an operator on both graph layouts and asserts identical results."""
    layouts = [
        social_graph,
        Graph(Graph.from_rows(rearranged_rows).edges.df.repartition(3)),
    ]

    def run_on_both_layouts(operator, **options):
        with ThreadPoolExecutor() as pool:
            baseline, repartitioned = pool.map(
                lambda graph: rows(operator(graph, **options)), layouts
            )
        assert baseline == repartitioned
        return baseline

    return run_on_both_layouts


@pytest.mark.parametrize("seed", [0, 1])
def test_total_triangles(estimate, social, seed):
    exact = len(social.triangles)
    [(value, lower, upper)] = estimate(sampling.approx_total_triangles, seed=seed)
    assert value != exact and value == pytest.approx(exact, rel=0.05)
    assert lower < exact < upper < lower + 0.2 * exact


def test_error_bounds_hold_across_seeds(social_graph, social):
    exact_counts = {size: len(social.cliques(size)) for size in range(3, 9)}

    def check_bounds(seed):
        [(value, lower, upper)] = rows(
            sampling.approx_total_triangles(social_graph, seed=seed)
        )
        assert (
            value == pytest.approx(exact_counts[3], rel=0.05)
            and lower < exact_counts[3] < upper
        )
        for size, approx_count in rows(
            cliques.approx_clique_census(social_graph, seed=seed)
        ):
            assert approx_count == pytest.approx(exact_counts[size], rel=0.15)

    social_graph.prepare()
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(check_bounds, range(2, 10)))


def test_rewired_graphs_match_reference_configuration_model(odd_graph, odd):
    rng = random.Random(0)
    stubs = [node for edge in odd.edges for node in edge]
    samples = []
    for _ in range(300):
        rng.shuffle(stubs)
        graph = BruteForceGraph(zip(stubs[::2], stubs[1::2]))
        samples.append((len(graph.edges), len(graph.triangles)))
    original, *trials = rows(rewiring.triangle_significance(odd_graph, n=4))
    totals = np.array(trials)[:, 1:3]
    assert (
        abs(totals.mean(axis=0) - np.mean(samples, axis=0))
        < 2 * np.std(samples, axis=0)
    ).all()
    z_score = (len(odd.triangles) - totals[:, 1].mean()) / totals[:, 1].std(ddof=1)
    assert original == (0, len(odd.edges), len(odd.triangles), pytest.approx(z_score))


def test_total_triangles_samples_same_wedges_without_broadcast_joins(
    spark, social_graph
):
    expected = rows(sampling.approx_total_triangles(social_graph, relative_error=0.1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            rows(sampling.approx_total_triangles(social_graph, relative_error=0.1))
            == expected
        )


def test_detects_single_triangle_among_many_wedges(spark):
    bipartite_df = spark.range(90_000).selectExpr(
        "id % 300 AS src", "1000 + id div 300 AS dst"
    )
    triangle_df = spark.range(3).selectExpr(
        "-1 - id AS src", "-1 - (id + 1) % 3 AS dst"
    )
    graph = Graph.from_rows(bipartite_df.union(triangle_df))
    assert rows(sampling.approx_total_triangles(graph)) == [(1.0, 1.0, 1.0)]


def test_clustering_by_degree(estimate, social):
    node_counts = Counter()
    wedge_counts = Counter()
    closed_counts = Counter()
    for node in social.near:
        bucket = 2 ** (social.degree(node).bit_length() - 1)
        node_counts[bucket] += 1
        wedge_counts[bucket] += math.comb(social.degree(node), 2)
        closed_counts[bucket] += social.corners[node]
    assert estimate(sampling.approx_clustering_by_degree) == [
        (
            bucket,
            node_counts[bucket],
            wedge_counts[bucket],
            pytest.approx(closed_counts[bucket] / wedge_counts[bucket], abs=0.02),
        )
        for bucket in sorted(node_counts.keys() - {1})
    ]


def test_sampled_triangles_are_valid_and_uniform(estimate, social):
    sample = estimate(sampling.sample_triangles)
    assert len(set(sample)) == 1000 and set(sample) <= set(social.triangles)
    sample_counts = Counter(node for triangle in sample for node in triangle)
    for node, triangle_count in social.corners.items():
        assert (
            abs(sample_counts[node] / 1000 - triangle_count / len(social.triangles))
            < 0.08
        )


def test_clique_census_with_small_sample(estimate, social):
    exact = {size: len(social.cliques(size)) for size in range(4, 9)}
    actual = dict(estimate(cliques.approx_clique_census, error=0.45))
    assert actual != exact and actual == pytest.approx(exact, rel=0.15)


def test_edge_overlap(estimate, social):
    actual = estimate(sketches.approx_edge_overlap)
    assert [row[:2] for row in actual] == social.edges
    errors = []
    for src, dst, similarity in actual:
        intersection_size = social.support[src, dst] + 2
        union_size = social.degree(src) + social.degree(dst) + 2 - intersection_size
        errors.append(abs(similarity - intersection_size / union_size))
    assert 0 < np.mean(errors) < 0.04 and np.quantile(errors, 0.99) < 0.15


def test_two_hop_reach(estimate, social):
    actual = estimate(sketches.approx_two_hop_reach)
    assert [row[:2] for row in actual] == sorted(
        (n, social.degree(n)) for n in social.near
    )
    n_within_tolerance = 0
    for node, degree, reach in actual:
        exact = (
            len(social.near[node].union(*(social.near[v] for v in social.near[node])))
            - 1
        )
        assert reach >= degree
        n_within_tolerance += abs(reach - exact) <= max(2, 0.1 * exact)
    assert n_within_tolerance >= 0.99 * len(actual)


def test_hub_degrees(spark, data_root, rearranged_rows, social):
    actual = dict(rows(sketches.approx_hub_degrees(rearranged_rows)))
    assert {node for node in social.near if social.degree(node) >= 110} <= actual.keys()
    assert actual == pytest.approx(
        {node: social.degree(node) for node in actual}, rel=0.1
    )
    assert min(actual.values()) >= 100
    friendships_df = load_table(spark, f"{data_root}/sf0.01", "friendships")
    assert actual == dict(rows(sketches.approx_hub_degrees(friendships_df)))
