"""Test iterative operators against brute force, including with small blocks and no broadcast joins."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests import brute_force
from tests.helpers import assert_rows_equal, rows, table
from tricorn.operators import communities, ranking
from tricorn.operators.components import connected_components


def test_connected_components_with_long_path_across_partitions(spark, no_broadcast):
    edges = [
        *pairwise(range(1_500)),
        *((-1, leaf) for leaf in range(2_000, 3_000)),
        (5_000, 5_000),
    ]
    edges_df = table(spark, "friendships", edges).repartition(8)
    roots = dict(rows(connected_components(edges_df, links_per_task=300).df))
    assert brute_force.components(roots, roots.items()) == brute_force.components(
        roots, edges
    )
    assert (len(roots), len(set(roots.values()))) == (2_502, 3)


def test_component_totals(odd_graph, odd):
    labels = brute_force.components(odd.near, odd.edges)
    edge_counts = Counter(labels[edge[0]] for edge in odd.edges)
    triangle_counts = Counter(labels[triangle[0]] for triangle in odd.triangles)
    actual = communities.node_components(odd_graph)
    assert_rows_equal(actual, labels.items())
    assert_rows_equal(
        communities.component_triangles(odd_graph, actual),
        [
            (c, n_nodes, edge_counts[c], triangle_counts[c])
            for c, n_nodes in Counter(labels.values()).items()
        ],
    )


def test_triangle_communities(odd_graph, odd, no_broadcast):
    labels = brute_force.components(
        odd.support, (p for edges in odd.sides for p in pairwise(edges))
    )
    members = Counter(
        (*labels[a, b], node) for a, b, c in odd.triangles for node in (a, b, c)
    )
    assert_rows_equal(
        communities.triangle_communities(odd_graph),
        [(*k, n) for k, n in members.items()],
    )


def test_ego_circles(social_graph, social):
    expected = []
    for node, neighbors in social.near.items():
        ego_edges = [(u, v) for u in neighbors for v in social.common(node, u)]
        sizes = list(
            Counter(brute_force.components(neighbors, ego_edges).values()).values()
        )
        expected.append((node, len(neighbors), len(sizes), sizes.count(1), max(sizes)))
    assert_rows_equal(communities.ego_circles(social_graph), expected)


def test_structural_clusters(social_graph, social):
    def is_similar(u, v):
        size_product = (social.degree(u) + 1) * (social.degree(v) + 1)
        return 100 * (len(social.common(u, v)) + 2) ** 2 >= 49 * size_product

    similar_neighbors = {
        u: [v for v in neighbors if is_similar(u, v)]
        for u, neighbors in social.near.items()
    }
    cores = {node for node in similar_neighbors if len(similar_neighbors[node]) >= 2}
    labels = brute_force.components(
        cores, ((u, v) for u in cores for v in similar_neighbors[u] if v in cores)
    )
    for node in set(similar_neighbors) - cores:
        if candidate_labels := [
            labels[neighbor]
            for neighbor in similar_neighbors[node]
            if neighbor in cores
        ]:
            labels[node] = min(candidate_labels)

    def get_role(node):
        if node in labels:
            return "core" if node in cores else "border"
        neighbor_labels = {
            labels[neighbor] for neighbor in social.near[node] if neighbor in labels
        }
        return "bridge" if len(neighbor_labels) >= 2 else "outlier"

    expected = [(node, get_role(node), labels.get(node)) for node in similar_neighbors]
    assert len({row[1] for row in expected}) == 4
    assert_rows_equal(communities.structural_clusters(social_graph), expected)


def test_rank_scores_are_within_tolerance(social_graph, social):
    actual = rows(ranking.triangle_weighted_rank(social_graph))
    assert {node: score for node, _, score in actual} == pytest.approx(
        social.ranks(), rel=5e-4
    )
    assert all(strength == 2 * social.corners[node] for node, strength, _ in actual)
    assert sum(score for _, _, score in actual) == pytest.approx(1)
