"""Tests for the clique, motif, basket and suggestion code paths reached only by skewed input."""

from __future__ import annotations

import math
import random
from itertools import combinations, product
from unittest.mock import patch

import pytest

from tests import sample_tables
from tests.brute_force import BruteForceGraph
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    build_graph,
    rows,
    run_sql,
)
from tricorn import Graph
from tricorn.operators import baskets, cliques, motifs, suggestions
from tricorn.operators.suggestions import friend_suggestions
from tricorn.operators.triangles import closing_edges
from tricorn.plans.storage import materialize
from tricorn.queries import orders
from tricorn.sources.tables import load_table


def read_order_lines(spark, folder):
    lines = load_table(spark, folder, "lineitem")
    return lines.selectExpr("l_orderkey AS basket", "l_partkey AS item")


def test_four_node_motif_census_matches_brute_force(odd_graph, odd, no_broadcast):
    assert dict(rows(motifs.four_node_motif_census(odd_graph))) == odd.shapes()


def test_large_clique_is_counted_without_enumerating_subsets(spark):
    graph = build_graph(spark, combinations(range(150), 2))
    assert rows(cliques.clique_census(graph, k=7)) == [
        (k, math.comb(150, k)) for k in range(3, 8)
    ]
    assert rows(cliques.maximal_cliques(graph)) == [(list(range(150)), 150)]


def test_maximal_cliques_in_nearly_complete_graph(spark):
    missing = {(0, 1), (100, 101), (398, 399)}
    result = cliques.maximal_cliques(
        build_graph(spark, set(combinations(range(400), 2)) - missing)
    )
    assert_rows_equal(
        result,
        [(sorted(set(range(400)) - {*omitted}), 397) for omitted in product(*missing)],
    )


def test_long_clique_search_is_split_across_tasks(spark, monkeypatch):
    passes = []

    def materialize_spy(df, **stats):
        passes.append(materialize(df, **stats))
        return passes[-1]

    monkeypatch.setattr(cliques, "materialize", materialize_spy)
    # Picking one node from each group gives a maximal clique. Three apexes cover all of these cliques.
    node_groups = [range(start, start + 3) for start in range(0, 24, 3)]
    graph = build_graph(
        spark, [(a, b) for a, b in combinations(range(24), 2) if a // 3 != b // 3]
    )
    result = cliques.maximal_cliques(graph, steps_per_search=200)
    assert_rows_equal(result, [(list(members), 8) for members in product(*node_groups)])
    files = passes[1].df.where("apex = 0").select("_metadata.file_name")
    assert files.distinct().count() > 2


def test_maximal_cliques_are_independent_of_step_limit(odd_graph):
    expected = rows(cliques.maximal_cliques(odd_graph))
    assert (
        expected
        and rows(cliques.maximal_cliques(odd_graph, steps_per_search=1)) == expected
    )


def test_closing_edges_collects_a_million_apexes_into_one_sorted_array(spark):
    hub_edges = spark.range(-1, 1_000_000).selectExpr(
        "id AS src", "explode(array(-1L, -2L)) AS dst"
    )
    result = closing_edges(Graph.from_rows(hub_edges))
    assert "flatten" in result._jdf.queryExecution().optimizedPlan().toString()
    assert rows(result.selectExpr("v", "w", "apexes = sequence(0L, 999999L)")) == [
        (-2, -1, True)
    ]


def test_large_baskets_split_into_blocks_match_reference_sql(spark, odd_folder):
    lines = read_order_lines(spark, odd_folder)
    totals = baskets.cooccurrence_totals(lines, block_items=2)
    assert_matches_sql(totals, odd_folder, orders.COPURCHASE_TOTAL_TRIANGLES_SQL)
    weights = baskets.pair_weights(lines, block_items=2)
    assert_matches_sql(weights, odd_folder, f"WITH {orders.COPURCHASES} FROM pairs")


@pytest.mark.parametrize(
    "top", [3, 100], ids=["repeated pairs suffice", "all pairs needed"]
)
def test_strongest_triangles_with_large_basket(spark, odd_folder, top):
    result = baskets.strongest_triangles(
        read_order_lines(spark, odd_folder), top, block_items=2
    )
    assert (
        rows(result)
        == rows(run_sql(odd_folder, orders.COPURCHASE_STRONGEST_TRIANGLES_SQL))[:top]
    )


def test_large_basket_pairs_are_not_enumerated(spark):
    large_basket = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_basket = spark.range(-1, 3).selectExpr("1L AS basket", "id AS item")
    assert rows(baskets.cooccurrence_totals(large_basket.union(small_basket))) == [
        (200_001, math.comb(200_000, 2) + 3, math.comb(200_000, 3) + 3)
    ]
    assert rows(
        baskets.strongest_triangles(large_basket.union(small_basket), top=100)
    ) == [
        (1, 0, 1, 2, 2, 6),
        *(
            (rank, -1, *pair, 1, 4)
            for rank, pair in enumerate(combinations(range(3), 2), 2)
        ),
        *((rank, 0, 1, rank - 2, 1, 4) for rank in range(5, 101)),
    ]


def test_three_overlapping_large_baskets(spark):
    # Each item is in two of the three baskets, so every pair of items shares a basket.
    lines = spark.range(150_000).selectExpr(
        "explode(array(id % 3, (id + 1) % 3))", "id"
    )
    lines = lines.toDF("basket", "item")
    expected_totals = [tuple(math.comb(150_000, k) for k in (1, 2, 3))]
    assert rows(baskets.cooccurrence_totals(lines)) == expected_totals
    expected_triangles = [(rank, 0, 3, 3 * rank + 3, 2, 6) for rank in range(1, 101)]
    assert rows(baskets.strongest_triangles(lines)) == expected_triangles


@pytest.mark.parametrize(("large", "top"), [(4, 4), (1, 7)])
def test_mixed_basket_sizes_match_reference_sql(spark, tmp_path, large, top):
    rng = random.Random(large)
    basket_items = [
        rng.sample(range(150), size) for size in [60] * large + [2] * 150 + [3] * 5
    ]
    input_rows = [
        (order, part, 1) for order, parts in enumerate(basket_items) for part in parts
    ]
    folder = sample_tables.write(tmp_path, {"lineitem": input_rows})
    lines = read_order_lines(spark, folder)
    totals = baskets.cooccurrence_totals(lines, block_items=5)
    assert_matches_sql(totals, folder, orders.COPURCHASE_TOTAL_TRIANGLES_SQL)
    expected = rows(run_sql(folder, orders.COPURCHASE_STRONGEST_TRIANGLES_SQL))[:top]
    assert rows(baskets.strongest_triangles(lines, top, block_items=5)) == expected


@pytest.mark.parametrize(
    "repeated_orders", [40, 2], ids=["enough heavy pairs", "too few"]
)
def test_strongest_triangles_with_few_high_weight_pairs(
    spark, tmp_path, repeated_orders
):
    rng = random.Random(5)
    basket_items = [rng.sample(range(3_000), 4) for _ in range(600)]
    basket_items += basket_items[:repeated_orders]
    lines = [
        (order, part, 1) for order, parts in enumerate(basket_items) for part in parts
    ]
    folder = sample_tables.write(tmp_path, {"lineitem": lines})
    expected = run_sql(folder, orders.COPURCHASE_STRONGEST_TRIANGLES_SQL)
    assert rows(orders.copurchase_strongest_triangles(spark, folder)) == rows(expected)


@pytest.mark.parametrize("hub_degree", [2, 6, 20])
def test_suggestions_are_independent_of_hub_threshold(spark, hub_degree):
    rng = random.Random(hub_degree)
    edges = [
        (hub, node)
        for hub in (-2, 40, 41, 900)
        for node in range(200)
        if rng.random() < 0.7
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    # Connect the lowest IDs, which rank first in every candidate list, so they are already friends.
    edges += combinations(range(9), 2)
    result = friend_suggestions(build_graph(spark, edges), top=3, hub_degree=hub_degree)
    assert_rows_equal(result, BruteForceGraph(edges).suggestions(top=3))


def test_suggestions_scale_near_linearly_with_twenty_hubs(spark, monkeypatch):
    original_class_overlaps = suggestions._class_overlaps
    class_pairs = []

    def class_overlaps_spy(classes):
        class_pairs.append(
            materialized := materialize(original_class_overlaps(classes))
        )
        return materialized.df

    monkeypatch.setattr(suggestions, "_class_overlaps", class_overlaps_spy)
    rng = random.Random(0)
    edges = [
        (-hub, node)
        for hub in range(1, 21)
        for node in range(2_400)
        if rng.random() < 0.3
    ]
    subset = [edge for edge in edges if edge[1] < 600]
    assert_rows_equal(
        friend_suggestions(build_graph(spark, subset)),
        BruteForceGraph(subset).suggestions(top=5),
    )
    friend_suggestions(build_graph(spark, edges))
    assert class_pairs[1].rows < 6 * class_pairs[0].rows


def test_suggestions_do_not_enumerate_hub_neighbor_pairs(spark):
    hub_edges = spark.range(100_000).selectExpr(
        "id AS src", "explode(array(-1L, -2L)) AS dst"
    )
    result = friend_suggestions(Graph.from_rows(hub_edges), top=2).where(
        "id IN (-1, 0, 99999)"
    )
    assert rows(result) == [
        (-1, 1, -2, 100_000),
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (99_999, 1, 0, 2),
        (99_999, 2, 1, 2),
    ]


def test_pairs_from_long_adjacency_lists_are_not_shuffled(spark):
    edges = [(centre, node) for node in range(600) for centre in (-1, -2 - node % 3)]
    with patch.object(
        suggestions, "aggregate", wraps=suggestions.aggregate
    ) as aggregate_spy:
        result = friend_suggestions(build_graph(spark, edges), hub_degree=200)
    (pairs,) = (
        call.args[0] for call in aggregate_spy.call_args_list if "joined" in call.kwargs
    )
    assert pairs.count() < 15 * len(edges)
    assert_rows_equal(result, BruteForceGraph(edges).suggestions(top=5))
