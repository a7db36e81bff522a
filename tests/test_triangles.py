"""Tests for the core operators on small hand-checkable graphs and on random graphs."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import BruteForceGraph
from tests.helpers import assert_rows_equal, build_graph, get_executed_plan, rows, table
from tests.sample_tables import START_MICROS
from tricorn import Graph
from tricorn.operators import (
    areas,
    cleaning,
    clustering,
    degrees,
    history,
    subgraphs,
    triangles,
)

DIAMOND = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]


@pytest.mark.parametrize(
    ("edges", "wedge_count", "expected"),
    [
        pytest.param([(1, 2), (1, 3), (1, 4), (1, 5)], 0, [], id="a hub has no wedges"),
        pytest.param([(1, 2), (2, 3), (3, 4), (1, 4)], 1, [], id="an open wedge"),
        pytest.param(
            [(2, 10), (2, 9), (9, 10)], 1, [(2, 9, 10)], id="ids compare as numbers"
        ),
        pytest.param(
            [(1, 2), (1, 3), (2, 3), (2, 4)],
            1,
            [(1, 3, 2)],
            id="degree comes before id",
        ),
        pytest.param(
            [(1, 2), (2, 3), (3, 1), (3, 2), (1, 1)], 1, [(1, 2, 3)], id="dirty rows"
        ),
    ],
)
def test_known_graphs(spark, edges, wedge_count, expected):
    graph = build_graph(spark, edges)
    assert triangles.wedges(graph).count() == wedge_count
    assert rows(triangles.triangles(graph)) == expected
    assert rows(triangles.total_triangles(graph)) == [(len(expected),)]


def test_two_apexes_share_a_closing_edge(spark):
    graph = build_graph(spark, DIAMOND)
    assert rows(triangles.closing_edges(graph)) == [(2, 3, [1, 4])]
    assert rows(triangles.triangles_by_apex(graph)) == [(1, 2, 1), (4, 2, 1)]
    assert rows(subgraphs.take_subgraphs(graph)) == [(1, [{"v": 2, "w": 3}])]


def test_subgraph_relationships_are_emitted_per_apex(spark):
    selected_subgraphs = subgraphs.take_subgraphs(build_graph(spark, DIAMOND), n=2)
    assert_rows_equal(
        subgraphs.subgraph_relationships(selected_subgraphs, rel_type="Knows"),
        [(apex, 2, 3, "rim", "Knows") for apex in (1, 4)]
        + [
            (apex, apex, neighbor, "spoke", "Knows")
            for apex in (1, 4)
            for neighbor in (2, 3)
        ],
    )


def test_subgraph_relationships_compute_triangles_once(odd_graph):
    result = subgraphs.subgraph_relationships(triangles.triangles(odd_graph))
    assert get_executed_plan(result).count("array_intersect") == 1


def test_raw_edges_are_filtered_but_never_reversed(spark):
    directed_edges = table(spark, "friendships", [(1, 2), (1, 3), (2, 3)])
    assert rows(degrees.node_degrees(directed_edges)) == [(1, 2), (2, 1)]
    assert rows(degrees.tag_edges(directed_edges)) == [(1, 2, 2, 1, False)]
    assert rows(degrees.orient_edges(directed_edges)) == []


def test_to_undirected_passes_audit_and_is_idempotent(spark, odd, odd_folder):
    undirected = cleaning.to_undirected(
        spark.read.parquet(f"{odd_folder}/friendships.parquet")
    )
    assert cleaning.audit_edges(undirected).first().is_clean
    assert rows(cleaning.to_undirected(undirected)) == rows(undirected)
    assert rows(Graph.from_rows(undirected, assume_clean=True).edges.df) == odd.edges


def test_from_rows_accepts_any_two_integer_columns(spark):
    pairs = spark.sql(
        "SELECT * FROM VALUES (1, 2), (2, 3), (3, 1) AS t(`from id`, src)"
    )
    assert rows(triangles.triangles(Graph.from_rows(pairs, "from id", "src"))) == [
        (1, 2, 3)
    ]


def test_sliced_apex_lists_preserve_all_triangles(odd_graph):
    sliced = triangles.closing_edges(odd_graph, slices=4)
    assert sliced.count() > triangles.closing_edges(odd_graph).count()
    exploded = sliced.selectExpr("explode(apexes)", "v", "w")
    assert rows(exploded) == rows(triangles.triangles(odd_graph))


def test_renumbered_edges_follow_degree_order(odd_graph, odd):
    order = sorted(odd.near, key=lambda node: (odd.degree(node), node))
    renumbered = triangles.renumbered_edges(
        odd_graph, triangles.degree_ranks(odd_graph)
    )
    assert_rows_equal(
        renumbered, (tuple(sorted(map(order.index, edge))) for edge in odd.edges)
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([*range(-4, 5), 2**40, None])] * 2), min_size=20
    )
)
def test_triangles_match_brute_force_on_random_edges(spark, edges):
    result = rows(triangles.triangles(build_graph(spark, edges)))
    assert sorted(tuple(sorted(row)) for row in result) == sorted(
        BruteForceGraph(edges).triangles
    )


def test_ego_network_profile_avoids_degree_join(spark, no_broadcast):
    result = clustering.ego_network_profile(build_graph(spark, DIAMOND))
    assert get_executed_plan(result).count("Join") == 1
    outer_stats = (2, 1, 2, 1.0, 8 / 9)
    inner_stats = (3, 2, 0, 5 / 3, 68 / 81)
    assert_rows_equal(
        result,
        [(1, *outer_stats), (2, *inner_stats), (3, *inner_stats), (4, *outer_stats)],
    )


def test_area_cohesion_avoids_area_join(spark, no_broadcast):
    home_areas = [(1, "north"), (2, "north"), (3, "north"), (4, None), (9, "south")]
    accounts = table(
        spark, "accounts", [(node, None, area, None) for node, area in home_areas]
    )
    result = areas.area_cohesion(build_graph(spark, DIAMOND), accounts)
    assert get_executed_plan(result).count("Join") == 1
    assert rows(result) == [("north", 3, 3, 2, 1, 1, 0.5)]


def test_daily_degree_partitions_scale_with_edge_count(spark, monkeypatch):
    monkeypatch.setattr("tricorn.plans.skew.ROWS_PER_TASK", 2)
    events = table(
        spark, "friend_events", [(1, 1, 4, "add", START_MICROS, START_MICROS)]
    )
    result = history.daily_triangle_history(
        table(spark, "friendships", DIAMOND), events
    )
    assert re.findall(
        r"hashpartitioning\(src#\d+L, (\d+)\)", get_executed_plan(result)
    ) == ["12"]
    assert rows(result.drop("event_date")) == [(6, 4, 1.0)]


def test_only_hub_pairs_are_sorted_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(triangles, "APEXES_PER_RANGE", 10)
    graph = build_graph(
        spark, DIAMOND + [(hub, node) for hub in (-2, -1) for node in range(10, 50)]
    )
    with patch.object(
        triangles, "aggregate", wraps=triangles.aggregate
    ) as aggregate_spy:
        result = triangles.wedge_groups(graph)
    (bucketed_wedges,) = (
        call.args[0] for call in aggregate_spy.call_args_list if "part" in call.kwargs
    )
    assert rows(bucketed_wedges.select("v", "w").distinct()) == [(-2, -1)]
    assert rows(result) == [(-2, -1, list(range(10, 50))), (2, 3, [1, 4])]
