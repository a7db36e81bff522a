"""Tests that a small micro-batch scans only a small fraction of a large graph."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import combinations

import pytest

from tests.helpers import assert_rows_equal, rows, settings, table
from tricorn import Graph
from tricorn.operators.neighbors import NeighborIndex, mutual_friends
from tricorn.streaming.bursts import FriendingBursts
from tricorn.streaming.monitors import MutualFriends
from tricorn.streaming.triangles import NewTriangles, RunningTotals

NUM_NODES = 200_000
HUB_ID = -1
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@pytest.fixture(scope="module")
def fan(spark) -> Graph:
    """Build a path graph in which every node except the last is also connected to one hub."""
    edge_exprs = "id AS src", f"explode(array(id + 1, {HUB_ID}L)) AS dst"
    return Graph.from_rows(spark.range(NUM_NODES).selectExpr(*edge_exprs))


def make_add_events(spark, pairs):
    return table(spark, "friendships", pairs).selectExpr(
        "dst AS event_id",
        "src",
        "dst",
        "'add' AS event_type",
        "timestamp_seconds(0) AS event_time",
        "timestamp_seconds(0) AS logged_at",
    )


def count_scanned_rows(spark, action: Callable[[], None]) -> int:
    """Run ``action`` and return the number of input records read by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def test_mutual_friends_scans_only_relevant_pages(spark, fan, tmp_path):
    with settings(spark, SMALL_PAGE_OPTIONS):
        job = MutualFriends(fan, str(tmp_path))
    events = make_add_events(spark, [(5_000, 5_002), (HUB_ID, 150_000)])
    assert (
        0
        < count_scanned_rows(spark, lambda: job.apply(events, 1))
        < fan.edges.rows / 10
    )
    assert rows(job.labelled.read().drop("event_id")) == [
        (HUB_ID, 150_000, 2, True),
        (5_000, 5_002, 2, False),
    ]


def test_burst_detection_scans_only_target_adjacency_lists(spark, fan, tmp_path):
    with settings(spark, SMALL_PAGE_OPTIONS):
        job = FriendingBursts(fan, str(tmp_path))
    events = make_add_events(spark, [(7, target) for target in range(90_000, 90_010)])
    assert 0 < count_scanned_rows(spark, lambda: job.apply(events, 1)) < NUM_NODES / 10
    assert rows(job.flagged.read().select("src", "targets", "linked_pairs")) == [
        (7, 10, 9)
    ]


def test_running_totals_scans_only_relevant_pages(spark, fan, tmp_path):
    job = RunningTotals(spark, str(tmp_path))
    with settings(spark, SMALL_PAGE_OPTIONS):
        job.start(fan.edges.df)
    events = make_add_events(spark, [(5_000, 5_002), (HUB_ID, NUM_NODES)])
    assert (
        0
        < count_scanned_rows(spark, lambda: job.apply(events, 1))
        < fan.edges.rows / 10
    )
    assert rows(job.totals.read()) == [(2 * NUM_NODES + 2, NUM_NODES + 2, 3)]


def test_new_triangles_scans_only_relevant_pages(spark, fan, tmp_path):
    job = NewTriangles(spark, str(tmp_path))
    with settings(spark, SMALL_PAGE_OPTIONS):
        job.start(fan.edges.df)
    events = make_add_events(spark, [(5_000, 5_002), (HUB_ID, NUM_NODES)])
    assert (
        0
        < count_scanned_rows(spark, lambda: job.apply(events, 1))
        < fan.edges.rows / 10
    )
    assert rows(job.triangles.read()) == [
        (HUB_ID, 5_000, 5_002, 1),
        (HUB_ID, NUM_NODES - 1, NUM_NODES, 1),
        (5_000, 5_001, 5_002, 1),
    ]


def test_re_added_edge_is_counted_once_across_compaction(spark, tmp_path):
    job = RunningTotals(spark, str(tmp_path))
    job.index.arcs.compact_every = job.index.degrees.compact_every = 3
    job.start(table(spark, "friendships", [(1, 2), (1, 3), (2, 3), (2, 4)]))
    steps = [
        ("remove", (1, 2), (3, 0, -1)),
        ("add", (1, 2), (4, 1, 0)),
        ("add", (1, 4), (5, 2, 1)),
    ]
    for batch_id, (event_type, pair, expected) in enumerate(steps, 1):
        event = make_add_events(spark, [pair]).drop("event_id", "event_type")
        job.apply(
            event.selectExpr(
                "*", f"{batch_id}L AS event_id", f"'{event_type}' AS event_type"
            ),
            batch_id,
        )
        assert rows(job.totals.read()) == [expected]


def test_neighbor_index_matches_full_scan(spark, odd_graph, odd, no_broadcast):
    nodes_by_degree = sorted(odd.near, key=odd.degree)
    ids = [*nodes_by_degree[:8], *nodes_by_degree[-12:], 10**15, None]
    pairs = table(spark, "friendships", [*combinations(ids, 2), *zip(ids, ids)] * 2)
    expected = rows(mutual_friends(odd_graph, pairs))
    assert_rows_equal(NeighborIndex(odd_graph).mutual_friends(pairs), expected)
