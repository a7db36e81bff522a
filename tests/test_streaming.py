"""Tests for streaming jobs with late events, duplicate events and mid-batch failures."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import BruteForceGraph
from tests.helpers import (
    assert_matches_sql,
    build_graph,
    rows,
    stop_before_write,
    table,
)
from tests.sample_tables import START_MICROS, to_arrow_table, odd_rows
from tricorn.functions.numbers import MICROS_PER_HOUR, MICROS_PER_MINUTE
from tricorn.plans.storage import materialize
from tricorn.queries import streams
from tricorn.queries.shared_sql import CHANGED_GRAPH, EVENTS
from tricorn.sources.tables import load_table
from tricorn.streaming.bursts import FriendingBursts
from tricorn.streaming.feed import event_stream, follow, line_stream, replay_events
from tricorn.streaming.ingest import EdgeFileIngest, GraphStoreUpsert
from tricorn.streaming.monitors import (
    HourlyActivity,
    MissingReverseEdges,
    MutualFriends,
)
from tricorn.streaming.triangles import NewTriangles, RunningTotals, TriangleEstimate


@pytest.fixture
def friendships(spark, odd_folder):
    return load_table(spark, odd_folder, "friendships")


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Return a runner that injects one write failure and restarts the job from its checkpoint.

    The edge-case events are streamed in two batches, in random order.
    """
    events = odd_rows()["friend_events"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for part in (0, 1):
        pq.write_table(
            to_arrow_table("friend_events", events[part::2]),
            input_dir / f"{part}.parquet",
        )

    def run(job, fail_on_write: int):
        stream = event_stream(spark, str(input_dir), 1)
        checkpoint = str(tmp_path / "checkpoint")
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with stop_before_write(fail_on_write), expect_failure:
            follow(stream, job.apply, checkpoint).awaitTermination()
        follow(stream, job.apply, checkpoint).awaitTermination()

    return run


def adds(spark, *changes):
    """Build add events from ``(event_id, src, dst, microseconds after START_MICROS)`` tuples."""
    events = [
        (event_id, src, dst, "add", START_MICROS + offset, START_MICROS + offset)
        for event_id, src, dst, offset in changes
    ]
    return table(spark, "friend_events", events)


def test_graph_store_recovers_from_failure(
    spark, friendships, odd_folder, tmp_path, run_with_a_stop
):
    job = GraphStoreUpsert(spark, str(tmp_path))
    job.start(friendships)
    run_with_a_stop(job, fail_on_write=6)
    assert_matches_sql(
        job.nodes.read(), odd_folder, streams.STREAM_GRAPH_STORE_UPSERT_SQL
    )
    bidirectional_edges_sql = f"""WITH {CHANGED_GRAPH}
        SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst, 'FriendsWith' AS rel_type
        FROM next_edges"""
    assert_matches_sql(job.relationships.read(), odd_folder, bidirectional_edges_sql)


def test_running_totals_recovers_from_failure(
    spark, friendships, odd_folder, tmp_path, run_with_a_stop
):
    job = RunningTotals(spark, str(tmp_path))
    job.start(friendships)
    run_with_a_stop(job, fail_on_write=2)
    assert_matches_sql(
        job.totals.read(), odd_folder, streams.STREAM_TOTAL_TRIANGLES_SQL
    )


def test_new_triangles_recovers_from_failure(
    spark, friendships, odd_folder, tmp_path, run_with_a_stop
):
    job = NewTriangles(spark, str(tmp_path))
    job.start(friendships)
    run_with_a_stop(job, fail_on_write=2)
    assert_matches_sql(
        job.triangles.read(), odd_folder, streams.STREAM_NEW_TRIANGLES_SQL
    )


def test_mutual_friends_recovers_from_failure(
    odd_graph, odd_folder, tmp_path, run_with_a_stop
):
    job = MutualFriends(odd_graph, str(tmp_path))
    run_with_a_stop(job, fail_on_write=2)
    assert_matches_sql(
        job.labelled.read(), odd_folder, streams.STREAM_MUTUAL_FRIENDS_SQL
    )


def test_missing_reverse_edges_recovers_from_failure(
    spark, odd_folder, tmp_path, run_with_a_stop
):
    job = MissingReverseEdges(spark, str(tmp_path))
    run_with_a_stop(job, fail_on_write=4)
    assert_matches_sql(
        job.alerts.read(), odd_folder, streams.STREAM_MISSING_REVERSE_EDGES_SQL
    )


def test_hourly_activity_recovers_from_failure(
    spark, odd_folder, tmp_path, run_with_a_stop
):
    job = HourlyActivity(spark, str(tmp_path))
    run_with_a_stop(job, fail_on_write=4)
    assert_matches_sql(
        job.hours.read(), odd_folder, streams.STREAM_HOURLY_EDGE_ACTIVITY_SQL
    )
    late_sql = f"WITH {EVENTS} FROM counted WHERE epoch_us(logged_at) - epoch_us(event_time) > {MICROS_PER_HOUR}"
    assert_matches_sql(job.late.read(), odd_folder, late_sql)


def test_burst_detection_recovers_from_failure(
    odd_graph, odd_folder, tmp_path, run_with_a_stop
):
    job = FriendingBursts(odd_graph, str(tmp_path))
    run_with_a_stop(job, fail_on_write=4)
    assert_matches_sql(
        job.flagged.read(), odd_folder, streams.STREAM_FRIENDING_BURSTS_SQL
    )


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = EdgeFileIngest(spark, str(tmp_path))

    def ingest_files():
        lines = line_stream(spark, str(input_dir))
        follow(lines, job.apply, str(tmp_path / "checkpoint")).awaitTermination()

    (input_dir / "a.csv").write_text("1\t2\n# note\n3\t3\n")
    ingest_files()
    (input_dir / "b.csv").write_text("2\t1\n\n5\t4\n")
    with stop_before_write(2), pytest.raises(StreamingQueryException):
        ingest_files()
    ingest_files()
    assert rows(job.edges()) == [(1, 2, 2, True), (4, 5, 1, False)]
    assert rows(job.quarantine.read().select("verdict")) == [("blank",), ("comment",)]


def test_replay_delivers_all_events_across_batches(spark, odd_folder, tmp_path):
    events = load_table(spark, odd_folder, "friend_events")
    batch_counts = {}
    replay_events(events, str(tmp_path / "inbox"), deliveries=3)
    stream = event_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    query = follow(
        stream,
        lambda df, batch_id: batch_counts.update({batch_id: df.count()}),
        str(tmp_path / "state"),
    )
    query.awaitTermination()
    assert (
        list(batch_counts) == [1, 2, 3] and sum(batch_counts.values()) == events.count()
    )


def test_triangle_is_emitted_in_the_batch_that_completes_it(spark, tmp_path):
    job = NewTriangles(spark, str(tmp_path))
    job.start(table(spark, "friendships", [(1, 2)]))
    job.apply(adds(spark, (1, 2, 3, 0)), 1)
    assert rows(job.triangles.read()) == []
    job.apply(adds(spark, (2, 3, 1, 0), (3, 2, 1, 0), (4, 3, 2, 0)), 2)
    assert rows(job.triangles.read()) == [(1, 2, 3, 2)]


def test_late_reverse_edge_retracts_alert(spark, tmp_path):
    job = MissingReverseEdges(spark, str(tmp_path))
    job.apply(
        adds(
            spark,
            (1, 1, 2, 5),
            (2, 1, 2, 4),
            (3, 1, 2, 2 * MICROS_PER_HOUR + 5),
            (4, 7, 8, 0),
        ),
        1,
    )
    assert rows(job.alerts.read().select("event_id")) == [(1,), (2,), (3,), (4,)]
    job.apply(adds(spark, (5, 2, 1, MICROS_PER_HOUR + 5)), 2)
    assert rows(job.alerts.read().select("event_id")) == [(2,), (4,)]


def test_late_event_merges_two_flagged_bursts(spark, tmp_path):
    job = FriendingBursts(
        build_graph(spark, [(2, 3), (3, 4)]), str(tmp_path), min_targets=2
    )
    minute_by_dst = {2: 0, 3: 1, 4: 21, 5: 22}
    job.apply(
        adds(
            spark,
            *(
                (dst, 1, dst, minute * MICROS_PER_MINUTE)
                for dst, minute in minute_by_dst.items()
            ),
        ),
        1,
    )
    assert rows(job.flagged.read().select("targets", "linked_pairs")) == [
        (2, 0),
        (2, 1),
    ]
    job.apply(adds(spark, (6, 1, 6, 11 * MICROS_PER_MINUTE)), 2)
    assert rows(job.flagged.read()) == [
        (1, START_MICROS, START_MICROS + 22 * MICROS_PER_MINUTE, 5, 2)
    ]


def test_estimate_is_exact_when_all_edges_fit_in_sample(spark, odd_folder):
    reference = BruteForceGraph(
        event[1:3] for event in odd_rows()["friend_events"] if event[3] == "add"
    )
    assert rows(streams.stream_approx_triangles(spark, odd_folder)) == [
        (len(reference.triangles),)
    ]


def collect_final_estimates(spark, tmp_path, batches, budget: int) -> list[float]:
    """Return the final triangle estimate for each of ten seeds."""

    def run(seed):
        job = TriangleEstimate(spark, str(tmp_path / str(seed)), budget, seed)
        for batch_id, events in enumerate(batches, 1):
            job.apply(events, batch_id)
            assert job.sample.read().count() <= budget
        return job.estimate.read().first().estimate

    with ThreadPoolExecutor(10) as pool:
        return list(pool.map(run, range(10)))


def test_estimate_is_accurate_with_duplicate_edges(spark, tmp_path):
    cliques = [range(start, start + 5) for start in range(0, 15_000, 5)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    stream = edges + [pair[::-1] for pair in edges[::2]]
    random.Random(1).shuffle(stream)
    events = materialize(
        adds(spark, *((event_id, *pair, 0) for event_id, pair in enumerate(stream)))
    ).df
    batches = [events.where(f"event_id % 3 = {batch}") for batch in range(3)]
    assert collect_final_estimates(spark, tmp_path, batches, 9_000) == pytest.approx(
        [30_000] * 10, rel=0.1
    )


@pytest.mark.parametrize("hub_edge_batch", [0, 1], ids=["first", "last"])
def test_estimate_is_accurate_with_two_adjacent_hubs(spark, tmp_path, hub_edge_batch):
    spoke_edges = spark.range(30_000).selectExpr(
        "id AS src", "explode(array(-1L, -2L)) AS dst"
    )
    batches = [
        spoke_edges.where(f"pmod(hash(src, dst), 2) = {batch}") for batch in range(2)
    ]
    batches[hub_edge_batch] = batches[hub_edge_batch].union(
        table(spark, "friendships", [(-1, -2)])
    )
    batches = [batch.selectExpr("*", "'add' AS event_type") for batch in batches]
    assert collect_final_estimates(spark, tmp_path, batches, 6_000) == pytest.approx(
        [30_000] * 10, rel=0.1
    )


def test_estimate_is_accurate_when_stream_is_six_times_sample_budget(
    spark, data_root, tmp_path
):
    events = load_table(spark, f"{data_root}/sf0.1", "friend_events")
    reference = BruteForceGraph(
        rows(events.where("event_type = 'add'").select("src", "dst"))
    )
    batch_index_sql = f"least(greatest((unix_micros(logged_at) - {START_MICROS}) div {240 * MICROS_PER_HOUR}, 0), 2)"
    batches = [events.where(f"{batch_index_sql} = {batch}") for batch in range(3)]
    assert all(batch.count() > 20_000 for batch in batches)
    estimates = collect_final_estimates(
        spark, tmp_path, batches, len(reference.edges) // 6
    )
    assert estimates == pytest.approx([len(reference.triangles)] * 10, rel=0.1)


def test_estimate_recovers_from_failure(spark, tmp_path, run_with_a_stop):
    restarted_job, baseline_job = (
        TriangleEstimate(spark, str(tmp_path / name), 40) for name in "ab"
    )
    run_with_a_stop(restarted_job, fail_on_write=4)
    stream = event_stream(spark, str(tmp_path / "inbox"), 1)
    follow(stream, baseline_job.apply, str(tmp_path / "steady")).awaitTermination()
    assert rows(restarted_job.estimate.read()) == rows(baseline_job.estimate.read())
    assert rows(restarted_job.sample.read()) == rows(baseline_job.sample.read())
