"""Queries that replay a stored feed through a streaming job and return its final table."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tricorn.plans.storage import new_output_path, new_scratch_path
from tricorn.queries.shared_sql import CHANGED_GRAPH, EVENTS, GRAPH, LINES
from tricorn.sources.edge_files import restore_text_files
from tricorn.sources.tables import friendship_graph, load_table
from tricorn.streaming.bursts import FriendingBursts
from tricorn.streaming.feed import event_stream, follow, line_stream, replay_events
from tricorn.streaming.ingest import EdgeFileIngest, GraphStoreUpsert
from tricorn.streaming.monitors import (
    HourlyActivity,
    MissingReverseEdges,
    MutualFriends,
)
from tricorn.streaming.triangles import NewTriangles, RunningTotals, TriangleEstimate

BATCHES = 3


def _files_per_batch(spark: SparkSession, input_dir: str) -> int:
    files = spark.read.text(input_dir, recursiveFileLookup=True).inputFiles()
    return max(1, math.ceil(len(files) / BATCHES))


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    input_dir = new_scratch_path(spark)
    replay_events(load_table(spark, data_dir, "friend_events"), input_dir, BATCHES)
    events = event_stream(spark, input_dir, _files_per_batch(spark, input_dir))
    follow(events, batch_fn, f"{output_dir}/checkpoint").awaitTermination()


def stream_edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest edge files into a cleaned, deduplicated edge table."""
    output_dir = new_output_path(spark, "edge_file_ingest")
    job = EdgeFileIngest(spark, output_dir)
    input_dir = new_scratch_path(spark)
    restore_text_files(load_table(spark, data_dir, "edge_lines"), input_dir)
    lines = line_stream(spark, input_dir, _files_per_batch(spark, input_dir))
    follow(lines, job.apply, f"{output_dir}/checkpoint").awaitTermination()
    return job.edges()


STREAM_EDGE_FILE_INGEST_SQL = f"""WITH {LINES}
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS line_count,
       count(DISTINCT good.src) = 2 AS two_way
FROM good WHERE src <> dst GROUP BY 1, 2"""


def stream_graph_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events into the exported node and relationship tables, and return the nodes."""
    output_dir = new_output_path(spark, "graph_store_upsert")
    job = GraphStoreUpsert(spark, output_dir)
    job.start(load_table(spark, data_dir, "friendships"))
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.nodes.read()


STREAM_GRAPH_STORE_UPSERT_SQL = f"""WITH {CHANGED_GRAPH}
SELECT id, count(*) AS degree, count(*) - coalesce(max(nodes.degree), 0) AS degree_change
FROM (SELECT unnest([src, dst]) AS id FROM next_edges) LEFT JOIN nodes USING (id) GROUP BY id"""


def stream_total_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact triangle count as friendships are added and removed."""
    output_dir = new_output_path(spark, "running_totals")
    job = RunningTotals(spark, output_dir)
    job.start(load_table(spark, data_dir, "friendships"))
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.totals.read()


STREAM_TOTAL_TRIANGLES_SQL = f"""WITH {CHANGED_GRAPH}
SELECT (SELECT count(*) FROM next_edges) AS edges, count(*) AS triangles,
       count(*) - (SELECT count(*) FROM triples) AS triangle_change
FROM next_triples"""


def stream_new_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each new triangle once, as soon as added friendships complete it."""
    output_dir = new_output_path(spark, "new_triangles")
    job = NewTriangles(spark, output_dir)
    job.start(load_table(spark, data_dir, "friendships"))
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.triangles.read()


STREAM_NEW_TRIANGLES_SQL = f"""WITH {GRAPH}, {EVENTS},
grown AS (SELECT low, high, min(is_new) AS is_new
          FROM (SELECT src AS low, dst AS high, 0 AS is_new FROM edges
                UNION ALL SELECT least(src, dst), greatest(src, dst), 1 FROM adds) GROUP BY ALL)
SELECT x.low AS a, x.high AS b, y.high AS c, x.is_new + y.is_new + z.is_new AS new_edges
FROM grown x JOIN grown y ON y.low = x.high JOIN grown z ON z.low = x.low AND z.high = y.high
WHERE new_edges > 0"""


def stream_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming add event with its mutual friend count from the latest snapshot."""
    output_dir = new_output_path(spark, "mutual_friends")
    job = MutualFriends(friendship_graph(spark, data_dir), output_dir)
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.labelled.read()


STREAM_MUTUAL_FRIENDS_SQL = f"""WITH {GRAPH}, {EVENTS},
shared AS (SELECT event_id, count(*) AS n
           FROM adds JOIN arcs x ON x.src = adds.src
                     JOIN arcs y ON y.src = adds.dst AND y.dst = x.dst GROUP BY event_id)
SELECT event_id, src, dst, coalesce(n, 0) AS mutual_friends, arcs.src IS NOT NULL AS already_friends
FROM adds LEFT JOIN shared USING (event_id) LEFT JOIN arcs USING (src, dst)"""


def stream_missing_reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for events with no matching reverse-edge event within an hour."""
    output_dir = new_output_path(spark, "missing_reverse_edges")
    job = MissingReverseEdges(spark, output_dir)
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.alerts.read()


STREAM_MISSING_REVERSE_EDGES_SQL = f"""WITH {EVENTS}
SELECT event_id, src, dst, event_type, event_time FROM counted e
WHERE NOT EXISTS (
  SELECT 1 FROM counted r
  WHERE r.src = e.dst AND r.dst = e.src AND r.event_type = e.event_type
    AND abs(epoch_us(r.event_time) - epoch_us(e.event_time)) <= 3600000000)"""


def stream_hourly_edge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, removes, active nodes and late events per hour."""
    output_dir = new_output_path(spark, "hourly_activity")
    job = HourlyActivity(spark, output_dir)
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.hours.read()


STREAM_HOURLY_EDGE_ACTIVITY_SQL = f"""WITH {EVENTS}
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
       count(*) FILTER (timely AND event_type = 'add') AS adds,
       count(*) FILTER (timely AND event_type = 'remove') AS removes,
       count(DISTINCT src) FILTER (timely) AS active_nodes,
       count(*) FILTER (NOT timely) AS late_events
FROM (SELECT *, epoch_us(logged_at) - epoch_us(event_time) <= 3600000000 AS timely FROM counted)
GROUP BY 1"""


def stream_friending_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sessions that add ten or more friends, and count the edges among those friends."""
    output_dir = new_output_path(spark, "friending_bursts")
    job = FriendingBursts(friendship_graph(spark, data_dir), output_dir)
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.flagged.read()


STREAM_FRIENDING_BURSTS_SQL = f"""WITH {GRAPH}, {EVENTS},
paused AS (SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
                       OVER (PARTITION BY src ORDER BY event_time) AS pause FROM adds),
placed AS (SELECT *, count(*) FILTER (pause > 600000000)
                       OVER (PARTITION BY src ORDER BY event_time) AS run FROM paused),
reached AS (SELECT DISTINCT src, run, dst FROM placed),
linked AS (SELECT x.src, x.run, count(*) AS n
           FROM reached x JOIN edges ON edges.src = x.dst
                JOIN reached y ON y.src = x.src AND y.run = x.run AND y.dst = edges.dst
           GROUP BY ALL)
SELECT src, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT dst) AS targets, coalesce(max(n), 0) AS linked_pairs
FROM placed LEFT JOIN linked USING (src, run) GROUP BY src, run HAVING targets >= 10"""


def stream_approx_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count among added friendships from a bounded sample of the stream."""
    output_dir = new_output_path(spark, "triangle_estimate")
    job = TriangleEstimate(spark, output_dir)
    _replay_feed(spark, data_dir, output_dir, job.apply)
    return job.estimate.read().select("estimate")
