"""Batch queries that merge changes into stored tables or analyze the change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs.live_graph import EdgeSnapshot, NodeTriangles
from tricorn.jobs.store_sync import link_table, sync_friendships
from tricorn.operators import history
from tricorn.plans.storage import new_output_path
from tricorn.queries.shared_sql import CHANGED_GRAPH, EVENTS, GRAPH
from tricorn.sources.tables import load_table


def sync_graph_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the friendships into a copy of the stored links, and report each pair's outcome."""
    target = link_table(spark, new_output_path(spark, "stored_links"))
    target.replace(load_table(spark, input_dir, "stored_links"), 0)
    return sync_friendships(load_table(spark, input_dir, "friendships"), target)


SYNC_GRAPH_STORE_SQL = f"""WITH {GRAPH},
held AS (SELECT src, dst, count(*) AS copies, min(link_id) AS lowest FROM stored_links
         WHERE rel_type = 'FriendsWith' GROUP BY ALL)
SELECT src, dst,
       CASE WHEN arcs.src IS NULL THEN 'delete' WHEN copies IS NULL THEN 'insert'
            WHEN copies = 1 THEN 'keep' ELSE 'dedupe' END AS outcome,
       coalesce(copies, 0) AS stored_copies, IF(arcs.src IS NULL, NULL, lowest) AS kept_link_id
FROM arcs FULL JOIN held USING (src, dst)"""


def merge_edge_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all events to the edge table and return the next snapshot."""
    snapshot = EdgeSnapshot(spark, new_output_path(spark, "edge_snapshot"))
    snapshot.start(load_table(spark, input_dir, "friendships"))
    snapshot.apply(load_table(spark, input_dir, "friend_events"), batch=1)
    return snapshot.table.edges()


MERGE_EDGE_CHANGES_SQL = f"WITH {CHANGED_GRAPH} SELECT * FROM next_edges"


def incremental_node_triangles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all events to the stored triangle counts and return each node's gains and losses."""
    triangle_counts = NodeTriangles(spark, new_output_path(spark, "node_triangles"))
    triangle_counts.start(load_table(spark, input_dir, "friendships"))
    return triangle_counts.apply(load_table(spark, input_dir, "friend_events"), batch=1)


INCREMENTAL_NODE_TRIANGLES_SQL = f"""WITH {CHANGED_GRAPH},
seen AS (SELECT unnest([a, b, c]) AS id, x.a IS NOT NULL AS was, y.a IS NOT NULL AS stays
         FROM triples x FULL JOIN next_triples y USING (a, b, c))
SELECT id, count(*) FILTER (was) AS triangles_before, count(*) FILTER (NOT was) AS gained,
       count(*) FILTER (NOT stays) AS lost, count(*) FILTER (stays) AS triangles_after
FROM seen GROUP BY id HAVING gained + lost > 0"""


def daily_triangle_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the graph's end-of-day edge count, triangle count and transitivity."""
    return history.daily_triangle_history(
        load_table(spark, input_dir, "friendships"),
        load_table(spark, input_dir, "friend_events"),
    )


DAILY_TRIANGLE_HISTORY_SQL = f"""WITH {GRAPH}, {EVENTS},
dated AS (SELECT *, make_timestamp(epoch_us(event_time))::DATE AS day FROM counted),
days AS (SELECT DISTINCT day AS event_date FROM dated),
facts AS (SELECT least(src, dst) AS low, greatest(src, dst) AS high, event_type, day, event_time,
                 event_id FROM dated
          UNION ALL SELECT src, dst, 'add', DATE '-infinity', NULL, NULL FROM edges),
daily AS (SELECT event_date, low, high FROM facts JOIN days ON day <= event_date
          QUALIFY event_type = 'add' AND row_number() OVER (
            PARTITION BY event_date, low, high
            ORDER BY day DESC, event_time DESC, event_id DESC) = 1),
closed AS (SELECT x.event_date, count(*) AS n
           FROM daily x JOIN daily y ON y.event_date = x.event_date AND y.low = x.high
           SEMI JOIN daily z ON z.event_date = x.event_date AND z.low = x.low AND z.high = y.high
           GROUP BY ALL),
degrees AS (SELECT event_date, count(*) AS degree
            FROM (SELECT event_date, unnest([low, high]) AS id FROM daily) GROUP BY event_date, id)
SELECT event_date, (coalesce(sum(degree), 0) // 2)::BIGINT AS edges, coalesce(n, 0) AS triangles,
       coalesce(6 * n / sum(degree * (degree - 1)), 0) AS transitivity
FROM days LEFT JOIN degrees USING (event_date) LEFT JOIN closed USING (event_date)
GROUP BY event_date, n"""


def triangle_closure_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count triangles of new friendships by the time between their first, second and third edge."""
    return history.triangle_closure_times(load_table(spark, input_dir, "friend_events"))


TRIANGLE_CLOSURE_TIMES_SQL = f"""WITH {EVENTS},
born AS (SELECT least(src, dst) AS low, greatest(src, dst) AS high, epoch_us(min(event_time)) AS t
         FROM adds GROUP BY ALL),
births AS (SELECT list_sort([x.t, y.t, z.t]) AS t
           FROM born x JOIN born y ON y.low = x.high
                       JOIN born z ON z.low = x.low AND z.high = y.high),
bands(band, shortest) AS (VALUES ('minute', 0), ('hour', 60), ('day', 3600), ('week', 86400),
                                 ('longer', 604800))
SELECT opening.band AS opening_band, closing.band AS closing_band, count(*) AS triangles
FROM births ASOF JOIN bands opening ON (t[2] - t[1]) // 1000000 >= opening.shortest
            ASOF JOIN bands closing ON (t[3] - t[2]) // 1000000 >= closing.shortest
GROUP BY ALL"""
