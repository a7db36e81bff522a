"""Temporal triangle metrics computed from edge events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.functions.numbers import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    pair_count,
    period_index,
    safe_divide,
)
from tricorn.functions.pairs import ordered_pair, ordered_triple
from tricorn.graph import Graph
from tricorn.operators.changes import added_friendships, valid_events, latest_changes
from tricorn.operators.triangles import labelled_triangles
from tricorn.plans.rows import aggregate, union_by_name

# Each date uses one bit of a BIGINT bitmask.
DATES_PER_PASS = 62

# Time gap buckets and their exclusive upper bounds in microseconds.
GAP_BANDS = {
    "minute": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}


def daily_triangle_history(initial_edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return end-of-day ``event_date, edges, triangles, transitivity`` per UTC date with an event.

    ``initial_edges`` holds the raw edges before the first event. Dates are processed in batches:
    each edge is labelled with a bitmask of the dates on which it exists, triangles are enumerated
    once per batch, and a triangle's dates are the bitwise AND of its three labels.
    """
    dated_events = valid_events(events).selectExpr(
        "*", f"{period_index('event_time', MICROS_PER_DAY)} AS day"
    )
    # Safe to collect: one row per calendar date, regardless of event volume.
    days = sorted(day for (day,) in dated_events.select("day").distinct().collect())
    if not days:
        schema = "event_date DATE, edges BIGINT, triangles BIGINT, transitivity DOUBLE"
        return initial_edges.sparkSession.createDataFrame([], schema)
    day_batches = [
        days[i : i + DATES_PER_PASS] for i in range(0, len(days), DATES_PER_PASS)
    ]
    return union_by_name(
        *(
            _daily_totals(
                _build_graph_for_days(initial_edges, dated_events, batch), batch
            )
            for batch in day_batches
        )
    )


def triangle_closure_times(events: DataFrame) -> DataFrame:
    """Count triangles of added friendships by the time gaps between their edges' first additions."""
    additions = added_friendships(events).selectExpr(*ordered_pair(), "event_time")
    graph = Graph(
        aggregate(additions, ["src", "dst"], label="unix_micros(min(event_time))")
    )
    edge_times = labelled_triangles(graph).selectExpr(
        *ordered_triple("apex_v", "apex_w", "v_w")
    )
    buckets = edge_times.selectExpr(
        f"{_bucketize_gap('b - a')} AS opening_band",
        f"{_bucketize_gap('c - b')} AS closing_band",
    )
    return aggregate(buckets, buckets.columns, triangles="count(*)")


def _bucketize_gap(gap_expr: str) -> str:
    cases = " ".join(
        f"WHEN {gap_expr} < {limit} THEN '{bucket}'"
        for bucket, limit in GAP_BANDS.items()
    )
    return f"CASE {cases} ELSE 'longer' END"


def _build_graph_for_days(
    initial_edges: DataFrame, dated_events: DataFrame, days: list[int]
) -> Graph:
    """Build a graph of the edges present on any of ``days``; label bit i represents ``days[i]``."""
    # Events before this batch map to slot 0, since they determine the state on its first day.
    slot_expr = (
        f"int(greatest(array_position({_days_array_sql(days)}, day) - 1, 0)) AS slot"
    )
    daily_changes = latest_changes(
        dated_events.where(f"day <= {days[-1]}").selectExpr("*", slot_expr), "slot"
    )
    next_slot = f"lead(slot, 1, {len(days)}) OVER (PARTITION BY src, dst ORDER BY slot)"
    mask_expr = (
        f"IF(present, shiftleft(1L, {next_slot}) - shiftleft(1L, slot), 0) AS bits"
    )
    intervals = daily_changes.selectExpr("src", "dst", "slot", mask_expr)
    initial_state = initial_edges.where("src != dst").selectExpr(
        *ordered_pair(), "true AS at_start"
    )
    initial_mask = (
        f"IF(bool_or(at_start), shiftleft(1L, coalesce(min(slot), {len(days)})) - 1, 0)"
    )
    edges = aggregate(
        union_by_name(initial_state, intervals),
        ["src", "dst"],
        label=f"{initial_mask} | coalesce(bit_or(bits), 0)",
    )
    return Graph(edges.where("label != 0"))


def _daily_totals(graph: Graph, days: list[int]) -> DataFrame:
    """Compute daily edge counts, triangle counts and transitivity from the bitmask labels."""
    slots = range(len(days))
    degree_aggs = {f"d{i}": f"sum(n * getbit(label, {i}))" for i in slots}
    # Each node has one counter per day, so the number of nodes per task must be bounded.
    label_counts = aggregate(
        graph.spread(graph.arcs(), "src", 2), ["src", "label"], n="count(*)"
    )
    degrees = aggregate(
        label_counts.repartition(graph.tasks(rows_per_edge=4), "src"),
        ["src"],
        **degree_aggs,
    )
    degree_sums = ", ".join(f"sum(d{i})" for i in slots)
    wedge_sums = ", ".join(f"sum({pair_count(f'd{i}')})" for i in slots)
    degree_stats = degrees.selectExpr(
        f"array({degree_sums}) AS ends", f"array({wedge_sums}) AS paths"
    ).selectExpr("paths", "posexplode(ends) AS (slot, edge_ends)")
    triangle_masks = labelled_triangles(graph).selectExpr(
        "apex_v & apex_w & v_w AS label"
    )
    triangle_counts = aggregate(triangle_masks, ["label"], found="count(*)").selectExpr(
        "*", f"explode(sequence(0, {slots[-1]})) AS slot"
    )
    totals = aggregate(
        union_by_name(
            degree_stats.selectExpr("slot", "edge_ends", "paths[slot] AS two_paths"),
            triangle_counts.where("getbit(label, slot) = 1").select("slot", "found"),
        ),
        ["slot"],
        edges="coalesce(sum(edge_ends), 0) div 2",
        triangles="coalesce(sum(found), 0)",
        transitivity=safe_divide("3 * sum(found)", "sum(two_paths)"),
    )
    date_expr = f"date_from_unix_date(int({_days_array_sql(days)}[slot])) AS event_date"
    return totals.selectExpr(date_expr, "edges", "triangles", "transitivity")


def _days_array_sql(days: list[int]) -> str:
    return f"array({', '.join(f'{day}L' for day in days)})"
