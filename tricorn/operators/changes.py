"""Process the change feed of events that add or remove a friendship.

An event is *valid* if its ``src`` and ``dst`` are non-null and differ, and its ``event_type`` is
exactly ``add`` or ``remove``. The state of each unordered pair comes from the valid event with the
latest ``event_time``, with ties broken by the highest ``event_id``, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.functions.pairs import ordered_pair, ordered_triple
from tricorn.plans.rows import aggregate

COUNTS = "src != dst AND event_type IN ('add', 'remove')"


def valid_events(events: DataFrame) -> DataFrame:
    """Return the valid events, including duplicates."""
    return events.where(COUNTS)


def added_friendships(events: DataFrame) -> DataFrame:
    """Return the valid ``add`` events, including duplicates."""
    return valid_events(events).where("event_type = 'add'")


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated invalid events with their rejection ``reason``."""
    reason_expr = """CASE WHEN src IS NULL OR dst IS NULL THEN 'missing_id'
                     WHEN src = dst THEN 'self_loop'
                     ELSE 'unknown_type' END AS reason"""
    return (
        events.where(f"({COUNTS}) IS NOT TRUE").distinct().selectExpr("*", reason_expr)
    )


def latest_changes(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest valid event per pair as ``src < dst, event_time, event_id, present``.

    Any ``group_cols`` are added to the grouping key.
    """
    changes = valid_events(events).selectExpr(
        *ordered_pair(),
        *group_cols,
        "struct(event_time, event_id, event_type = 'add' AS present) AS change",
    )
    latest = aggregate(changes, ["src", "dst", *group_cols], change="max(change)")
    return latest.select("src", "dst", *group_cols, "change.*")


def triangle_changes(edge_changes: DataFrame) -> DataFrame:
    """Return the distinct triangles ``a < b < c`` that were added (``change`` 1) or removed (-1).

    ``edge_changes`` holds the net changes as ``src, dst, change``, with their common neighbours
    ``w`` in the union of the old and new edges. Cost scales with this input, not with graph size.
    """
    affected_triangles = edge_changes.selectExpr(
        *ordered_triple("src", "dst", "w"), "change"
    )
    change_bounds = aggregate(
        affected_triangles, ["a", "b", "c"], change="min(change)", other="max(change)"
    )
    # With one edge added and another removed, the triangle exists neither before nor after.
    return change_bounds.where("change = other").drop("other")
