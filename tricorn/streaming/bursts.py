"""Detect accounts that add many friends in a single session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.functions.numbers import MICROS_PER_MINUTE, period_index
from tricorn.graph import Graph
from tricorn.operators.changes import added_friendships
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import lookup, skew_inner_join, no_hot_keys
from tricorn.plans.storage import MaterializedTable, materialize
from tricorn.sources.versioned import VersionedTable, build_pruning_filter

SESSION_KEY = ["src", "first_time"]


class FriendingBursts:
    """Maintains the ``flagged`` sessions that add at least ``min_targets`` distinct accounts.

    A session ends after more than ``gap_minutes`` of inactivity. A late event can extend a
    session or merge two. ``linked_pairs`` counts the friendships among a session's targets in a
    static graph: a user adding a social circle has many, while a spammer has almost none.
    """

    def __init__(
        self, graph: Graph, path: str, gap_minutes: int = 10, min_targets: int = 10
    ):
        # Sort once so that each batch reads only the pages with its targets' adjacency lists.
        self.lists = materialize(
            graph.adjacency.df.selectExpr("id AS dst", "higher").sort("dst")
        )
        self.gap = gap_minutes * MICROS_PER_MINUTE
        self.min_targets = min_targets
        add_schema = "src BIGINT, dst BIGINT, event_time TIMESTAMP, batch BIGINT"
        session_schema = """src BIGINT, first_time TIMESTAMP, last_time TIMESTAMP,
                 targets BIGINT, linked_pairs BIGINT"""
        self.adds = VersionedTable(
            graph.spark, f"{path}/adds", add_schema, order=["src"]
        )
        self.flagged = VersionedTable(
            graph.spark, f"{path}/flagged", session_schema, SESSION_KEY
        )

    def apply(self, events: DataFrame, batch: int) -> None:
        """Recompute the sessions affected by the batch and delete those merged into them."""
        adds = added_friendships(events).select("src", "dst", "event_time")
        incoming = materialize(adds.distinct())
        self.adds.append(incoming.df.selectExpr("*", f"{batch} AS batch"), batch)
        senders = incoming.derive(incoming.df.select("src").distinct())
        sender_filter = build_pruning_filter(senders, "src")
        history = self.adds.read(before=batch + 1).where(sender_filter)
        history = lookup(history, senders, "src", "left_semi")
        history = history.selectExpr(
            "*", f"{period_index('event_time', self.gap)} AS slot"
        )

        sessions = self._changed_runs(history, batch)
        targets = materialize(
            lookup(history, sessions, ["src", "slot"])
            .select(*SESSION_KEY, "last_time", "dst")
            .distinct()
        )
        bursts = aggregate(
            union_by_name(targets.df, self._links_among(targets)),
            SESSION_KEY,
            last_time="max(last_time)",
            targets="count(last_time)",
            linked_pairs="coalesce(sum(links), 0)",
        ).where(f"targets >= {self.min_targets}")

        previous_bursts = (
            self.flagged.read(before=batch)
            .where(sender_filter)
            .selectExpr(*SESSION_KEY, f"{period_index('first_time', self.gap)} AS slot")
        )
        session_starts = sessions.select("src", "slot", "first_time AS new_start")
        superseded = lookup(
            previous_bursts, session_starts, ["src", "slot"], hot=no_hot_keys
        )
        superseded = superseded.where("first_time != new_start").select(*SESSION_KEY)
        self.flagged.upsert(
            union_by_name(bursts, superseded), batch, delete_if="targets IS NULL"
        )

    def _changed_runs(self, history: DataFrame, batch: int) -> MaterializedTable:
        """Return ``src, slot, first_time, last_time`` per slot of changed sessions with enough events.

        Events are pre-aggregated into time slots as long as the session gap, so no session can
        split within a slot. The window then sees at most one row per slot, even for a hot account.
        """
        slots = aggregate(
            history,
            ["src", "slot"],
            first="min(event_time)",
            last="max(event_time)",
            events="count(*)",
            batch="max(batch)",
        )
        sender_window = "OVER (PARTITION BY src ORDER BY slot)"
        gap_expr = f"unix_micros(first) - unix_micros(lag(last) {sender_window})"
        sessionized = slots.selectExpr(
            "*", f"{gap_expr} > {self.gap} AS breaks"
        ).selectExpr("*", f"count_if(breaks) {sender_window} AS run")
        session_window = "OVER (PARTITION BY src, run)"
        sessions = sessionized.selectExpr(
            "src",
            "slot",
            f"min(first) {session_window} AS first_time",
            f"max(last) {session_window} AS last_time",
            f"max(batch) {session_window} = {batch} AS is_changed",
            f"sum(events) {session_window} >= {self.min_targets} AS is_long",
        )
        return materialize(
            sessions.where("is_changed AND is_long").drop("is_changed", "is_long")
        )

    def _links_among(self, targets: MaterializedTable) -> DataFrame:
        """Count the edges among a session's targets, each from its lower endpoint in degree order."""
        adjacency = self.lists.df.where(build_pruning_filter(targets, "dst"))
        neighbors = skew_inner_join(targets, adjacency, "dst").selectExpr(
            *SESSION_KEY, "explode(higher) AS dst"
        )
        link_counts = aggregate(neighbors, [*SESSION_KEY, "dst"], links="count(*)")
        return lookup(
            link_counts, targets, [*SESSION_KEY, "dst"], "left_semi", no_hot_keys
        )
