"""Change feed monitors: mutual friends, missing reverse events and hourly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.functions.numbers import MICROS_PER_HOUR, period_index
from tricorn.graph import Graph
from tricorn.operators.changes import added_friendships, valid_events
from tricorn.operators.neighbors import NeighborIndex
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import lookup, no_hot_keys
from tricorn.plans.storage import MaterializedTable, materialize
from tricorn.sources.tables import SCHEMAS
from tricorn.sources.versioned import VersionedTable, build_pruning_filter


class MutualFriends:
    """Appends each added friendship to ``labelled``, with its mutual friend count in a static graph."""

    def __init__(self, graph: Graph, path: str):
        self.index = NeighborIndex(graph)
        schema = """event_id BIGINT, src BIGINT, dst BIGINT,
                    mutual_friends BIGINT, already_friends BOOLEAN"""
        self.labelled = VersionedTable(
            graph.spark, f"{path}/labelled", schema, order=["event_id"]
        )

    def apply(self, events: DataFrame, batch: int) -> None:
        """Deduplicate add events against earlier batches and label the new ones."""
        adds = added_friendships(events).select("event_id", "src", "dst")
        new_adds = _deduplicate_against_log(adds, self.labelled, ["event_id"], batch)
        self.labelled.append(self.index.mutual_friends(new_adds.df), batch)


class MissingReverseEdges:
    """Maintains open ``alerts`` for events that have no reverse event within an hour.

    An event matches any reverse event in the same clock hour. Otherwise, only the last one of the
    previous hour and the first one of the next need checking. ``spans`` therefore stores just
    the first and last timestamps, which avoids pairwise comparisons even for hot node pairs.
    """

    CHANGE = ["src", "dst", "event_type"]
    REVERSED = ["dst AS src", "src AS dst", "event_type"]

    def __init__(self, spark: SparkSession, path: str):
        change_schema = "src BIGINT, dst BIGINT, event_type STRING"
        span_schema = f"{change_schema}, hour BIGINT, first BIGINT, last BIGINT"
        alert_schema = f"event_id BIGINT, {change_schema}, event_time TIMESTAMP"
        self.spans = VersionedTable(spark, f"{path}/spans", span_schema, order=["hour"])
        self.alerts = VersionedTable(
            spark, f"{path}/alerts", alert_schema, ["event_id"], order=["src"]
        )

    def apply(self, events: DataFrame, batch: int) -> None:
        """Raise alerts for the batch's unmatched events and resolve open alerts that now match."""
        hourly_key = [*self.CHANGE, "hour"]
        time_exprs = (
            "unix_micros(event_time) AS at",
            f"{period_index('event_time', MICROS_PER_HOUR)} AS hour",
        )
        valid_df = valid_events(events).select("event_id", *self.CHANGE, "event_time")
        incoming = materialize(valid_df.distinct().selectExpr("*", *time_exprs))
        self.spans.append(
            aggregate(incoming.df, hourly_key, first="min(at)", last="max(at)"), batch
        )

        reverse_keys = incoming.derive(
            incoming.df.selectExpr(*self.REVERSED).distinct()
        )
        open_alerts = self.alerts.read(before=batch).where(
            build_pruning_filter(reverse_keys, "src")
        )
        open_alerts = lookup(open_alerts, reverse_keys, self.CHANGE, "left_semi")
        combined = union_by_name(
            incoming.df, open_alerts.selectExpr("*", *time_exprs, "true AS is_open")
        )
        candidates = materialize(
            aggregate(combined, incoming.df.columns, is_open="count(is_open) > 0")
        )
        match_results = lookup(
            candidates.df, self._matched_times(candidates, batch), hourly_key, "left"
        ).selectExpr("*", "(at <= until OR at >= since) IS TRUE AS matched")
        self.alerts.upsert(
            match_results.where("matched = is_open"), batch, delete_if="matched"
        )

    def _matched_times(
        self, candidates: MaterializedTable, batch: int
    ) -> MaterializedTable:
        """Return bounds for the candidates' hours: events match up to ``until`` or from ``since`` on."""
        hourly_key = [*self.CHANGE, "hour"]
        search_hours = candidates.df.selectExpr(
            "explode(sequence(hour - 1, hour + 1)) AS hour"
        ).distinct()
        hour_filter = build_pruning_filter(materialize(search_hours), "hour")
        reverse_spans = (
            self.spans.read(before=batch + 1)
            .where(hour_filter)
            .selectExpr(
                *self.REVERSED,
                "first",
                "last",
                "hour",
                "explode(array(-1, 0, 1)) AS later",
            )
        )
        shifted_spans = reverse_spans.withColumn(
            "hour", reverse_spans["hour"] + reverse_spans["later"]
        )
        lookup_keys = candidates.derive(candidates.df.select(*hourly_key).distinct())
        match_bounds = aggregate(
            lookup(shifted_spans, lookup_keys, hourly_key, "left_semi", no_hot_keys),
            hourly_key,
            until=f"max(last + {MICROS_PER_HOUR}) FILTER (WHERE later >= 0)",
            since=f"min(first - {MICROS_PER_HOUR}) FILTER (WHERE later <= 0)",
        )
        return candidates.derive(match_bounds)


class HourlyActivity:
    """Counts adds, removes and active nodes per UTC hour in ``hours``, routing late events to ``late``.

    An event is late if it was logged more than an hour after its event time.
    """

    COUNTS = ("adds", "removes", "active_nodes", "late_events")

    def __init__(self, spark: SparkSession, path: str):
        counts_schema = ", ".join(f"{name} BIGINT" for name in self.COUNTS)
        self.hours = VersionedTable(
            spark,
            f"{path}/hours",
            f"hour_start TIMESTAMP, {counts_schema}",
            ["hour_start"],
        )
        self.late = VersionedTable(spark, f"{path}/late", SCHEMAS["friend_events"])
        self.seen, self.active = (
            VersionedTable(
                spark, f"{path}/{name}", f"hour BIGINT, {column} BIGINT", order=["hour"]
            )
            for name, column in (("seen", "event_id"), ("active", "src"))
        )

    def apply(self, events: DataFrame, batch: int) -> None:
        """Deduplicate events against earlier batches and add the new ones to the hourly counts."""
        hourly_events = valid_events(events).selectExpr(
            "*",
            f"{period_index('event_time', MICROS_PER_HOUR)} AS hour",
            f"unix_micros(logged_at) - unix_micros(event_time) > {MICROS_PER_HOUR} AS is_late",
        )
        new_events = _deduplicate_against_log(
            hourly_events, self.seen, ["hour", "event_id"], batch
        ).df
        senders = new_events.where("NOT is_late").select("hour", "src")
        newly_active = _deduplicate_against_log(
            senders, self.active, ["hour", "src"], batch
        ).df
        increments = aggregate(
            union_by_name(
                new_events, newly_active.selectExpr("hour", "true AS is_active")
            ),
            ["hour"],
            adds="count_if(NOT is_late AND event_type = 'add')",
            removes="count_if(NOT is_late AND event_type = 'remove')",
            active_nodes="count_if(is_active)",
            late_events="count_if(is_late)",
        )
        increments = materialize(
            increments.selectExpr(
                f"timestamp_micros(hour * {MICROS_PER_HOUR}) AS hour_start",
                *self.COUNTS,
            )
        )
        combined = increments.df.unionByName(
            self.hours.rows_for(increments, before=batch)
        )
        sum_exprs = {name: f"sum({name})" for name in self.COUNTS}
        self.hours.upsert(aggregate(combined, ["hour_start"], **sum_exprs), batch)
        self.late.append(new_events.where("is_late"), batch)
        self.active.append(newly_active, batch)
        self.seen.append(new_events, batch)


def _deduplicate_against_log(
    df: DataFrame, log: VersionedTable, key: list[str], batch: int
) -> MaterializedTable:
    """Return the distinct rows whose key was not written to the log by an earlier batch.

    The log is sorted by the first key column, so the scan is pruned to the batch's ranges of it.
    """
    incoming = materialize(df.distinct())
    pruned_log = log.read(before=batch).where(build_pruning_filter(incoming, key[0]))
    duplicates = lookup(
        pruned_log, incoming.select(*key), key, "left_semi", no_hot_keys
    )
    return materialize(incoming.df.join(duplicates, key, "left_anti"))
