"""Tables that are updated incrementally from the change feed, one batch at a time.

Version 0 is the initial graph, and batch numbers increase from 1. Updates are idempotent:
reapplying a batch number is a no-op, as is replaying the same events under a new number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.functions.pairs import EDGE_COLUMNS, TRIANGLE_EDGES_SQL
from tricorn.graph import Graph
from tricorn.operators.changes import rejected_events, latest_changes, triangle_changes
from tricorn.operators.cleaning import add_reverse_edges, deduplicate_edges
from tricorn.operators.counting import count_triangles_by_node
from tricorn.operators.neighbors import find_common_neighbors
from tricorn.plans.blocks import block_count, count_occurrences
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import fits_broadcast, lookup, no_hot_keys
from tricorn.plans.storage import MaterializedTable, materialize
from tricorn.sources.tables import SCHEMAS
from tricorn.sources.versioned import VersionedTable, build_pruning_filter


class AdjacencyIndex:
    """An index of all past and present edges, sorted by each endpoint, with per-node degrees.

    Lets a small batch find its affected triangles without a full scan of the graph.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.arcs = VersionedTable(
            spark, f"{path}/arcs", "src BIGINT, dst BIGINT", EDGE_COLUMNS
        )
        self.degrees = VersionedTable(
            spark, f"{path}/degrees", "id BIGINT, degree BIGINT", ["id"]
        )

    def start(self, edges: DataFrame) -> None:
        """Initialize the index from distinct ``src < dst`` edges. No-op if already initialized."""
        arcs = add_reverse_edges(edges.select(*EDGE_COLUMNS))
        self.arcs.replace(arcs, 0)
        self.degrees.replace(
            aggregate(arcs.selectExpr("src AS id"), ["id"], degree="count(*)"), 0
        )

    def triangle_changes(
        self, edge_changes: MaterializedTable, batch: int
    ) -> DataFrame:
        """Index the edge changes ``src, dst, change`` and return the affected triangles.

        Deleted edges stay in the index, so a triangle's unchanged edges may include a deleted one.
        """
        arcs = add_reverse_edges(edge_changes.df.select(*EDGE_COLUMNS, "change"))
        deltas = edge_changes.derive(
            arcs.selectExpr("src AS id", "bigint(change > 0) AS degree"), growth=2
        )
        previous = self.degrees.rows_for(
            deltas.derive(deltas.df.select("id").distinct()), before=batch
        )
        degrees = materialize(
            aggregate(previous.unionByName(deltas.df), ["id"], degree="sum(degree)")
        )
        self.degrees.upsert(degrees.df, batch)
        self.arcs.upsert(arcs.where("change > 0"), batch)
        indexed_arcs = self.arcs.written_keys(batch + 1)
        paths = find_common_neighbors(
            edge_changes.select(*EDGE_COLUMNS, "change"), indexed_arcs, degrees
        )
        return triangle_changes(paths.where("w IS NOT NULL"))


class EdgeTable:
    """The current state of each edge, with the latest event applied to it.

    A deleted edge is kept as a tombstone so that an older, late-arriving add cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = """src BIGINT, dst BIGINT, present BOOLEAN, at_start BOOLEAN,
                    event_time TIMESTAMP, event_id BIGINT"""
        self.pairs = VersionedTable(spark, path, schema, EDGE_COLUMNS)

    def start(self, edges: DataFrame) -> None:
        """Initialize the table from distinct ``src < dst`` edges. No-op if already initialized."""
        self.pairs.replace(_initial_edge_state(edges), 0)

    def edges(self) -> DataFrame:
        """Return the current edges as ``src, dst, is_new, last_event_id``."""
        present = self.pairs.read().where("present")
        return present.selectExpr(
            *EDGE_COLUMNS, "NOT at_start AS is_new", "event_id AS last_event_id"
        )

    def decide(self, events: DataFrame, batch: int) -> MaterializedTable:
        """Return the updates to ``commit``: pairs that are new or have a newer event in the batch.

        ``change`` is 1 for an inserted edge, -1 for a deleted edge, and 0 otherwise.
        """
        latest = materialize(latest_changes(events))
        previous_state = self._known(latest, batch).selectExpr(
            *EDGE_COLUMNS,
            "at_start",
            "present AS was_present",
            "struct(event_time, event_id) AS decided",
        )
        updates = latest.df.join(previous_state, EDGE_COLUMNS, "left").where(
            "decided.event_id IS NULL OR struct(event_time, event_id) > decided"
        )
        return materialize(
            updates.selectExpr(
                *latest.df.columns,
                "coalesce(at_start, false) AS at_start",
                "int(present) - int(coalesce(was_present, false)) AS change",
            )
        )

    def triangle_changes(
        self, updates: MaterializedTable, index: AdjacencyIndex, batch: int
    ) -> DataFrame:
        """Return the triangles ``a < b < c`` that the updates add (``change`` 1) or remove (-1).

        Candidates come from the table's ``index``, which can be read without merging versions.
        Only candidate edges that have been deleted at some point are then looked up.
        """
        edge_changes = updates.where("change != 0")
        candidates_df = index.triangle_changes(edge_changes, batch)
        tombstone_keys = self.pairs.written_keys(before=batch, where="NOT present")
        if tombstone_keys.isEmpty():
            return candidates_df
        candidates = materialize(candidates_df)
        edges = candidates.derive(
            candidates.df.selectExpr("*", TRIANGLE_EDGES_SQL), growth=4
        )
        lookup_keys = materialize(
            tombstone_keys.where(build_pruning_filter(edges, *EDGE_COLUMNS)).distinct()
        )
        deleted_edges = self.pairs.rows_for(lookup_keys, before=batch, since=1)
        deleted_edges = deleted_edges.where("NOT present").select(*EDGE_COLUMNS)
        stale_edges = materialize(
            lookup(deleted_edges, edge_changes, EDGE_COLUMNS, "left_anti", no_hot_keys)
        )
        false_positives = materialize(
            lookup(edges, stale_edges, EDGE_COLUMNS, "left_semi").select("a", "b", "c")
        )
        return lookup(
            candidates, false_positives, ["a", "b", "c"], "left_anti", no_hot_keys
        )

    def commit(self, updates: MaterializedTable, batch: int) -> None:
        """Upsert the updates returned by ``decide``."""
        self.pairs.upsert(updates.df, batch)

    def _known(self, keys: MaterializedTable, batch: int) -> DataFrame:
        """Return the state of the given pairs before ``batch``.

        Rows of the initial graph differ only by key, so only their keys need to be shuffled.
        """
        if fits_broadcast(keys):
            return self.pairs.rows_for(keys, before=batch)
        all_keys = self.pairs.written_keys(before=1).unionByName(
            keys.df.select(*EDGE_COLUMNS)
        )
        initial_keys = count_occurrences(
            all_keys, block_count(all_keys.sparkSession, all_keys.count()), "n", least=2
        )
        updated = self.pairs.rows_for(keys, before=batch, since=1)
        return updated.unionByName(
            _initial_edge_state(
                initial_keys.join(
                    updated.select(*EDGE_COLUMNS), EDGE_COLUMNS, "left_anti"
                )
            )
        )


def _initial_edge_state(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        *EDGE_COLUMNS,
        "true AS present",
        "true AS at_start",
        "NULL AS event_time",
        "NULL AS event_id",
    )


class EdgeSnapshot:
    """The ``edges`` snapshot for the next count, and a ``quarantine`` table of rejected events."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = EdgeTable(spark, f"{path}/edges")
        schema = f"{SCHEMAS['friend_events']}, reason STRING"
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", schema, ["event_id"]
        )

    def start(self, raw_edges: DataFrame) -> None:
        """Initialize the snapshot from raw edge rows."""
        self.table.start(deduplicate_edges(raw_edges))

    def apply(self, events: DataFrame, batch: int) -> None:
        """Merge a batch of events."""
        self.quarantine.upsert(rejected_events(events), batch)
        self.table.commit(self.table.decide(events, batch), batch)


class NodeTriangles:
    """Per-node triangle counts (``totals``), updated incrementally from the changed edges."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = EdgeTable(spark, f"{path}/edges")
        self.index = AdjacencyIndex(spark, f"{path}/index")
        self.totals = VersionedTable(
            spark, f"{path}/totals", "id BIGINT, triangles BIGINT", ["id"]
        )

    def start(self, raw_edges: DataFrame) -> None:
        """Initialize the tables from raw edge rows with a one-time full triangle count."""
        if not self.totals.has(0):
            graph = Graph.from_rows(raw_edges)
            self.table.start(graph.edges.df)
            self.totals.replace(count_triangles_by_node(graph), 0)
        self.index.start(self.table.edges())

    def apply(self, events: DataFrame, batch: int) -> DataFrame:
        """Update the nodes that gain or lose a triangle, and return the changes per node."""
        edge_updates = self.table.decide(events, batch)
        changes = self.table.triangle_changes(edge_updates, self.index, batch)
        deltas = materialize(
            aggregate(
                changes.selectExpr("explode(array(a, b, c)) AS id", "change"),
                ["id"],
                gained="count_if(change > 0)",
                lost="count_if(change < 0)",
            )
        )
        report = deltas.df.join(
            self.totals.rows_for(deltas, before=batch), "id", "left"
        ).selectExpr(
            "id",
            "coalesce(triangles, 0) AS triangles_before",
            "gained",
            "lost",
            "coalesce(triangles, 0) + gained - lost AS triangles_after",
        )
        updated_totals = report.selectExpr("id", "triangles_after AS triangles")
        self.totals.upsert(updated_totals, batch, delete_if="triangles = 0")
        self.table.commit(edge_updates, batch)
        return report
