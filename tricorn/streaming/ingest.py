"""Incrementally update edge, node and relationship tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.functions.pairs import ordered_pair
from tricorn.graph import Graph
from tricorn.jobs.live_graph import EdgeTable
from tricorn.operators.cleaning import add_reverse_edges
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.storage import materialize
from tricorn.sources.edge_files import QUARANTINE_SCHEMA, bad_lines, filter_valid_edges
from tricorn.sources.graph_store import FRIENDS_WITH, NODE_SCHEMA, RELATIONSHIP_SCHEMA
from tricorn.sources.versioned import VersionedTable


class EdgeFileIngest:
    """Ingests edge files into a deduplicated edge table, routing malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "src BIGINT, dst BIGINT, up BIGINT, down BIGINT"
        self.counts = VersionedTable(spark, f"{path}/edges", schema, ["src", "dst"])
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Merge a batch of parsed lines into the per-edge counts."""

        def sum_by_edge(df: DataFrame) -> DataFrame:
            return aggregate(df, ["src", "dst"], up="sum(up)", down="sum(down)")

        self.quarantine.append(bad_lines(lines), batch)
        edges = filter_valid_edges(lines).where("src != dst")
        pairs = edges.selectExpr(
            *ordered_pair(), "int(src < dst) AS up", "int(src > dst) AS down"
        )
        incoming = materialize(sum_by_edge(pairs))
        existing = self.counts.rows_for(incoming, before=batch)
        self.counts.upsert(sum_by_edge(incoming.df.unionByName(existing)), batch)

    def edges(self) -> DataFrame:
        """Return ``src, dst, line_count, two_way`` for each ingested edge, with ``src < dst``."""
        return self.counts.read().selectExpr(
            "src", "dst", "up + down AS line_count", "up > 0 AND down > 0 AS two_way"
        )


class GraphStoreUpsert:
    """Applies the change feed to a graph store's ``nodes`` and bidirectional ``relationships``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = EdgeTable(spark, f"{path}/edges")
        self.nodes = VersionedTable(
            spark, f"{path}/nodes", f"{NODE_SCHEMA}, degree_change BIGINT", ["id"]
        )
        self.relationships = VersionedTable(
            spark, f"{path}/relationships", RELATIONSHIP_SCHEMA, ["src", "dst"]
        )

    def start(self, raw_edges: DataFrame) -> None:
        """Write the initial graph from raw edges, unless the store is already initialized."""
        if self.nodes.has(0):
            return
        graph = Graph.from_rows(raw_edges)
        self.table.start(graph.edges.df)
        self.relationships.replace(_as_relationships(graph.edges.df), 0)
        self.nodes.replace(graph.nodes.df.selectExpr("*", "0 AS degree_change"), 0)

    def apply(self, events: DataFrame, batch: int) -> None:
        """Upsert or delete the changed relationships and their endpoint nodes."""
        edge_updates = self.table.decide(events, batch)
        relationship_changes = _as_relationships(edge_updates.df.where("change != 0"))
        self.relationships.upsert(relationship_changes, batch, delete_if="change < 0")

        endpoints = relationship_changes.withColumnRenamed("src", "id")
        degree_deltas = materialize(aggregate(endpoints, ["id"], degree="sum(change)"))
        # Read initial degrees from version 0, since a deleted and re-added node has lost its row.
        initial_degrees = self.nodes.rows_for(degree_deltas, before=1).selectExpr(
            "id", "degree AS first_degree"
        )
        updated_nodes = aggregate(
            union_by_name(
                degree_deltas.df,
                self.nodes.rows_for(degree_deltas, before=batch),
                initial_degrees,
            ),
            ["id"],
            degree="sum(degree)",
            degree_change="sum(degree) - coalesce(sum(first_degree), 0)",
        )
        self.nodes.upsert(updated_nodes, batch, delete_if="degree = 0")
        self.table.commit(edge_updates, batch)


def _as_relationships(edges: DataFrame) -> DataFrame:
    return add_reverse_edges(edges).selectExpr("*", f"'{FRIENDS_WITH}' AS rel_type")
