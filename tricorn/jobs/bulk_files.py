"""CSV export of the graph, with account attributes and triangle counts, for bulk loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.operators.cleaning import add_reverse_edges
from tricorn.operators.ties import all_supports
from tricorn.plans.rows import aggregate
from tricorn.plans.storage import materialize
from tricorn.sources.graph_store import FRIENDS_WITH

# Quotes are escaped by doubling. Null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def export_bulk_files(
    graph: Graph, accounts: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``nodes`` and ``relationships`` under ``output`` and return the reloaded DataFrames.

    All values round-trip losslessly. Each edge produces a relationship in each direction.
    Raises ``RuntimeError`` if an exported relationship references a node missing from the export.
    """
    arcs = add_reverse_edges(materialize(all_supports(graph)).df)
    node_stats = aggregate(
        arcs, ["src"], degree="count(*)", triangles="sum(support) div 2"
    )
    enriched_nodes = node_stats.join(
        accounts, node_stats["src"] == accounts["account_id"], "left"
    ).selectExpr("src AS id", "degree", "handle", "home_area", "joined_at", "triangles")
    typed_edges = arcs.selectExpr(
        "src", "dst", f"'{FRIENDS_WITH}' AS rel_type", "support AS triangles"
    )
    nodes = _write_and_reload_csv(enriched_nodes, f"{output}/nodes")
    relationships = _write_and_reload_csv(typed_edges, f"{output}/relationships")
    endpoints = relationships.selectExpr("explode(array(src, dst)) AS id").distinct()
    if missing_node_count := endpoints.join(nodes, "id", "left_anti").count():
        raise RuntimeError(
            f"{missing_node_count} ends of relationships in {output} are not nodes."
        )
    return nodes, relationships


def _write_and_reload_csv(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**CSV_OPTIONS).csv(path)
    # Use a unique nullValue; otherwise the reader also parses quoted empty strings as null.
    reader = df.sparkSession.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.schema(df.schema).csv(path)
