"""Queries that export the graph to external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs.bulk_files import export_bulk_files
from tricorn.plans.rows import union_by_name
from tricorn.plans.storage import new_output_path
from tricorn.queries.shared_sql import GRAPH
from tricorn.sources.tables import friendship_graph, load_table

BULK_COLUMNS = (
    "kind, id, degree, handle, home_area, joined_at, src, dst, rel_type, triangles"
)


def property_graph_bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nodes and relationships with their properties as CSV, and return their union."""
    graph = friendship_graph(spark, data_dir)
    accounts = load_table(spark, data_dir, "accounts")
    nodes, relationships = export_bulk_files(
        graph, accounts, new_output_path(spark, "bulk_files")
    )
    return union_by_name(
        nodes.selectExpr("'node' AS kind", "*"),
        relationships.selectExpr("'relationship' AS kind", "*"),
    ).select(BULK_COLUMNS.split(", "))


PROPERTY_GRAPH_BULK_FILES_SQL = f"""WITH {GRAPH}
SELECT {BULK_COLUMNS} FROM (
  SELECT 'node' AS kind, * FROM node_triangles LEFT JOIN accounts ON account_id = id
  UNION ALL BY NAME
  SELECT 'relationship' AS kind, unnest([src, dst]) AS src, unnest([dst, src]) AS dst,
         'FriendsWith' AS rel_type, support AS triangles FROM ties)"""
