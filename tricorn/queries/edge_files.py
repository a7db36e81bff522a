"""Queries on edge files, which are first restored from the ``edge_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs import edge_files as jobs
from tricorn.plans.rows import union_by_name
from tricorn.plans.storage import new_output_path, new_scratch_path
from tricorn.queries.shared_sql import FILE_GRAPH, LINES
from tricorn.sources import edge_files
from tricorn.sources.tables import load_table, save_table


def _restore_edge_files(spark: SparkSession, input_dir: str) -> str:
    path = new_scratch_path(spark)
    edge_files.restore_text_files(load_table(spark, input_dir, "edge_lines"), path)
    return path


def edge_files_to_total_triangles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the triangles in the edge files, quarantining invalid lines."""
    quarantine_path = new_output_path(spark, "quarantine")
    return jobs.count_triangles(
        spark, _restore_edge_files(spark, input_dir), quarantine_path
    )


EDGE_FILES_TO_TOTAL_TRIANGLES_SQL = f"""WITH {FILE_GRAPH}
SELECT count(*) AS triangles,
       (SELECT count(*) FROM edge_lines) - (SELECT count(*) FROM good) AS bad_lines
FROM triples"""


def edge_files_to_graph_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the edge files as node and relationship tables, and return their union."""
    output_path = new_output_path(spark, "graph_store")
    jobs.export_graph(spark, _restore_edge_files(spark, input_dir), output_path)
    nodes, relationships = jobs.read_export(spark, output_path)
    return union_by_name(
        nodes.selectExpr("'node' AS kind", "*"),
        relationships.selectExpr("'relationship' AS kind", "*"),
    )


EDGE_FILES_TO_GRAPH_STORE_SQL = f"""WITH {LINES}
SELECT 'node' AS kind, src AS id, count(*) AS degree FROM good GROUP BY src
UNION ALL BY NAME
SELECT 'relationship' AS kind, src, dst, 'FriendsWith' AS rel_type
FROM good WHERE dst IN (SELECT src FROM good)"""


def edge_files_to_triangle_subgraphs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the triangle subgraph of the apex with the lowest id in the edge files."""
    output_path = new_output_path(spark, "triangle_subgraphs")
    return jobs.export_subgraphs(
        spark, _restore_edge_files(spark, input_dir), output_path, n=1
    )


EDGE_FILES_TO_TRIANGLE_SUBGRAPHS_SQL = f"""WITH {FILE_GRAPH}
SELECT *, 'FriendsWith' AS rel_type FROM subgraph_edges
WHERE apex = (SELECT min(apex) FROM triangles)"""


def read_edge_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the valid lines of the edge files into a typed table."""
    output_path = new_output_path(spark, "edge_list")
    edge_files_path = _restore_edge_files(spark, input_dir)
    edges = edge_files.read_edge_list(
        spark, edge_files_path, quarantine=f"{output_path}/quarantine"
    )
    return save_table(edges, f"{output_path}/edges")


READ_EDGE_LIST_SQL = f"WITH {LINES} SELECT * FROM good"


def edge_file_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each file's valid lines, and its invalid lines by rejection reason."""
    return edge_files.count_lines_by_verdict(load_table(spark, input_dir, "edge_lines"))


EDGE_FILE_FAULTS_SQL = f"""WITH {LINES}
SELECT file_name,
       CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'good'
            WHEN replace(replace(line_text, ' ', ''), chr(9), '') = '' THEN 'blank'
            WHEN starts_with(line_text, '#') THEN 'comment'
            WHEN NOT contains(line_text, chr(9)) THEN 'missing_field'
            WHEN integers THEN 'out_of_range'
            ELSE 'not_integer' END AS verdict,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM lines GROUP BY ALL"""
