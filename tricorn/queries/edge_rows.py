"""Queries that inspect, clean and export the raw ``friendships`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators import cleaning, degrees
from tricorn.plans.storage import new_output_path
from tricorn.queries.shared_sql import GRAPH
from tricorn.sources import edge_files, graph_store
from tricorn.sources.tables import load_table

ROWS = """
given AS (SELECT * FROM friendships WHERE src IS NOT NULL AND dst IS NOT NULL),
sources AS (SELECT src AS id, count(*) AS degree FROM given GROUP BY src),
tagged AS (SELECT src, s.degree AS src_degree, dst, d.degree AS dst_degree,
                  (s.degree, src) < (d.degree, dst) AS is_forward
           FROM given JOIN sources s ON s.id = src JOIN sources d ON d.id = dst)"""


def edge_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics that check each edge appears once in each direction."""
    return cleaning.audit_edges(load_table(spark, data_dir, "friendships"))


EDGE_LIST_AUDIT_SQL = """
WITH usable AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
pairs AS (SELECT count(*) AS ways FROM usable GROUP BY least(src, dst), greatest(src, dst)),
counts AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
         count(*) FILTER (src = dst) AS self_loop_rows,
         count(*) FILTER (src <> dst) - (SELECT count(*) FROM usable) AS repeated_rows,
         (SELECT count(*) FROM pairs WHERE ways = 1) AS one_way_edges,
         (SELECT count(*) FROM pairs WHERE ways = 2) AS two_way_edges,
         (SELECT count(*) FROM (SELECT dst FROM usable EXCEPT SELECT src FROM usable))
           AS target_only_nodes
  FROM friendships)
SELECT *, total_rows = 2 * two_way_edges AS is_clean FROM counts"""


def to_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write edge files with each edge once per direction, and read them back in strict mode."""
    path = new_output_path(spark, "undirected_edges")
    undirected_edges = cleaning.to_undirected(
        load_table(spark, data_dir, "friendships")
    )
    edge_files.write_edge_list(undirected_edges, path)
    return edge_files.read_edge_list(spark, path)


TO_UNDIRECTED_SQL = f"WITH {GRAPH} SELECT * FROM arcs"


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each source node as its row count."""
    return degrees.node_degrees(load_table(spark, data_dir, "friendships"))


NODE_DEGREES_SQL = f"WITH {ROWS} SELECT * FROM sources"


def edges_with_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge row with the degrees of both endpoints."""
    return degrees.edges_with_degrees(load_table(spark, data_dir, "friendships"))


EDGES_WITH_DEGREES_SQL = f"WITH {ROWS} SELECT * EXCLUDE (is_forward) FROM tagged"


def orient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows where ``src`` precedes ``dst`` in degree order."""
    return degrees.orient_edges(load_table(spark, data_dir, "friendships"))


ORIENT_EDGES_SQL = (
    f"WITH {ROWS} SELECT * EXCLUDE (is_forward) FROM tagged WHERE is_forward"
)


def higher_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the higher-ranked neighbours of each node that has at least two."""
    return degrees.higher_neighbors(
        load_table(spark, data_dir, "friendships"), min_size=2
    )


HIGHER_NEIGHBORS_SQL = f"""WITH {ROWS}
SELECT src AS apex, src_degree AS apex_degree, list(dst ORDER BY dst_degree, dst) AS neighbors
FROM tagged WHERE is_forward GROUP BY ALL HAVING count(*) >= 2"""


def tag_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each edge row as forward or backward in degree order."""
    return degrees.tag_edges(load_table(spark, data_dir, "friendships"))


TAG_EDGES_SQL = f"WITH {ROWS} SELECT * FROM tagged"


def write_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source nodes with their degrees, and read the table back."""
    path = new_output_path(spark, "nodes")
    graph_store.write_nodes(load_table(spark, data_dir, "friendships"), path)
    return spark.read.schema(graph_store.NODE_SCHEMA).parquet(path)


WRITE_NODES_SQL = NODE_DEGREES_SQL


def write_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a relationship for each row between two source nodes, and read the table back."""
    path = new_output_path(spark, "relationships")
    graph_store.write_relationships(load_table(spark, data_dir, "friendships"), path)
    return spark.read.schema(graph_store.RELATIONSHIP_SCHEMA).parquet(path)


WRITE_RELATIONSHIPS_SQL = (
    f"WITH {ROWS} SELECT src, dst, 'FriendsWith' AS rel_type FROM tagged"
)
