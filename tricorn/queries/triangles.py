"""Queries that list, count and export the triangles of the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs.triangle_tables import publish_triangle_tables
from tricorn.operators import subgraphs, triangles
from tricorn.plans.storage import new_output_path
from tricorn.queries.shared_sql import GRAPH
from tricorn.sources.tables import friendship_graph, load_table, save_table


def total_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles exactly."""
    return triangles.total_triangles(friendship_graph(spark, data_dir))


TOTAL_TRIANGLES_SQL = f"WITH {GRAPH} SELECT count(*) AS triangles FROM triples"


def wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wedges (candidate triangles): all pairs of each node's higher-ranked neighbours."""
    return triangles.wedges(friendship_graph(spark, data_dir))


WEDGES_SQL = f"WITH {GRAPH} SELECT * FROM wedges"


def wedge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wedge apexes by endpoint pair, whether or not the pair is an edge."""
    return triangles.wedge_groups(friendship_graph(spark, data_dir))


WEDGE_GROUPS_SQL = f"""WITH {GRAPH}
SELECT v, w, list(apex ORDER BY apex) AS apexes FROM wedges GROUP BY v, w"""


def closing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the apexes of the triangles that each edge closes."""
    return triangles.closing_edges(friendship_graph(spark, data_dir))


CLOSING_EDGES_SQL = f"""WITH {GRAPH}
SELECT v, w, list(apex ORDER BY apex) AS apexes FROM triangles GROUP BY v, w"""


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each triangle once, with its nodes in degree order."""
    return triangles.triangles(friendship_graph(spark, data_dir))


LIST_TRIANGLES_SQL = f"WITH {GRAPH} SELECT * FROM triangles"


def triangles_by_apex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by apex, the lowest-ranked node of each triangle."""
    return triangles.triangles_by_apex(friendship_graph(spark, data_dir))


TRIANGLES_BY_APEX_SQL = f"""WITH {GRAPH}
SELECT apex, degree AS apex_degree, count(*) AS triangles
FROM triangles JOIN nodes ON id = apex GROUP BY ALL"""


def apex_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges among each apex's higher-ranked neighbours."""
    return subgraphs.apex_subgraphs(friendship_graph(spark, data_dir))


APEX_SUBGRAPHS_SQL = f"""WITH {GRAPH}
SELECT apex, list(struct_pack(v, w) ORDER BY v, w) AS rim FROM triangles GROUP BY apex"""


def take_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraphs of the five apexes with the smallest ids, for inspection."""
    return subgraphs.take_subgraphs(friendship_graph(spark, data_dir), n=5)


TAKE_SUBGRAPHS_SQL = f"{APEX_SUBGRAPHS_SQL} ORDER BY apex LIMIT 5"


def subgraph_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subgraphs of all apexes as rim and spoke relationships."""
    triangles_df = triangles.triangles(friendship_graph(spark, data_dir))
    path = new_output_path(spark, "subgraph_relationships")
    return save_table(subgraphs.subgraph_relationships(triangles_df), path)


SUBGRAPH_RELATIONSHIPS_SQL = (
    f"WITH {GRAPH} SELECT *, 'FriendsWith' AS rel_type FROM subgraph_edges"
)


def fake_account_ego_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ego network of each account flagged as fake in a review."""
    fake_accounts = load_table(spark, data_dir, "account_reviews").where("is_fake")
    ego_edges = subgraphs.ego_relationships(
        friendship_graph(spark, data_dir), fake_accounts.selectExpr("account_id AS id")
    )
    return save_table(ego_edges, new_output_path(spark, "fake_account_egos"))


FAKE_ACCOUNT_EGO_EXPORT_SQL = f"""WITH {GRAPH}
SELECT *, 'FriendsWith' AS rel_type
FROM (SELECT src AS ego, src, dst, 'spoke' AS kind FROM arcs
      UNION ALL SELECT id, src, dst, 'rim' FROM corners)
WHERE ego IN (SELECT account_id FROM account_reviews WHERE is_fake)"""


def resumable_triangle_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish nodes, oriented edges, triangles and apex totals, and return per-table counts."""
    raw_edges = load_table(spark, data_dir, "friendships")
    return publish_triangle_tables(raw_edges, new_output_path(spark, "triangle_tables"))


RESUMABLE_TRIANGLE_TABLES_SQL = f"""WITH {GRAPH}
SELECT 'nodes' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_first FROM nodes
UNION ALL SELECT 'oriented_edges', count(*), count(DISTINCT src) FROM upward
UNION ALL SELECT 'triangles', count(*), count(DISTINCT apex) FROM triangles
UNION ALL SELECT 'apex_totals', count(DISTINCT apex), count(DISTINCT apex) FROM triangles"""


def wedge_workload_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast triangle counting cost: wedge count and highest-fanout node per node ordering."""
    return triangles.wedge_workload(friendship_graph(spark, data_dir))


WEDGE_WORKLOAD_FORECAST_SQL = f"""WITH {GRAPH},
fanouts AS (SELECT 'none' AS node_order, src, count(*) AS f FROM arcs GROUP BY src
            UNION ALL SELECT 'id', src, count(*) FROM edges GROUP BY src
            UNION ALL SELECT 'degree', src, count(*) FROM upward GROUP BY src)
SELECT node_order, coalesce(sum(f * (f - 1) // 2), 0)::BIGINT AS wedges,
       coalesce(max(f), 0) AS max_fanout, first(src ORDER BY f DESC, src) AS busiest_node
FROM (VALUES ('none'), ('id'), ('degree')) t(node_order) LEFT JOIN fanouts USING (node_order)
GROUP BY node_order"""


def renumber_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous node ids in degree order, and write the mapping and renumbered edges."""
    graph = friendship_graph(spark, data_dir)
    output_dir = new_output_path(spark, "renumbered")
    mapping = save_table(triangles.degree_ranks(graph), f"{output_dir}/mapping")
    save_table(triangles.renumbered_edges(graph, mapping), f"{output_dir}/edges")
    return mapping


RENUMBER_BY_DEGREE_SQL = (
    f"WITH {GRAPH} SELECT id, degree, place - 1 AS new_id FROM ranks"
)
