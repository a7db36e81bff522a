"""Cohesion metrics for the friendship graph and its nodes, edges and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators import areas, clustering, ties
from tricorn.plans.storage import new_output_path
from tricorn.queries.shared_sql import GRAPH
from tricorn.sources.graph_store import FRIENDS_WITH
from tricorn.sources.tables import friendship_graph, load_table, save_table


def graph_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the graph's size, triangle count, transitivity and mean clustering coefficient."""
    return clustering.graph_summary(friendship_graph(spark, input_dir))


GRAPH_SUMMARY_SQL = f"""WITH {GRAPH}
SELECT count(*) AS nodes, (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM triples) AS triangles, coalesce(max(degree), 0) AS max_degree,
       coalesce(sum(paths), 0)::BIGINT AS two_paths,
       coalesce(sum(closed) / nullif(sum(paths), 0), 0) AS transitivity,
       coalesce(avg(closed / greatest(paths, 1)), 0) AS mean_clustering
FROM (SELECT degree, triangles AS closed, degree * (degree - 1) // 2 AS paths
      FROM node_triangles)"""


def local_clustering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient."""
    return clustering.local_clustering(friendship_graph(spark, input_dir))


LOCAL_CLUSTERING_SQL = f"""WITH {GRAPH}
SELECT *, 2 * triangles / greatest(degree * (degree - 1), 1) AS clustering FROM node_triangles"""


def clustering_by_degree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the degree distribution and the mean clustering coefficient per degree."""
    return clustering.clustering_by_degree(friendship_graph(spark, input_dir))


CLUSTERING_BY_DEGREE_SQL = f"""WITH {GRAPH}
SELECT degree, count(*) AS nodes,
       (SELECT avg((nodes.degree >= t.degree)::INT) FROM nodes) AS share_at_least,
       sum(triangles)::BIGINT AS corners,
       avg(2 * triangles / greatest(degree * (degree - 1), 1)) AS mean_clustering
FROM node_triangles t GROUP BY degree"""


def ego_network_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each ego network's internal and outgoing edge counts and brokerage metrics."""
    return clustering.ego_network_profile(friendship_graph(spark, input_dir))


EGO_NETWORK_PROFILE_SQL = f"""WITH {GRAPH},
detours AS (SELECT src AS low, dst AS high, sum(1 / degree) AS s
            FROM corners JOIN nodes USING (id) GROUP BY ALL)
SELECT ego.id, ego.degree, ego.triangles AS inner_edges,
       (sum(friend.degree) - ego.degree - 2 * ego.triangles)::BIGINT AS outward_edges,
       ego.degree - 2 * ego.triangles / ego.degree AS effective_size,
       sum(pow((1 + coalesce(s, 0)) / ego.degree, 2)) AS network_constraint
FROM node_triangles ego JOIN arcs ON src = ego.id JOIN nodes friend ON friend.id = dst
     LEFT JOIN detours ON low = least(src, dst) AND high = greatest(src, dst)
GROUP BY ego.id, ego.degree, ego.triangles"""


def edge_support(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each edge's support (triangle count) and its endpoints' neighborhood overlap."""
    return ties.edge_support(friendship_graph(spark, input_dir))


EDGE_SUPPORT_SQL = f"""WITH {GRAPH}
SELECT src, dst, support, support / greatest(src_degree + dst_degree - 2 - support, 1) AS overlap
FROM ties"""


def degree_assortativity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute degree assortativity for all edges and for those inside and outside triangles."""
    return ties.degree_assortativity(friendship_graph(spark, input_dir))


DEGREE_ASSORTATIVITY_SQL = f"""WITH {GRAPH},
ends AS (SELECT unnest(['all', IF(support > 0, 'in_triangle', 'no_triangle')]) AS edge_set, x, y
         FROM (SELECT support, src_degree AS x, dst_degree AS y FROM ties
               UNION ALL SELECT support, dst_degree, src_degree FROM ties))
SELECT edge_set, count(x) // 2 AS edges, IF(min(x) < max(x), corr(x, y), NULL) AS assortativity
FROM (VALUES ('all'), ('in_triangle'), ('no_triangle')) t(edge_set) LEFT JOIN ends USING (edge_set)
GROUP BY edge_set"""


def triangle_backbone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sparsify the graph to each node's highest-support edges and export them as relationships."""
    backbone = ties.triangle_backbone(friendship_graph(spark, input_dir))
    relationships = backbone.selectExpr("*", f"'{FRIENDS_WITH}' AS rel_type")
    return save_table(relationships, new_output_path(spark, "backbone")).drop(
        "rel_type"
    )


TRIANGLE_BACKBONE_SQL = f"""WITH {GRAPH},
offers AS (SELECT src, dst, support, src AS picker, dst AS other, src_degree AS degree FROM ties
           UNION ALL SELECT src, dst, support, dst, src, dst_degree FROM ties),
picks AS (SELECT * FROM offers WHERE support > 0
          QUALIFY row_number() OVER (PARTITION BY picker ORDER BY support DESC, other)
                  <= ceil(sqrt(degree)))
SELECT src, dst, support, count(*)::INT AS picked_by FROM picks GROUP BY ALL"""


def area_cohesion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the edges and triangles within each home area and those crossing its boundary."""
    accounts = load_table(spark, input_dir, "accounts")
    return areas.area_cohesion(friendship_graph(spark, input_dir), accounts)


AREA_COHESION_SQL = f"""WITH {GRAPH},
shapes AS (SELECT [id] AS ids FROM nodes UNION ALL SELECT [src, dst] FROM edges
           UNION ALL SELECT [a, b, c] FROM triples),
touched AS (SELECT home_area, len(ids) AS size, count(*) AS inside
            FROM (SELECT ids, unnest(ids) AS account_id FROM shapes)
                 JOIN accounts USING (account_id)
            WHERE home_area IS NOT NULL GROUP BY home_area, ids)
SELECT home_area, count(*) FILTER (size = 1) AS nodes,
       count(*) FILTER (size = 2 AND inside = 2) AS inner_edges,
       count(*) FILTER (size = 2 AND inside < 2) AS cut_edges,
       count(*) FILTER (size = 3 AND inside = 3) AS inner_triangles,
       count(*) FILTER (size = 3 AND inside < 3) AS cut_triangles,
       avg((inside = 3)::INT) FILTER (size = 3) AS cohesion
FROM touched GROUP BY home_area"""


def top_triangle_accounts_by_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten accounts by triangle count in each home area."""
    accounts = load_table(spark, input_dir, "accounts")
    return areas.top_accounts_by_area(
        friendship_graph(spark, input_dir), accounts, top=10
    )


TOP_TRIANGLE_ACCOUNTS_BY_AREA_SQL = f"""WITH {GRAPH}
SELECT home_area,
       row_number() OVER (PARTITION BY home_area ORDER BY triangles DESC, id)::INT AS place,
       account_id, handle, triangles
FROM node_triangles JOIN accounts ON account_id = id
WHERE home_area IS NOT NULL AND triangles > 0 QUALIFY place <= 10"""
