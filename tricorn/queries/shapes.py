"""Queries on cliques and other small graph motifs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators import cliques, motifs
from tricorn.queries.shared_sql import GRAPH
from tricorn.sources.tables import friendship_graph, load_table

CLIQUES = f"""RECURSIVE {GRAPH},
friends AS (SELECT src AS id, list(dst) AS ids FROM upward GROUP BY src),
cliques(members, options) AS (
  SELECT [id], ids FROM friends
  UNION ALL
  SELECT list_append(members, pick), list_intersect(options, coalesce(ids, []))
  FROM (SELECT *, unnest(options) AS pick FROM cliques) LEFT JOIN friends ON id = pick)"""


def clique_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of k-cliques for k from 3 to 6."""
    return cliques.clique_census(friendship_graph(spark, data_dir), k=6)


CLIQUE_CENSUS_SQL = f"""WITH {CLIQUES}
SELECT size::INT AS clique_size, count(members) AS cliques
FROM range(3, 7) t(size) LEFT JOIN cliques ON len(members) = size GROUP BY size"""


def four_cliques_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's 4-clique count and higher-order clustering coefficient."""
    return cliques.four_cliques_by_node(friendship_graph(spark, data_dir))


FOUR_CLIQUES_BY_NODE_SQL = f"""WITH {CLIQUES},
quads AS (SELECT unnest(members) AS member FROM cliques WHERE len(members) = 4)
SELECT id, degree, triangles, count(member) AS four_cliques,
       3 * count(member) / greatest((degree - 2) * triangles, 1) AS higher_clustering
FROM node_triangles LEFT JOIN quads ON member = id
WHERE triangles > 0 GROUP BY id, degree, triangles"""


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the maximal cliques with at least three nodes."""
    return cliques.maximal_cliques(friendship_graph(spark, data_dir))


MAXIMAL_CLIQUES_SQL = f"""WITH {CLIQUES}
SELECT list_sort(members) AS members, len(members)::INT AS clique_size
FROM (SELECT members FROM cliques WHERE len(members) >= 3
      EXCEPT SELECT list_filter(members, lambda member: member <> left_out)
             FROM (SELECT members, unnest(members) AS left_out FROM cliques))"""


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by the direction pattern of their edges."""
    return motifs.directed_triangle_census(load_table(spark, data_dir, "friendships"))


DIRECTED_TRIANGLE_CENSUS_SQL = f"""WITH {GRAPH},
one_way AS (SELECT src AS tail, dst AS head FROM friendships
            EXCEPT SELECT dst, src FROM friendships),
counted AS (SELECT count(tail) AS n, count(DISTINCT tail) AS tails, count(DISTINCT head) AS heads
            FROM corners LEFT JOIN one_way ON src = least(tail, head) AND dst = greatest(tail, head)
            GROUP BY list_sort([id, src, dst]))
SELECT kind, count(counted.n) AS triangles
FROM (VALUES ('cycle', 3, 3, 3), ('transitive', 3, 2, 2), ('mutual_out', 2, 1, 2),
             ('mutual_in', 2, 2, 1), ('mutual_through', 2, 2, 2), ('two_mutual', 1, 1, 1),
             ('three_mutual', 0, 0, 0)) t(kind, n, tails, heads)
     LEFT JOIN counted USING (n, tails, heads)
GROUP BY kind"""


def four_node_motif_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the node sets that form each of the six connected four-node motifs."""
    return motifs.four_node_motif_census(friendship_graph(spark, data_dir))
