"""Link prediction queries on the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators import neighbors, suggestions
from tricorn.queries.shared_sql import GRAPH
from tricorn.sources.tables import friendship_graph, load_table


def request_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each friend request by common neighbours, Jaccard similarity and Adamic-Adar."""
    requests = load_table(spark, data_dir, "friend_requests")
    scored = neighbors.add_link_prediction_scores(
        friendship_graph(spark, data_dir), requests, "sender", "receiver"
    )
    return scored.select(
        "request_id", "already_friends", "common_neighbors", "jaccard", "adamic_adar"
    )


REQUEST_PAIR_SCORES_SQL = f"""WITH {GRAPH},
asked AS (SELECT * FROM friend_requests WHERE sender <> receiver),
shared AS (SELECT request_id, count(*) AS n, sum(1 / ln(degree)) AS rarity
           FROM asked JOIN arcs x ON x.src = sender
                      JOIN arcs y ON y.src = receiver AND y.dst = x.dst
                      JOIN nodes ON id = x.dst GROUP BY request_id)
SELECT request_id, src IS NOT NULL AS already_friends, coalesce(n, 0) AS common_neighbors,
       coalesce(n / (s.degree + r.degree - n), 0) AS jaccard, coalesce(rarity, 0) AS adamic_adar
FROM asked LEFT JOIN shared USING (request_id) LEFT JOIN arcs ON src = sender AND dst = receiver
     LEFT JOIN nodes s ON s.id = sender LEFT JOIN nodes r ON r.id = receiver"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five non-neighbours of each node, ranked by mutual friend count."""
    return suggestions.friend_suggestions(friendship_graph(spark, data_dir), top=5)


FRIEND_SUGGESTIONS_SQL = f"""WITH {GRAPH},
shared AS (SELECT x.dst AS id, y.dst AS candidate, count(*) AS mutual_friends
           FROM arcs x JOIN arcs y ON x.src = y.src AND x.dst <> y.dst
           GROUP BY ALL HAVING count(*) >= 2)
SELECT id,
       row_number() OVER (PARTITION BY id ORDER BY mutual_friends DESC, candidate)::INT AS place,
       candidate, mutual_friends
FROM shared ANTI JOIN arcs ON src = id AND dst = candidate QUALIFY place <= 5"""
