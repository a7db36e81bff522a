"""Node and relationship tables for a graph database's bulk loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.operators.degrees import drop_null_endpoints, node_degrees
from tricorn.plans.skew import lookup
from tricorn.plans.storage import materialize

FRIENDS_WITH = "FriendsWith"
NODE_SCHEMA = "id BIGINT, degree BIGINT"
RELATIONSHIP_SCHEMA = "src BIGINT, dst BIGINT, rel_type STRING"


def relationships(rows: DataFrame, rel_type: str = FRIENDS_WITH) -> DataFrame:
    """Return ``src, dst, rel_type`` for each row whose ``dst`` is also a source node."""
    edges = drop_null_endpoints(rows)
    source_nodes = materialize(edges.selectExpr("src AS dst").distinct())
    matched_edges = lookup(edges, source_nodes, "dst", "left_semi")
    return matched_edges.select("src", "dst", F.lit(rel_type).alias("rel_type"))


def write_nodes(
    rows: DataFrame, path: str, format: str = "parquet", **options: str
) -> None:
    """Write ``id, degree`` for each source node in the edge rows. Fails if ``path`` exists."""
    node_degrees(rows).write.format(format).options(**options).save(path)


def write_relationships(
    rows: DataFrame,
    path: str,
    rel_type: str = FRIENDS_WITH,
    format: str = "parquet",
    **options: str,
) -> None:
    """Write the ``relationships`` of the edge rows. Fails if ``path`` exists."""
    relationships(rows, rel_type).write.format(format).options(**options).save(path)
