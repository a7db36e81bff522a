"""Table readers and writers. Each input is a ``NAME.parquet`` dataset in one data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession

from tricorn.graph import Graph

log = logging.getLogger(__name__)

# The columns that the jobs read. Explicit schemas avoid inference from the Parquet footers.
SCHEMAS = {
    "friendships": "src BIGINT, dst BIGINT",
    "edge_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "friend_events": (
        "event_id BIGINT, src BIGINT, dst BIGINT, event_type STRING, "
        "event_time TIMESTAMP, logged_at TIMESTAMP"
    ),
    "friend_requests": (
        "request_id BIGINT, sender BIGINT, receiver BIGINT, sent_at TIMESTAMP, accepted BOOLEAN"
    ),
    "accounts": "account_id BIGINT, handle STRING, home_area STRING, joined_at TIMESTAMP",
    "account_reviews": (
        "review_id BIGINT, account_id BIGINT, is_fake BOOLEAN, reviewed_at TIMESTAMP"
    ),
    "stored_links": "link_id BIGINT, src BIGINT, dst BIGINT, rel_type STRING, loaded_at TIMESTAMP",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def friendship_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a simple undirected graph from the ``friendships`` table."""
    return Graph.from_rows(load_table(spark, data_dir, "friendships"))


def save_table(
    df: DataFrame, path: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` exists."""
    df.write.save(path, format, **options)
    return df.sparkSession.read.load(path, format, df.schema, **options)


def save_report(report: DataFrame, path: str) -> Row:
    """Write a one-row report as a new table, log it and return the row."""
    row = save_table(report, path).first()
    log.info("%s: %s", path, row.asDict())
    return row
