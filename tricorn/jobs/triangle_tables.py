"""A restartable job that runs the full triangle count and publishes each stage as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tricorn.functions.pairs import ordered_pair
from tricorn.graph import Graph
from tricorn.operators.triangles import triangles, triangles_by_apex
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.storage import materialize
from tricorn.sources.versioned import VersionedTable

SCHEMAS = {
    "nodes": "id BIGINT, degree BIGINT",
    "oriented_edges": "src BIGINT, dst BIGINT",
    "triangles": "apex BIGINT, v BIGINT, w BIGINT",
    "apex_totals": "apex BIGINT, triangles BIGINT",
}
STAGES: dict[str, Callable[[Graph], DataFrame]] = {
    "nodes": lambda graph: graph.nodes.df,
    "oriented_edges": lambda graph: graph.adjacency.df.selectExpr(
        "id AS src", "explode(higher) AS dst"
    ),
    "triangles": triangles,
    "apex_totals": triangles_by_apex,
}


def open_tables(spark: SparkSession, output_path: str) -> dict[str, VersionedTable]:
    """Return the job's four tables under ``output_path``, keyed by name."""
    return {
        name: VersionedTable(spark, f"{output_path}/{name}", ddl)
        for name, ddl in SCHEMAS.items()
    }


def publish_triangle_tables(
    raw_edges: DataFrame, output_path: str, run: int = 0
) -> DataFrame:
    """Publish the four tables and return ``table_name, row_count, distinct_first`` for each.

    Rerunning with the same ``run`` resumes from the completed tables and ignores partial
    writes. Use a higher ``run`` to publish new versions for new input.
    ``apex_totals`` is published only if it sums to the number of triangles.
    """
    tables = open_tables(raw_edges.sparkSession, output_path)
    pending = [name for name, table in tables.items() if not table.has(run)]
    if pending:
        graph = Graph.from_rows(raw_edges)
        if "nodes" not in pending:
            published_edges = (
                tables["oriented_edges"].read().selectExpr(*ordered_pair())
            )
            edges = graph.edges if "oriented_edges" in pending else published_edges
            graph = Graph(edges, materialize(tables["nodes"].read()))
        for name in pending:
            result = STAGES[name](graph)
            if name == "apex_totals":
                result = materialize(result).df
                _validate_triangle_total(result, tables["triangles"].read())
            tables[name].replace(result, run)
        graph.release()
    if "apex_totals" not in pending:
        _validate_triangle_total(
            tables["apex_totals"].read(), tables["triangles"].read()
        )
    return union_by_name(
        *(_compute_table_stats(name, table.read()) for name, table in tables.items())
    )


def _validate_triangle_total(apex_totals: DataFrame, triangles_df: DataFrame) -> None:
    total = apex_totals.selectExpr("coalesce(sum(triangles), 0)").first()[0]
    if (row_count := triangles_df.count()) != total:
        raise RuntimeError(
            f"apex_totals sums to {total}, but triangles has {row_count} rows."
        )


def _compute_table_stats(name: str, df: DataFrame) -> DataFrame:
    return aggregate(df, df.columns[:1], n="count(*)").selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(n), 0) AS row_count",
        "count(*) AS distinct_first",
    )
