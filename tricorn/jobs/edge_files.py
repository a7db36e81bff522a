"""Batch jobs that read edge files to count triangles or export tables for a graph database."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tricorn.graph import Graph
from tricorn.operators.subgraphs import (
    first_apexes,
    subgraph_nodes,
    subgraph_relationships,
)
from tricorn.operators.triangles import total_triangles, triangles
from tricorn.plans.storage import (
    SUCCESS_MARKER_OPTION,
    is_complete,
    list_folder,
    materialize,
)
from tricorn.sources import edge_files
from tricorn.sources.graph_store import (
    NODE_SCHEMA,
    RELATIONSHIP_SCHEMA,
    write_nodes,
    write_relationships,
)
from tricorn.sources.tables import save_table

EXPORT_DIR_PATTERN = re.compile(r"export-(\d+)")
EXPORT_OPTIONS = {"header": "true", SUCCESS_MARKER_OPTION: "true"}


def count_triangles(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Print the exact triangle count for the edge files and return ``triangles, bad_lines``.

    An invalid line fails the job unless ``quarantine`` names a new directory for such lines.
    """
    lines = edge_files.read_lines(spark, path, strict=quarantine is None)
    if quarantine is None:
        edges = edge_files.extract_edges_strict(lines)
        bad_line_count = 0
    else:
        edges, bad_line_count = edge_files.extract_edges_lenient(lines, quarantine)
    total = materialize(total_triangles(Graph.from_rows(edges)), value="max(triangles)")
    print(total.stats["value"])
    return total.df.selectExpr("triangles", f"{bad_line_count}L AS bad_lines")


def export_graph(
    spark: SparkSession,
    path: str,
    output: str,
    overwrite: bool = False,
    format: str = "parquet",
) -> str:
    """Export ``nodes``, ``relationships`` and ``quarantine`` and return the export directory.

    Raises ``FileExistsError`` if ``output`` is not empty, unless ``overwrite`` is set. Overwriting
    writes a new numbered export, which becomes current once it is complete. Nothing is deleted,
    so readers still see the previous export after a failed run. ``format`` applies to nodes and
    relationships; CSV files include a header.
    """
    existing = list_folder(spark, output)
    if existing and not overwrite:
        raise FileExistsError(
            f"{output} exists already; pass overwrite to replace its export."
        )
    versions = [
        int(match[1])
        for name in existing
        if (match := EXPORT_DIR_PATTERN.fullmatch(name))
    ]
    export_dir = f"{output}/export-{max(versions, default=0) + 1:06d}"
    edges = edge_files.read_edge_list(
        spark, path, quarantine=f"{export_dir}/quarantine"
    )
    write_nodes(edges, f"{export_dir}/nodes", format, **EXPORT_OPTIONS)
    # Write relationships last: their success marker signals that the whole export is complete.
    write_relationships(
        edges, f"{export_dir}/relationships", format=format, **EXPORT_OPTIONS
    )
    return export_dir


def read_export(
    spark: SparkSession, output: str, format: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Read the node and relationship tables of the latest complete export under ``output``."""
    for name in reversed(list_folder(spark, output)):
        export_dir = f"{output}/{name}"
        if EXPORT_DIR_PATTERN.fullmatch(name) and is_complete(
            spark, f"{export_dir}/relationships"
        ):
            return (
                spark.read.load(
                    f"{export_dir}/nodes", format, NODE_SCHEMA, **EXPORT_OPTIONS
                ),
                spark.read.load(
                    f"{export_dir}/relationships",
                    format,
                    RELATIONSHIP_SCHEMA,
                    **EXPORT_OPTIONS,
                ),
            )
    raise FileNotFoundError(f"{output} holds no complete export.")


def export_subgraphs(
    spark: SparkSession, path: str, output: str, n: int = 1, format: str = "parquet"
) -> DataFrame:
    """Export the triangle subgraphs of the ``n`` lowest-id apexes and return their relationships.

    Creates new ``relationships``, ``nodes`` and ``quarantine`` directories under ``output``.
    """
    edges = edge_files.read_edge_list(spark, path, quarantine=f"{output}/quarantine")
    graph = Graph.from_rows(edges)
    relationships = subgraph_relationships(triangles(graph, first_apexes(graph, n)))
    saved_relationships = save_table(
        relationships, f"{output}/relationships", format, **EXPORT_OPTIONS
    )
    save_table(
        subgraph_nodes(graph, saved_relationships),
        f"{output}/nodes",
        format,
        **EXPORT_OPTIONS,
    )
    return saved_relationships
