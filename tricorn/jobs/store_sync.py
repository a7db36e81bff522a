"""Synchronize the friendships in a loaded graph store with the current edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators.cleaning import to_undirected
from tricorn.plans.rows import aggregate, add_row_index, union_by_name
from tricorn.plans.skew import lookup, task_count
from tricorn.plans.storage import materialize
from tricorn.sources.graph_store import FRIENDS_WITH
from tricorn.sources.tables import SCHEMAS
from tricorn.sources.versioned import VersionedTable

MAX_ID = 2**63 - 1


def link_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table of directed relationships, keyed by ``link_id``."""
    return VersionedTable(spark, path, SCHEMAS["stored_links"], key=["link_id"])


def sync_friendships(raw_edges: DataFrame, target: VersionedTable) -> DataFrame:
    """Update ``target`` to contain each edge in ``raw_edges`` exactly once in each direction.

    Returns ``src, dst, outcome, stored_copies, kept_link_id`` for each source or target pair.
    Deduplication keeps the lowest id, and other relationship types are unchanged. All changes
    are committed atomically as one table version, so an interrupted run has no effect.
    """
    links = target.read()
    friendships = links.where(f"rel_type = '{FRIENDS_WITH}'")
    # Map-side aggregation barely reduces the rows, so repartition first to bound the task size.
    num_partitions = task_count(
        raw_edges.sparkSession, 2 * raw_edges.count() + target.written_keys().count()
    )
    combined = union_by_name(
        friendships,
        to_undirected(raw_edges, tasks=num_partitions).selectExpr(
            "*", "true AS wanted"
        ),
    )
    pairs = aggregate(
        combined.repartition(num_partitions, "src", "dst"),
        ["src", "dst"],
        wanted="count(wanted) > 0",
        stored_copies="count(link_id)",
        lowest_id="min(link_id)",
    )
    outcome_sql = """CASE WHEN NOT wanted THEN 'delete' WHEN stored_copies = 0 THEN 'insert'
                      WHEN stored_copies = 1 THEN 'keep' ELSE 'dedupe' END AS outcome"""
    plan = materialize(
        pairs.selectExpr(
            "src",
            "dst",
            outcome_sql,
            "stored_copies",
            "IF(wanted, lowest_id, NULL) AS kept_link_id",
        ),
        inserts="count_if(outcome = 'insert')",
        changes="count_if(outcome != 'keep')",
    )
    if plan.stats["changes"]:
        delete_candidates = lookup(
            friendships, plan.where("outcome IN ('delete', 'dedupe')"), ["src", "dst"]
        )
        changes = delete_candidates.where("link_id IS DISTINCT FROM kept_link_id")
        if plan.stats["inserts"]:
            missing = add_row_index(
                plan.df.where("outcome = 'insert'"), ["src", "dst"], "position"
            )
            first_id = _find_free_id_range_start(links, plan.stats["inserts"])
            inserts = missing.selectExpr(
                "*",
                f"{first_id}L + position AS link_id",
                f"'{FRIENDS_WITH}' AS rel_type",
                "current_timestamp() AS loaded_at",
            )
            changes = union_by_name(changes, inserts)
        target.upsert(
            changes, (target.latest_version() or 0) + 1, "outcome != 'insert'"
        )
    return plan.df


def _find_free_id_range_start(links: DataFrame, num_ids: int) -> int:
    """Return the first of ``num_ids`` consecutive unused ids, after the highest id if they fit."""
    max_link_id = links.selectExpr("coalesce(max(link_id), -1)").first()[0]
    if max_link_id + num_ids <= MAX_ID:
        return max_link_id + 1
    used_blocks = (
        links.where("link_id >= 0")
        .selectExpr(f"link_id div {num_ids} AS block")
        .distinct()
    )
    free_blocks = (
        used_blocks.where("block > 0")
        .selectExpr("block - 1 AS block")
        .join(used_blocks, "block", "left_anti")
    )
    return free_blocks.selectExpr("min(block)").first()[0] * num_ids
