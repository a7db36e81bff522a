"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from tricorn.operators.cleaning import add_reverse_edges
from tricorn.operators.kernels import local_stars
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import hot_keys, lookup, spread
from tricorn.plans.storage import MaterializedTable, materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> MaterializedTable:
    """Return ``id, root`` for each endpoint of the ``src, dst`` links.

    ``root`` is an arbitrary representative node of the component.

    In each iteration, every task finds the components of its local links and picks a root for
    each. A node seen by several tasks links their roots, and the next iteration runs on only those
    links. It co-locates each node's links and picks roots with a newly salted hash, eliminating a
    constant fraction of the nodes in expectation. The iteration count is therefore logarithmic in
    the node count, regardless of path length (Bögeholz, Brand and Todor, Randomised Contraction,
    2020).
    """
    steps: list[MaterializedTable] = []
    links = links.select("src", "dst")
    while True:
        kernel = partial(local_stars, salt=len(steps), max_links=2 * links_per_task)
        # Sort so that a retried task builds the same chunks and picks the same roots.
        local_roots = links.sortWithinPartitions("src", "dst").mapInArrow(
            kernel, "id LONG, root LONG"
        )
        # A node has one row per chunk it appears in, regardless of its degree.
        candidate_roots = local_roots.selectExpr(
            "id", "root AS claim", "min(root) OVER (PARTITION BY id) AS root"
        )
        step = materialize(
            candidate_roots.distinct(), disputed="count_if(claim != root)"
        )
        steps.append(step)
        if not step.stats["disputed"]:
            break
        root_conflicts = step.df.where("claim != root").selectExpr(
            "claim AS src", "root AS dst"
        )
        links = add_reverse_edges(root_conflicts.distinct())
        num_partitions = math.ceil(2 * step.stats["disputed"] / links_per_task)
        links = spread(
            links,
            "src",
            hot_keys(links, "src") if num_partitions > 1 else {},
            num_partitions,
        )

    labels = steps.pop().select("id", "root")
    for step in reversed(steps):
        step_labels = step.df.where("claim = root").select("id", "root")
        merged = lookup(
            step_labels, labels.select("id AS root", "root AS final"), "root", "left"
        )
        labels = materialize(merged.selectExpr("id", "coalesce(final, root) AS root"))
        step.release()
    return labels


def label_components(links: DataFrame) -> MaterializedTable:
    """Return ``id, component``, labelling each component with its lowest node id."""
    labels = connected_components(links)
    component_ids = materialize(aggregate(labels.df, ["root"], component="min(id)"))
    return labels.derive(
        lookup(labels.df, component_ids, "root").select("id", "component")
    )
