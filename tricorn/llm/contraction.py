"""Connected components in pure SQL, for operators that must not run Python on the executors."""

from __future__ import annotations

from tricorn.operators.cleaning import add_reverse_edges, deduplicate_edges
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import lookup, task_count
from tricorn.plans.storage import MaterializedTable, materialize


def component_roots(edges: MaterializedTable) -> MaterializedTable:
    """Return ``id, root`` for each endpoint of the ``src, dst`` edges.

    ``root`` is an arbitrary representative of the node's connected component. Each contraction
    round relabels every node with the minimum-hash node within two hops, and keeps only edges
    between different labels. A star contracts in one round, and reseeding the hash each round
    shrinks any graph by a constant fraction in expectation.
    """
    num_partitions = task_count(edges.df.sparkSession, 4 * edges.rows)
    mappings: list[MaterializedTable] = []
    while edges.rows or not mappings:
        symmetric_edges = add_reverse_edges(edges.df)
        arcs = edges.derive(
            symmetric_edges.selectExpr("src", "explode(array(src, dst)) AS dst"),
            growth=4,
        )
        one_hop_labels = aggregate(
            arcs.df, ["src"], root=f"min_by(dst, xxhash64({len(mappings)}, dst))"
        )
        candidates = lookup(
            arcs, edges.derive(one_hop_labels.toDF("dst", "root"), growth=2), "dst"
        )
        labels = aggregate(
            candidates, ["src"], root=f"min_by(root, xxhash64({len(mappings)}, root))"
        )
        mappings.append(
            materialize(labels.toDF("id", "root").repartition(num_partitions))
        )
        for endpoint in ("src", "dst"):
            edges = edges.derive(
                lookup(edges, mappings[-1].keyed_as("id", endpoint), endpoint)
            )
        edges = materialize(
            deduplicate_edges(edges.df, "src_root", "dst_root").repartition(
                num_partitions
            )
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        relabeled = lookup(
            mapping, roots.select("id AS root", "root AS final"), "root", "left"
        )
        relabeled = relabeled.selectExpr("id", "coalesce(final, root) AS root")
        roots = materialize(relabeled.repartition(num_partitions))
    return roots
