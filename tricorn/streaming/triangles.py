"""Triangle jobs on the change feed: running totals, new triangles and a bounded-sample estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.functions.numbers import uniform
from tricorn.functions.pairs import EDGE_COLUMNS, TRIANGLE_EDGES_SQL, ordered_pair
from tricorn.graph import Graph
from tricorn.jobs.live_graph import AdjacencyIndex, EdgeTable
from tricorn.operators.changes import added_friendships
from tricorn.operators.cleaning import deduplicate_edges
from tricorn.operators.counting import count_edges_and_triangles
from tricorn.operators.triangles import labelled_triangles
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import lookup, skew_inner_join
from tricorn.plans.storage import materialize
from tricorn.sources.versioned import VersionedTable, build_pruning_filter


class RunningTotals:
    """Maintains exact edge and triangle counts in ``totals``, updated after each batch.

    ``triangle_change`` is the difference from the initial graph.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = EdgeTable(spark, f"{path}/edges")
        self.index = AdjacencyIndex(spark, f"{path}/index")
        schema = "edges BIGINT, triangles BIGINT, triangle_change BIGINT"
        self.totals = VersionedTable(spark, f"{path}/totals", schema)

    def start(self, raw_edges: DataFrame) -> None:
        """Compute the initial totals from raw edges with a full count, unless they already exist."""
        if not self.totals.has(0):
            graph = Graph.from_rows(raw_edges)
            self.table.start(graph.edges.df)
            initial_totals = count_edges_and_triangles(
                graph.edges.df, graph
            ).selectExpr("*", "0 AS triangle_change")
            self.totals.replace(initial_totals, 0)
        self.index.start(self.table.edges())

    def apply(self, events: DataFrame, batch: int) -> None:
        """Update the totals with the batch's edge changes and the resulting triangle deltas."""
        edge_updates = self.table.decide(events, batch)
        triangle_deltas = self.table.triangle_changes(edge_updates, self.index, batch)
        combined = union_by_name(
            self.totals.read(before=batch),
            edge_updates.df.selectExpr("change AS edges"),
            triangle_deltas.selectExpr(
                "change AS triangles", "change AS triangle_change"
            ),
        )
        sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in combined.columns}
        self.totals.replace(aggregate(combined, [], **sum_exprs), batch)
        self.table.commit(edge_updates, batch)


class NewTriangles:
    """Appends each triangle to ``triangles`` in the batch whose additions complete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.edges = VersionedTable(
            spark, f"{path}/edges", "src BIGINT, dst BIGINT", order=EDGE_COLUMNS
        )
        self.index = AdjacencyIndex(spark, f"{path}/index")
        schema = "a BIGINT, b BIGINT, c BIGINT, new_edges INT"
        self.triangles = VersionedTable(spark, f"{path}/triangles", schema)

    def start(self, raw_edges: DataFrame) -> None:
        """Initialize the graph from raw edges without reporting its existing triangles."""
        self.edges.replace(deduplicate_edges(raw_edges), 0)
        self.index.start(self.edges.read())

    def apply(self, events: DataFrame, batch: int) -> None:
        """Add the batch's friendships; ``new_edges`` counts triangle edges not in the initial graph."""
        existing = self.edges.read(before=batch)
        added = materialize(deduplicate_edges(added_friendships(events)))
        duplicates = skew_inner_join(
            added,
            existing.where(build_pruning_filter(added, *EDGE_COLUMNS)),
            EDGE_COLUMNS,
        )
        inserted_edges = materialize(
            added.df.join(duplicates, EDGE_COLUMNS, "left_anti")
        )
        edge_changes = inserted_edges.select(*EDGE_COLUMNS, "1 AS change")
        new_triangles = self.index.triangle_changes(edge_changes, batch).drop("change")
        triangle_edges = materialize(new_triangles.selectExpr("*", TRIANGLE_EDGES_SQL))
        initial_edges = self.edges.read(before=1).where(
            build_pruning_filter(triangle_edges, *EDGE_COLUMNS)
        )
        old_edges = skew_inner_join(
            triangle_edges, initial_edges, EDGE_COLUMNS
        ).selectExpr("*", "true AS old")
        combined = union_by_name(triangle_edges.df, old_edges)
        self.triangles.append(
            aggregate(combined, new_triangles.columns, new_edges="3 - count(old)"),
            batch,
        )
        self.edges.append(inserted_edges.df, batch)


class TriangleEstimate:
    """Maintains a triangle count ``estimate`` for added friendships, sampling up to ``budget`` edges.

    Uses priority sampling (Ahmed et al., On Sampling from Massive Graph Streams, 2017). An edge's
    triangle count is bounded by its smaller endpoint degree, so its inclusion probability scales
    with that degree, and edges between hubs are always retained. Each triangle is weighted by its
    inverse inclusion probability. Each batch is processed in full before downsampling, and updates
    the estimate by the change in the sample's weighted triangle count; for a duplicate edge, the
    expected change is 0.

    An edge that is evicted before its endpoints become hubs cannot be recovered in a single pass.
    The estimate remains unbiased in that case, but can have high variance.
    """

    LEVELS_PER_DOUBLING = 8

    def __init__(
        self, spark: SparkSession, path: str, budget: int = 1_000_000, seed: int = 0
    ):
        self.budget, self.seed = budget, seed
        sample_schema = "src BIGINT, dst BIGINT, chance DOUBLE"
        self.sample = VersionedTable(spark, f"{path}/sample", sample_schema)
        estimate_schema = "estimate DOUBLE, running_sum DOUBLE, kept_edges BIGINT"
        self.estimate = VersionedTable(spark, f"{path}/estimate", estimate_schema)
        zero_exprs = ("0 AS estimate", "0 AS running_sum", "0 AS kept_edges")
        self.estimate.replace(
            spark.range(1, numPartitions=1).selectExpr(*zero_exprs), 0
        )

    def apply(self, events: DataFrame, batch: int) -> None:
        """Merge the batch into the sample, downsample to the budget and publish the estimate."""
        previous_sample = self.sample.read(before=batch)
        incoming = added_friendships(events).selectExpr(*ordered_pair(), "1D AS chance")
        candidates = materialize(
            aggregate(
                previous_sample.unionByName(incoming),
                EDGE_COLUMNS,
                chance="max(chance)",
            )
        ).df
        sample, sample_size = self._thin(candidates)
        self.sample.replace(sample, batch)
        contributions = union_by_name(
            self.estimate.read(before=batch).selectExpr("running_sum AS n"),
            _weighted_triangles(candidates),
            _weighted_triangles(previous_sample).selectExpr("-n AS n"),
        )
        # Round so that the result does not depend on floating-point summation order.
        estimate_exprs = (
            "greatest(round(sum(n)), 0) AS estimate",
            "round(sum(n), 3) AS running_sum",
        )
        self.estimate.replace(
            contributions.selectExpr(*estimate_exprs, f"{sample_size} AS kept_edges"),
            batch,
        )

    def _thin(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Return the highest-priority edges with updated inclusion probabilities, and their count."""
        endpoints = candidates.selectExpr("explode(array(src, dst)) AS id", "chance")
        degrees = materialize(
            aggregate(endpoints, ["id"], degree="sum(round(1 / chance))")
        )
        for endpoint in EDGE_COLUMNS:
            candidates = lookup(candidates, degrees.keyed_as("id", endpoint), endpoint)
        weight_expr = "least(src_degree, dst_degree) - round(1 / chance) + 1 AS weight"
        uniform_expr = f"greatest({uniform(self.seed, *EDGE_COLUMNS)}, 1e-18)"
        priority_expr = f"floor({self.LEVELS_PER_DOUBLING} * log2(weight / {uniform_expr})) AS level"
        prioritized = candidates.selectExpr("*", weight_expr, priority_expr)
        # Safe to collect: there are at most a few hundred levels.
        level_counts, min_level = (
            dict(prioritized.groupBy("level").count().collect()),
            0,
        )
        while (
            sample_size := sum(
                n for level, n in level_counts.items() if level >= min_level
            )
        ) > self.budget:
            min_level += 1
        probability_expr = f"least(chance, weight / {2 ** (min_level / self.LEVELS_PER_DOUBLING)}D) AS chance"
        return (
            prioritized.where(f"level >= {min_level}").selectExpr(
                *EDGE_COLUMNS, probability_expr
            ),
            sample_size,
        )


def _weighted_triangles(edges: DataFrame) -> DataFrame:
    """Return the inverse-probability weight ``n`` of each triangle in a sample."""
    graph = Graph(edges.selectExpr(*EDGE_COLUMNS, "1 / chance AS label"))
    return labelled_triangles(graph).selectExpr("apex_v * apex_w * v_w AS n")
