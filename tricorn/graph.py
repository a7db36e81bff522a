"""The simple undirected graph used by the triangle operators."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.pairs import IS_FORWARD
from tricorn.operators.cleaning import add_reverse_edges, deduplicate_edges
from tricorn.plans import skew
from tricorn.plans.rows import aggregate
from tricorn.plans.storage import MaterializedTable, materialize

HEAVY_FACTOR = 4
HEAVY_MARGIN = 64


class Graph:
    """A graph with lazily materialized edges, degrees and degree-ordered adjacency lists.

    Pass the same ``Graph`` to several operators to reuse these tables.

    ``edges`` must contain each edge once, as BIGINT ids with ``src < dst``; use ``from_rows``
    for raw input. An optional ``label`` column is propagated from each edge to its triangles.
    Pass ``nodes`` to reuse precomputed degrees.
    """

    def __init__(
        self,
        edges: DataFrame | MaterializedTable,
        nodes: MaterializedTable | None = None,
    ):
        self._edges = edges
        self._nodes = nodes
        self.spark = (
            edges.df if isinstance(edges, MaterializedTable) else edges
        ).sparkSession

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        src: str = "src",
        dst: str = "dst",
        assume_clean: bool = False,
    ) -> Graph:
        """Build a graph from raw edges, dropping null ids, self-loops and duplicates.

        Set ``assume_clean`` to skip the deduplication shuffle when the input lists each edge
        exactly once in each direction.
        """
        if assume_clean:
            ids = df.select(F.col(src).cast("long"), F.col(dst).cast("long"))
            return cls(ids.toDF("src", "dst").where("src < dst"))
        return cls(deduplicate_edges(df, src, dst))

    @property
    def edges(self) -> MaterializedTable:
        """The edge table, with columns ``src, dst`` and an optional ``label``."""
        if not isinstance(self._edges, MaterializedTable):
            self._edges = materialize(self._edges)
        return self._edges

    @property
    def nodes(self) -> MaterializedTable:
        """The node table, with one ``id, degree`` row per distinct edge endpoint."""
        if self._nodes is None:
            endpoints = self.arcs().selectExpr("src AS id")
            self._nodes = materialize(aggregate(endpoints, ["id"], degree="count(*)"))
        return self._nodes

    @cached_property
    def adjacency(self) -> MaterializedTable:
        """The oriented adjacency lists, with columns ``id, degree, higher``.

        ``higher`` holds the neighbors that follow a node in degree order, sorted in that order.
        A node with h higher neighbors has h neighbors of degree h or more, so list length is
        bounded by sqrt(2 * edge count), and hubs have short lists.
        A labelled graph also has the parallel array ``labels``.
        """
        return materialize(self._lists(self.nodes, has_values=False))

    @cached_property
    def numbered_lists(self) -> MaterializedTable:
        """Adjacency lists ``id, higher, first``, with consecutive edge ids starting at ``first``.

        Edge ids are globally unique, and only one offset per list needs to be shuffled.
        """
        positions = self._lists(self.nodes, has_values=False).selectExpr(
            "id", "higher", "explode(sequence(0, size(higher) - 1)) AS place"
        )
        with_edge_ids = positions.withColumn("first", F.monotonically_increasing_id())
        # The generated ids are nondeterministic until they are materialized.
        return materialize(with_edge_ids.where("place = 0").drop("place"))

    def adjacency_with(self, nodes: MaterializedTable) -> MaterializedTable:
        """Build ``adjacency`` with each node's ``value`` and the parallel array ``higher_values``.

        ``nodes`` must have ``id, degree, value`` for every node. The values are joined along with
        the degrees, so neither edges nor triangles need a separate join to get them.
        """
        return materialize(self._lists(nodes, has_values=True))

    @cached_property
    def hubs(self) -> skew.HotKeyBuckets:
        """Salt buckets for hot keys: nodes with more than one bucket's share of edge endpoints."""
        total_degree = 2 * self.edges.rows
        hubs = self.nodes.df.where(
            f"degree > {total_degree // skew.salt_bucket_count(self.spark)}"
        )
        degrees = dict(hubs.selectExpr(skew.key_hash_sql("id"), "degree").collect())
        return skew.allocate_salt_buckets(self.spark, degrees, total_degree)

    @cached_property
    def heavy(self) -> MaterializedTable:
        """The ``id, degree`` rows of the few nodes whose degree is far above the mean."""
        mean_degree = 2 * self.edges.rows // max(self.nodes.rows, 1)
        return materialize(
            self.nodes.df.where(f"degree > {HEAVY_FACTOR * mean_degree + HEAVY_MARGIN}")
        )

    def prepare(self, adjacency: bool = True) -> list[MaterializedTable]:
        """Materialize the tables eagerly so they outlive the micro-batches that use the graph."""
        return [self.edges, self.nodes, *([self.adjacency] if adjacency else [])]

    def release(self) -> None:
        """Delete the materialized tables, making the graph and its derived results unreadable."""
        derived_tables = map(
            self.__dict__.get, ("adjacency", "numbered_lists", "heavy")
        )
        for table in (self._edges, self._nodes, *derived_tables):
            if isinstance(table, MaterializedTable):
                table.release()

    def arcs(self) -> DataFrame:
        """Return each edge once in each direction."""
        return add_reverse_edges(self.edges.df)

    def lookup(
        self, df: DataFrame, table: MaterializedTable, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join a per-node table to ``df``, assuming the join key has the same skew as the edges."""
        return skew.lookup(df, table, on, how, hot=lambda: self.hubs)

    def spread(self, df: DataFrame, on: str, rows_per_edge: int) -> DataFrame:
        """Repartition ``df`` by a node id, salting hub keys across multiple partitions."""
        return skew.spread(df, on, self.hubs, self.tasks(rows_per_edge))

    def tasks(self, rows_per_edge: int) -> int:
        """Return the partition count for a stage with about ``rows_per_edge`` rows per edge."""
        return skew.task_count(self.spark, rows_per_edge * self.edges.rows)

    def at_both_ends(
        self, df: DataFrame, table: MaterializedTable, how: str = "inner"
    ) -> DataFrame:
        """Join a table keyed by ``id`` on both endpoints.

        Each value column ``x`` is added as ``src_x`` and ``dst_x``.
        """
        for endpoint in ("src", "dst"):
            df = self.lookup(df, table.keyed_as("id", endpoint), endpoint, how)
        return df

    def with_degrees(self, df: DataFrame) -> DataFrame:
        """Add ``src_degree`` and ``dst_degree`` to a DataFrame of this graph's edges."""
        return self.at_both_ends(df, self.nodes)

    def toward_heavy(self, pairs: DataFrame) -> DataFrame:
        """Orient pairs in degree order using only ``heavy`` nodes; return ``src, dst, dst_degree``.

        All other degrees are treated as 0, which avoids shuffling the pairs to look them up.
        """
        with_heavy_degrees = self.at_both_ends(
            pairs.select("src", "dst"), self.heavy, "left"
        ).fillna(0)
        return with_heavy_degrees.selectExpr(
            f"IF({IS_FORWARD}, src, dst) AS src",
            f"IF({IS_FORWARD}, dst, src) AS dst",
            "greatest(src_degree, dst_degree) AS dst_degree",
        )

    def _lists(self, nodes: MaterializedTable, has_values: bool) -> DataFrame:
        node_exprs = {
            "id": f"IF({IS_FORWARD}, src, dst)",
            "degree": "least(src_degree, dst_degree)",
        }
        neighbor_exprs = {"higher": f"IF({IS_FORWARD}, dst, src)"}
        if "label" in self.edges.df.columns:
            neighbor_exprs["labels"] = "label"
        if has_values:
            node_exprs["value"] = f"IF({IS_FORWARD}, src_value, dst_value)"
            neighbor_exprs["higher_values"] = f"IF({IS_FORWARD}, dst_value, src_value)"
        oriented_edges = self.at_both_ends(self.edges.df, nodes).selectExpr(
            "greatest(src_degree, dst_degree) AS other_degree",
            *(
                f"{sql} AS {name}"
                for name, sql in (node_exprs | neighbor_exprs).items()
            ),
        )
        adjacency_lists = aggregate(
            oriented_edges.repartition(self.tasks(rows_per_edge=4), "id"),
            node_exprs,
            entries=f"sort_array(collect_list(struct(other_degree, {', '.join(neighbor_exprs)})))",
        )
        array_exprs = [f"entries.{name} AS {name}" for name in neighbor_exprs]
        return adjacency_lists.selectExpr(*node_exprs, *array_exprs)
