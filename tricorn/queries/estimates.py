"""Queries that sample or sketch the friendship graph. All results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators import cliques, rewiring, sampling, sketches
from tricorn.sources.tables import friendship_graph, load_table


def approx_total_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of triangles, with a confidence interval."""
    return sampling.approx_total_triangles(friendship_graph(spark, data_dir))


def approx_clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clustering coefficient for each degree bucket."""
    return sampling.approx_clustering_by_degree(friendship_graph(spark, data_dir))


def sample_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 triangles uniformly at random."""
    return sampling.sample_triangles(friendship_graph(spark, data_dir), n=1000)


def approx_clique_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of k-cliques for k from 4 to 8."""
    return cliques.approx_clique_census(friendship_graph(spark, data_dir))


def approx_edge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the neighbourhood overlap between the endpoints of each edge."""
    return sketches.approx_edge_overlap(friendship_graph(spark, data_dir))


def approx_hub_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with an estimated 100 or more distinct neighbours in the raw edge rows."""
    return sketches.approx_hub_degrees(
        load_table(spark, data_dir, "friendships"), threshold=100
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes within two hops of each node."""
    return sketches.approx_two_hop_reach(friendship_graph(spark, data_dir))


def triangle_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the graph has more triangles than ten degree-preserving rewirings of it."""
    return rewiring.triangle_significance(friendship_graph(spark, data_dir), n=10)
