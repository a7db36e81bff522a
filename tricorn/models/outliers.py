"""Detection of nodes whose ego network has unusually few or many edges for its size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.operators.clustering import local_clustering
from tricorn.plans.storage import materialize
from tricorn.sources.tables import save_report


def triangle_degree_outliers(graph: Graph, fit_path: str) -> DataFrame:
    """Score each node of degree 2 or more by its deviation from the ego network power law.

    ``ego_edges`` is a node's degree plus its triangle count. Fits ln(ego_edges) = a + b ln(degree)
    by least squares, then logs ``a, b`` and writes them to ``fit_path``. ``outlier_score`` is the
    ratio of the larger of ``ego_edges`` and ``expected_edges`` to the smaller
    (Akoglu, McGlohon and Faloutsos, OddBall, 2010).
    """
    egonets = local_clustering(graph).selectExpr(
        "id", "degree", "degree + triangles AS ego_edges"
    )
    egonets = materialize(egonets.where("degree >= 2")).df
    slope = "IF(min(degree) < max(degree), regr_slope(ln(ego_edges), ln(degree)), 0D)"
    fit_stats = egonets.selectExpr(
        f"{slope} AS b", "avg(ln(ego_edges)) AS y", "avg(ln(degree)) AS x"
    )
    a, b = save_report(
        fit_stats.selectExpr("coalesce(y - b * x, 0D) AS a", "b"), fit_path
    )
    return egonets.selectExpr(
        "*", f"exp({a!r}D + {b!r}D * ln(degree)) AS expected_edges"
    ).selectExpr(
        "*",
        "greatest(ego_edges / expected_edges, expected_edges / ego_edges) AS outlier_score",
    )
