"""Structural roles: clusters of nodes with similar degree, triangle count and clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.graph import Graph
from tricorn.models.convergence import MAX_ITERATIONS, convergence_columns
from tricorn.operators.clustering import local_clustering
from tricorn.plans.rows import aggregate, repartition_deterministically
from tricorn.plans.skew import lookup
from tricorn.plans.storage import materialize

FEATURES = {
    "log_degree": "ln(degree)",
    "log_triangles": "ln(1 + triangles)",
    "clustering": "clustering",
}


def structural_roles(
    graph: Graph,
    summary_path: str,
    num_roles: int = 6,
    num_inits: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``id, degree, triangles, role`` using k-means on the standardised ``FEATURES``.

    Roles are numbered from 0 by ascending mean log degree. Each role's size and mean features are
    written to ``summary_path``, with the fit's ``iterations`` and whether it ``converged``. The
    features depend only on degree and triangle count, so the fit runs on their distinct pairs,
    weighted by node count. The lowest-cost model out of ``num_inits`` initialisations is used.
    """
    scaling_aggs = {}
    for name, sql in FEATURES.items():
        scaling_aggs[f"mean_{name}"] = f"coalesce(avg({sql}), 0D)"
        scaling_aggs[f"scale_{name}"] = (
            f"IF(min({sql}) < max({sql}), 1 / stddev_pop({sql}), 0D)"
        )
    nodes = materialize(local_clustering(graph), **scaling_aggs)
    standardised = ", ".join(
        f"({sql} - {nodes.stats[f'mean_{name}']!r}D) * {nodes.stats[f'scale_{name}']!r}D"
        for name, sql in FEATURES.items()
    )
    profiles = aggregate(
        nodes.df, ["degree", "triangles", "clustering"], nodes="count(*)"
    )
    features = array_to_vector(F.expr(f"array({standardised})"))
    profiles = materialize(profiles.withColumn("features", features))

    if profiles.rows > 1:
        estimator = KMeans(
            k=num_roles,
            weightCol="nodes",
            maxIter=MAX_ITERATIONS,
            tol=1e-2,
            solver="row",
        )
        train_df = repartition_deterministically(profiles, ["degree", "triangles"])
        models = (estimator.setSeed(seed + i).fit(train_df) for i in range(num_inits))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered = best_model.transform(profiles.df)
        iterations = best_model.summary.numIter
    else:
        clustered = profiles.df.selectExpr("*", "0 AS prediction")
        iterations = 0

    means = {
        f"mean_{name}": f"sum(nodes * {sql}) / sum(nodes)"
        for name, sql in FEATURES.items()
    }
    summary = materialize(
        aggregate(clustered, ["prediction"], nodes="sum(nodes)", **means).selectExpr(
            "row_number() OVER (ORDER BY mean_log_degree, prediction) - 1 AS role", "*"
        )
    )
    report = summary.df.drop("prediction").selectExpr(
        "*", *convergence_columns(iterations)
    )
    report.write.parquet(summary_path)
    with_roles = lookup(clustered, summary.select("prediction", "role"), "prediction")
    role_lookup = profiles.derive(with_roles.select("degree", "triangles", "role"))
    return lookup(nodes.df, role_lookup, ["degree", "triangles"]).select(
        "id", "degree", "triangles", "role"
    )
