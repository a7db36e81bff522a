"""Friend request acceptance prediction using only graph features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.models import classifier
from tricorn.models.convergence import MAX_ITERATIONS, convergence_columns
from tricorn.operators.neighbors import add_link_prediction_scores
from tricorn.plans.storage import materialize
from tricorn.sources.tables import save_report

FEATURES = {
    "any_mutual": "double(common_neighbors > 0)",
    "log_mutual": "ln(1 + common_neighbors)",
    "log_adamic_adar": "ln(1 + adamic_adar)",
    "root_jaccard": "sqrt(jaccard)",
    "log_lower_degree": "ln(1 + lower_degree)",
    "log_higher_degree": "ln(1 + higher_degree)",
    "are_friends": "double(already_friends)",
}
IS_HELD_OUT = "accepted IS NOT NULL AND request_id % 5 = 0"


def request_features(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return the requests between distinct nodes, with the ``FEATURES`` columns added."""
    return add_link_prediction_scores(graph, requests, "sender", "receiver").selectExpr(
        *requests.columns, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def predict_acceptance(graph: Graph, requests: DataFrame, output: str) -> DataFrame:
    """Train on answered requests; return ``request_id, held_out, probability`` for the rest.

    Answered requests with an ID divisible by five are held out and scored along with pending
    requests. The ``model`` and a holdout ``quality`` report are saved under ``output``. The
    report includes the fit's ``iterations`` and whether it ``converged``.
    """
    features_df = materialize(
        request_features(graph, requests).selectExpr(
            "request_id", *FEATURES, "accepted AS label", f"{IS_HELD_OUT} AS held_out"
        )
    ).df
    estimator = LogisticRegression(regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-4)
    train_df = features_df.where("label IS NOT NULL AND NOT held_out")
    model = classifier.train(
        train_df, "request_id", list(FEATURES), estimator, f"{output}/model"
    )
    scored = classifier.score(
        features_df.where("label IS NULL OR held_out"), f"{output}/model"
    )
    iterations = model.summary.totalIterations if hasattr(model, "summary") else 0
    report = classifier.quality(scored.where("held_out")).selectExpr(
        "*", *convergence_columns(iterations)
    )
    save_report(report, f"{output}/quality")
    return scored.selectExpr("request_id", "held_out", "score AS probability")


def score_requests(graph: Graph, requests: DataFrame, output: str) -> DataFrame:
    """Return ``request_id, probability`` using the model previously saved under ``output``."""
    scored = classifier.score(request_features(graph, requests), f"{output}/model")
    return scored.selectExpr("request_id", "score AS probability")
