"""Fake account detection based on neighbourhood structure."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.models import classifier
from tricorn.operators.clustering import CLUSTERING_COEFFICIENT_SQL
from tricorn.operators.ties import ties
from tricorn.plans.rows import aggregate
from tricorn.plans.storage import materialize
from tricorn.sources.tables import save_report

FEATURES = (
    "degree",
    "triangles",
    "clustering",
    "mean_support",
    "weak_tie_share",
    "mean_log_friend_degree",
)


def node_features(graph: Graph) -> DataFrame:
    """Return ``id`` and ``FEATURES`` for every node. A weak tie has at most one mutual friend."""
    endpoints = ties(graph).selectExpr(
        "stack(2, src, dst_degree, dst, src_degree) AS (id, friend_degree)", "support"
    )
    return aggregate(
        endpoints,
        ["id"],
        degree="count(*)",
        triangles="sum(support) div 2",
        mean_support="avg(support)",
        weak_tie_share="avg(int(support <= 1))",
        # Use bit length as an integer log so the sum is exact regardless of row order.
        mean_log_friend_degree="avg(length(bin(friend_degree)))",
    ).selectExpr("*", f"{CLUSTERING_COEFFICIENT_SQL} AS clustering")


def predict_fake_accounts(
    graph: Graph, reviews: DataFrame, output: str, seed: int = 0
) -> DataFrame:
    """Train on moderator reviews; return ``id, label_set, fake_score`` for every node.

    An account is labelled fake if any review flags it. Reviewed accounts with an ID divisible by
    five form the ``test`` set, other reviewed accounts are ``train``, and the rest ``unlabelled``.
    The ``model`` and its test set ``quality`` report are saved under ``output``.
    """
    account_reviews = reviews.selectExpr("account_id AS id", "is_fake")
    labels = aggregate(account_reviews, ["id"], label="bool_or(is_fake)")
    label_set = """CASE WHEN label IS NULL THEN 'unlabelled'
                        WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS label_set"""
    labelled = node_features(graph).join(labels, "id", "left")
    features_df = materialize(labelled.selectExpr("*", label_set)).df
    # Use trees because fakes occur at both extremes of clustering: stars and dense fraud rings.
    estimator = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=5, seed=seed
    )
    classifier.train(
        features_df.where("label_set = 'train'"),
        "id",
        FEATURES,
        estimator,
        f"{output}/model",
    )
    scored = classifier.score(features_df, f"{output}/model")
    save_report(
        classifier.quality(scored.where("label_set = 'test'")), f"{output}/quality"
    )
    return scored.selectExpr("id", "label_set", "score AS fake_score")


def score_accounts(graph: Graph, output: str) -> DataFrame:
    """Return ``id, fake_score`` using the model previously saved under ``output``."""
    scored = classifier.score(node_features(graph), f"{output}/model")
    return scored.selectExpr("id", "score AS fake_score")
