"""Tests for the models, including evaluation on held-out data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests import sample_tables
from tests.brute_force import roc_auc
from tests.helpers import assert_rows_equal, build_graph, rows, settings, table
from tests.sample_tables import START_MICROS
from tricorn.models import acceptance, fake_accounts, outliers, roles
from tricorn.sources.tables import load_table


def log_loss(scores_and_labels):
    return -np.mean(
        [math.log(score if label else 1 - score) for score, label in scores_and_labels]
    )


def test_acceptance_model_meets_baselines_without_label_leakage(
    spark, data_root, social_graph, social, tmp_path
):
    request_rows = sample_tables.read(f"{data_root}/sf0.01", "friend_requests")
    valid_rows = {
        row[0]: row for row in request_rows if None not in row[1:3] and row[1] != row[2]
    }
    labels = {key: row[4] for key, row in valid_rows.items() if row[4] is not None}
    held_out = {key: label for key, label in labels.items() if key % 5 == 0}
    requests = table(spark, "friend_requests", request_rows)
    output = str(tmp_path / "first")

    predictions = rows(acceptance.predict_acceptance(social_graph, requests, output))
    scores = {key: probability for key, _, probability in predictions}
    assert {
        key for key, is_held_out, _ in predictions if is_held_out
    } == held_out.keys()
    assert scores.keys() - held_out.keys() == valid_rows.keys() - labels.keys()

    scored = [(scores[key], label) for key, label in held_out.items()]
    baseline = [
        (len(social.common(*valid_rows[key][1:3])), label)
        for key, label in held_out.items()
    ]
    base_rate = np.mean([label for key, label in labels.items() if key not in held_out])
    assert roc_auc(scored) > roc_auc(baseline) - 0.02
    assert log_loss(scored) < log_loss(
        [(base_rate, label) for label in held_out.values()]
    )
    report = spark.read.parquet(f"{output}/quality").first()
    assert report[:3] == pytest.approx(
        (len(scored), roc_auc(scored), log_loss(scored)), abs=1e-3
    )
    assert report.converged and report.iterations > 1

    saved_model_scores = dict(
        rows(acceptance.score_requests(social_graph, requests, output))
    )
    assert {key: saved_model_scores[key] for key in scores} == pytest.approx(scores)

    flipped_rows = [
        (*row[:4], not row[4]) if row[0] in held_out else row for row in request_rows
    ]
    requests = table(spark, "friend_requests", flipped_rows)
    refit_predictions = acceptance.predict_acceptance(
        social_graph, requests, str(tmp_path / "second")
    )
    assert dict(rows(refit_predictions.drop("held_out"))) == pytest.approx(
        scores, abs=1e-6
    )


def test_fake_account_model_meets_held_out_auc(
    spark, data_root, social_graph, social, tmp_path
):
    reviews = sample_tables.read(f"{data_root}/sf0.01", "account_reviews")
    labels = dict(sorted(review[1:3] for review in reviews if review[2] is not None))
    reviews_df = table(spark, "account_reviews", reviews)
    predictions = rows(
        fake_accounts.predict_fake_accounts(social_graph, reviews_df, str(tmp_path))
    )
    assert [row[:2] for row in predictions] == [
        (node, "unlabelled" if node not in labels else "train" if node % 5 else "test")
        for node in sorted(social.near)
    ]
    assert (
        roc_auc(
            (score, labels[node])
            for node, split, score in predictions
            if split == "test"
        )
        > 0.8
    )
    saved_model_scores = fake_accounts.score_accounts(social_graph, str(tmp_path))
    assert_rows_equal(
        saved_model_scores, [(node, score) for node, _, score in predictions]
    )


def test_held_out_labels_do_not_affect_fake_scores(
    spark, odd_folder, odd_graph, tmp_path
):
    reviews = load_table(spark, odd_folder, "account_reviews")
    flipped_df = reviews.selectExpr(
        "account_id", "is_fake != (account_id % 5 = 0) AS is_fake"
    )
    expected = fake_accounts.predict_fake_accounts(
        odd_graph, reviews, str(tmp_path / "first")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = fake_accounts.predict_fake_accounts(
            odd_graph, flipped_df, str(tmp_path / "second")
        )
    assert_rows_equal(result, rows(expected))


def test_single_class_labels_produce_constant_score(spark, odd_graph, tmp_path):
    reviews = table(
        spark,
        "account_reviews",
        [(1, 1, True, START_MICROS), (2, 2, True, START_MICROS)],
    )
    predictions = fake_accounts.predict_fake_accounts(odd_graph, reviews, str(tmp_path))
    assert rows(predictions.select("fake_score").distinct()) == [(0.75,)]


def test_outlier_scores_match_least_squares_fit(spark, odd_graph, odd, tmp_path):
    egonets = [
        (n, len(adj), len(adj) + odd.corners[n])
        for n, adj in odd.near.items()
        if len(adj) > 1
    ]
    slope, intercept = np.polyfit(*np.log([egonet[1:] for egonet in egonets]).T, 1)
    fitted = [(*egonet, math.exp(intercept) * egonet[1] ** slope) for egonet in egonets]
    result = outliers.triangle_degree_outliers(odd_graph, str(tmp_path / "fit"))
    assert_rows_equal(result, [(*row, max(row[2:]) / min(row[2:])) for row in fitted])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "fit")), [(intercept, slope)])


def test_equal_degrees_produce_zero_slope(spark, tmp_path):
    triangle_and_square = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (6, 7), (4, 7)]
    outliers.triangle_degree_outliers(
        build_graph(spark, triangle_and_square), str(tmp_path / "fit")
    )
    mean_log_edges = (3 * math.log(3) + 4 * math.log(2)) / 7
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "fit")), [(mean_log_edges, 0.0)]
    )


def test_structural_roles_form_compact_clusters(spark, social_graph, social, tmp_path):
    result = rows(roles.structural_roles(social_graph, str(tmp_path / "roles")))
    assert [row[:3] for row in result] == sorted(
        (node, social.degree(node), social.corners[node]) for node in social.near
    )
    _, degree, triangles, role = np.array(result).T
    clustering = 2 * triangles / np.maximum(degree * (degree - 1), 1)
    features = np.column_stack([np.log(degree), np.log1p(triangles), clustering])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[role == role_id].mean(axis=0) for role_id in range(6)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == role) >= 0.95
    assert ((scaled_features - centroids[role]) ** 2).sum() <= 0.3 * (
        scaled_features**2
    ).sum()
    summary = spark.read.parquet(str(tmp_path / "roles")).where(
        "converged AND iterations > 1"
    )
    assert_rows_equal(
        summary.drop("converged", "iterations"),
        [(n, (role == n).sum(), *features[role == n].mean(axis=0)) for n in range(6)],
    )


def test_structural_roles_with_fewer_distinct_points_than_clusters(spark, tmp_path):
    star_graph = build_graph(spark, [(0, leaf) for leaf in (1, 2, 3)])
    result = roles.structural_roles(star_graph, str(tmp_path / "roles")).select(
        "id", "role"
    )
    assert rows(result) == [(0, 1), (1, 0), (2, 0), (3, 0)]
