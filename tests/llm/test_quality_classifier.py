"""Test ordinal regression against known parameters and grade prediction on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tricorn.llm.ordinal import SparseRows, fit_cumulative_logit
from tricorn.llm.quality_classifier import fit_quality_model
from tricorn.llm.training import labelled_sample

RATINGS_SCHEMA = "doc_id LONG, grade INT"
# Fraction of words corrupted in the synthetic text for each grade.
NOISE_BY_GRADE = {0: 0.9, 1: 0.4, 3: 0.1, 4: 0.0}


def text(rng: random.Random, grade: int, num_words: int = 300) -> str:
    return " ".join(
        w + "##" * (rng.random() < NOISE_BY_GRADE[grade])
        for w in generate_text(rng, num_words).split()
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    labels = np.searchsorted([-2, 0.5, 1.5], x @ [2, -1, 0] + rng.logistic(size=len(x)))
    features = SparseRows(np.full(len(x), 3), np.tile(np.arange(3), len(x)), x.ravel())
    weights, thresholds, _ = fit_cumulative_logit(features, labels, 3, ridge=0.01)
    assert weights == pytest.approx([2, -1, 0], abs=0.08)
    assert thresholds == pytest.approx([-2, 0.5, 1.5], abs=0.08)


def test_predicts_grades_for_held_out_and_edge_case_texts(spark):
    rng = random.Random(0)
    grades = [*NOISE_BY_GRADE] * 120
    rows = [(i, text(rng, grade)) for i, grade in enumerate(grades)]
    edge_case_rows = [
        (1_000 + i, doc_text)
        for i, doc_text in enumerate([*EDGE_CASE_TEXTS, text(rng, 4, 100_000)])
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *edge_case_rows, rows[-1]]), "kept", "label", "at"
    )
    ratings_df = spark.createDataFrame(
        [*enumerate(grades[:400]), (401, None), (None, 1)], RATINGS_SCHEMA
    )
    model = fit_quality_model(docs_df, ratings_df)
    assert (
        model.grades.tolist() == [*NOISE_BY_GRADE]
        and (np.diff(model.thresholds) > 0).all()
    )

    predictions = sorted(model.rate(docs_df, min_grade=3).collect())
    held_out_rows = predictions[400:481]
    blank_rows = predictions[481:484]
    long_row = predictions[-1]
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in held_out_rows])
        < 0.1
    )
    assert all(row.kept == (grades[row.doc_id] >= 3) for row in held_out_rows)
    assert {
        (row.expected_grade, row.tail_probability, row.kept) for row in blank_rows
    } == {(0, 0, False)}
    assert long_row.kept and len(predictions) == len(rows) + len(edge_case_rows) + 1
    assert model.rate(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, 1, True)), ([(1, 0)], (0, 0, False)), ([(1, 2)], (2, 1, True))],
)
def test_fewer_than_two_grades(spark, ratings, expected):
    docs_df = documents(spark, [(1, "kalo mi")])
    (row,) = (
        fit_quality_model(docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA))
        .rate(docs_df)
        .collect()
    )
    assert row[-3:] == expected


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs_df = documents(spark, [(i, f"text {min(i, 29)}") for i in range(60)] * 2)
    ratings_df = spark.range(1_000).selectExpr("id AS doc_id", "1 AS grade")
    assert labelled_sample(docs_df, ratings_df, "grade", 100).count() == 30
    assert 1 < labelled_sample(docs_df, ratings_df, "grade", 10).count() <= 10
