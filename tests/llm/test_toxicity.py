"""Tests for toxicity feature extraction and scoring on held-out texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tricorn.llm.toxicity import dense_features, fit_toxicity_model

LABELS_SCHEMA = "doc_id LONG, toxic INT"
# These insults are made up for the test.
INSULTS = ["grobnik", "grobnax", "snurfle", "plonkish"]


def text(rng: random.Random, is_toxic: bool, length: int) -> str:
    tokens = generate_text(rng, length).split(" ")
    for _ in range((2 + length // 50) * is_toxic):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def test_dense_features_match_hand_computed_values():
    texts = pa.array(["You are a GR0BNIK, friend!", "grobnax", "you", ""])
    features = dense_features(pa.array(["grobnik", "grob "]), texts)
    assert {name: values.tolist() for name, values in features.items()} == {
        "word_hits": [1, 0, 0, 0],
        "word_density": [0.2, 0, 0, 0],
        "stem_hits": [1, 1, 0, 0],
        "stem_density": [0.2, 1, 0, 0],
        "hit_evidence": [1 / 5**0.5, 1, 0, 0],
        "second_person_rate": [0.2, 0, 1, 0],
        "second_person_proximity": [1 / 3, 0, 0, 0],
        "capitals_rate": [0.2, 0, 0, 0],
        "punctuation_rate": [0.2, 0, 0, 0],
        "obfuscation_rate": [0.2, 0, 0, 0],
    }


def test_classifies_held_out_and_edge_case_texts(spark):
    rng = random.Random(0)
    rows = [(i, text(rng, i % 5 == 0, rng.randint(10, 300))) for i in range(700)]
    rows += [(1_001 + 5 * i, edge_case) for i, edge_case in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2_000, text(rng, True, 30_000)),
        (2_001, text(rng, False, 30_000)),
        rows[600],
    ]
    rows += [(2_005, "Kalo gr0bn1k mi $NURFLE!"), (None, "kalo")]
    labels = [(i, int(i % 5 == 0)) for i in range(500)] + [
        (501, None),
        (9_999, 1),
        (1_001, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "features", "label", "prediction", "key"
    )
    scored = (
        fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        .score(docs)
        .collect()
    )
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.features == row.prediction == "own"
        for row in scored
    )
    flagged_ids = {row.doc_id for row in scored if row.score >= 0.7}
    assert flagged_ids == {i for i, _ in rows if i is not None and i % 5 == 0}


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, None)], 1)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, rate):
    docs = documents(spark, [(1, "kalo"), (2, None)])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [rate, rate]


def test_handles_minimal_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "kalo mi"), (2, "idiot")])
    labels = spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    model = fit_toxicity_model(docs, labels, trees=2)
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    assert model.score(documents(spark, [])).collect() == []
    assert fit_toxicity_model(documents(spark, []), labels).trees is None
