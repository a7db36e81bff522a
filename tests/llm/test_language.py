"""Test language identification and mixture estimation on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tricorn.llm.language import estimate_mixtures, fit_language_model


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 200, lang), lang)
        for i, lang in enumerate(["aa"] * 20 + [*SYLLABLES] * 9)
    ]
    return fit_language_model(
        documents(spark, [*rows, (90, None, "dd"), (91, "12", "ee"), (92, "zzz")])
    )


def identify_languages(spark, model, texts: list) -> list:
    docs_df = with_conflicting_columns(
        documents(spark, [(i, t, "wrong") for i, t in enumerate(texts)]), "score"
    )
    return sorted(model.identify(docs_df).collect())


def test_fit_skips_languages_without_alphabetic_text(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_identifies_monolingual_texts(spark, model):
    rng = random.Random(1)
    cases = [(lang, n) for lang in SYLLABLES for n in (2, 5, 40, 40, 200_000)]
    predictions = identify_languages(
        spark, model, [generate_text(rng, n, lang) for lang, n in cases]
    )
    assert [(row.lang_pred, row.languages) for row in predictions] == [
        (lang, {lang: 1}) for lang, _ in cases
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_estimates_mixtures_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"aa": 300, "bb": 100},
        {"aa": 50, "bb": 150, "cc": 300},
        {"bb": 400, "cc": 1},
    ]
    texts = [
        "\n".join(generate_text(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    bilingual, trilingual, near_monolingual = identify_languages(spark, model, texts)
    assert bilingual.languages == pytest.approx({"aa": 0.75, "bb": 0.25}, abs=0.02)
    assert trilingual.languages == pytest.approx(
        {"aa": 0.1, "bb": 0.3, "cc": 0.6}, abs=0.02
    )
    assert (trilingual.lang_pred, trilingual.score) == (
        "cc",
        pytest.approx(0.6, abs=0.02),
    )
    assert near_monolingual.languages == {"bb": 1}


def test_texts_without_letters_are_undetermined(spark, model):
    *non_alphabetic, unknown, duplicate = identify_languages(
        spark, model, [None, "", " \n", "12 ! 😀 ́", "漢字", "漢字"]
    )
    assert {
        (row.lang_pred, row.score, len(row.languages)) for row in non_alphabetic
    } == {("und", 0, 0)}
    assert unknown.lang_pred in model.languages and unknown.score < 0.7
    assert unknown[1:] == duplicate[1:]


def test_empty_tables(spark, model):
    assert identify_languages(spark, model, []) == []
    (row,) = identify_languages(
        spark, fit_language_model(documents(spark, [])), ["kalo"]
    )
    assert (row.lang_pred, row.score) == ("und", 0)


def test_em_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).uniform(0, 1, (2, 300)).astype(
        np.float32
    ) ** [[3], [5]]
    proportions, log_likelihoods = estimate_mixtures(
        likelihoods, np.array([300]), np.ones((2, 1))
    )
    grid = np.linspace(0, 1, 1_001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    assert proportions[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.01
    )
    assert log_likelihoods[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.05)
