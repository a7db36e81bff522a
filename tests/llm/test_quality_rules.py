"""Test text statistics against a Python reference and robust fits against injected outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tricorn.llm import mcd
from tricorn.llm.quality_rules import apply_quality_rules
from tricorn.plans.skew import no_hot_keys


def reference_statistics(text: str | None) -> tuple:
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    tokens = tokenize(text or "")
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(0)
    # The low-quality texts are synthetic. Tables are inliers in one source and outliers elsewhere.
    rows_by_category = {
        "clean": [
            (generate_text(rng, rng.randint(60, 900)), "aa", "web") for _ in range(120)
        ],
        "copies": [(generate_text(rng, 200), "aa", "web")] * 80,
        "shouted": [(generate_text(rng, 150).upper(), "aa", "web") for _ in range(15)],
        "stray table": [("| ".join(words(rng, 90)), "aa", "web") for _ in range(15)],
        "usual table": [("| ".join(words(rng, 90)), "aa", None) for _ in range(50)],
        "lone clean": [(generate_text(rng, 200), None, "rare")],
        "lone junk": [("### ".join(words(rng, 200)), None, "rare")],
        "odd": [(text, None, None) for text in EDGE_CASE_TEXTS],
        "repeats": [("a b c a b c d\na b\n\na b\n \n \na a a a", "aa", "web")],
        "long": [
            (generate_text(rng, 150_000), "aa", "web"),
            ("la " * 100_000, "aa", "web"),
        ],
    }
    cases = [
        (category, row) for category, rows in rows_by_category.items() for row in rows
    ]
    rows = [(i, *row) for i, (_, row) in enumerate(cases)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "x")]), "kept", "words", "x"
    )
    result_df = apply_quality_rules(docs_df)
    return cases, result_df.collect(), get_executed_plan(result_df)


def test_statistics_match_python_reference(judged):
    cases, actual, _ = judged
    expected = [(i, *reference_statistics(row[0])) for i, (_, row) in enumerate(cases)]
    assert Counter(row[:7] for row in actual) == Counter(
        [*expected, expected[0], (None, *reference_statistics("x"))]
    )


def test_detects_outliers_per_cohort(judged):
    cases, actual, _ = judged
    outcomes = {
        (cases[row.doc_id][0], row.kept) for row in actual if row.doc_id is not None
    }
    passing_categories = {"clean", "copies", "usual table", "lone clean"}
    assert outcomes == {
        (category, category in passing_categories) for category, _ in cases
    }
    assert all((row.distance is None) == row.base_failed for row in actual)


def test_duplicate_lines_or_repeated_trigrams_alone_can_reject_text(spark):
    rng = random.Random(1)
    passage = " ".join(words(rng, 70))
    # The repetitive texts are synthetic. Shuffled menu items produce few repeated trigrams.
    menu_items = words(rng, 20)
    texts = [
        "\n".join([" ".join(words(rng, 150)), *rng.sample(menu_items * 6, 120)]),
        f"{passage} {generate_text(rng, 150)} {passage}",
        generate_text(rng, 230) + "\nread more" * 90,
        "\n".join(
            [
                " ".join(menu_items[:9]),
                " ".join(words(rng, 55)),
                " ".join(menu_items[:9]),
            ]
        ),
        *(generate_text(rng, rng.randint(60, 900)) for _ in range(100)),
    ]
    actual = sorted(apply_quality_rules(documents(spark, enumerate(texts))).collect())
    assert not any(row.base_failed for row in actual)
    assert (
        actual[0].n_repeat_words < 0.05 * actual[0].n_words
        and actual[1].n_dup_lines == 0
    )
    assert [row.doc_id for row in actual if not row.kept] == [0, 1, 2]


def test_plan_has_no_python_udfs(judged):
    assert not re.search("Python|Arrow|Pandas", judged[2])


def test_tiny_and_empty_tables_fall_back_to_base_rules(spark):
    tiny_df = documents(spark, [(1, generate_text(random.Random(0), 80)), (2, "short")])
    assert {row.doc_id: row.kept for row in apply_quality_rules(tiny_df).collect()} == {
        1: True,
        2: False,
    }
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_mcd_recovers_parameters_of_contaminated_normal(spark, no_broadcast):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 240, 0], [240, 225, -60], [0, -60, 100]])
    inliers = rng.multivariate_normal([5, -3, 8], covariance, 8_000)
    samples = np.vstack([inliers, rng.normal([60, -60, 0], 3, (1_000, 3))])
    points_df = spark.createDataFrame(
        [(1, x) for x in samples.tolist()], "cohort LONG, x ARRAY<DOUBLE>"
    )
    (fit,) = mcd.fit_mcd(points_df, 3, 0.75, 10, no_hot_keys).df.collect()
    precision_upper = np.zeros((3, 3))
    precision_upper[np.triu_indices(3)] = fit.precision
    fitted_cov = np.linalg.inv(precision_upper + np.triu(precision_upper, 1).T)
    assert fit.center == pytest.approx([5, -3, 8], abs=1)
    assert fitted_cov / np.trace(fitted_cov) == pytest.approx(
        covariance / np.trace(covariance), abs=0.02
    )
    assert 1 < np.trace(fitted_cov) / np.trace(covariance) < 1.3


def test_chi_square_quantiles():
    assert mcd.chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-3)
    assert mcd.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
