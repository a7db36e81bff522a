"""Test token budgets against worked examples and sampling against an epoch-by-epoch reference."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tricorn.llm.mixing import MixConfig, allocate_leaf_budgets, mix_sources

COUNTS = "domain STRING, lang STRING, source STRING, n_tokens LONG"
SUPPLY = [
    ("web", "en", "large", 10_000),
    ("web", "en", "small", 10),
    ("web", "de", "large", 10_000),
    ("books", "en", "novels", 10_000),
    ("books", "de", "novels", 30),
]


def compute_budgets(spark, token_counts: list[tuple], config: MixConfig) -> dict:
    budget_rows = allocate_leaf_budgets(
        spark.createDataFrame(token_counts, COUNTS), config
    ).collect()
    return {row[:3]: row.budget for row in budget_rows}


def place(seed: int, epoch: int, doc_id: int | None) -> int:
    digest = 42
    for value in (n for n in (seed, epoch, doc_id) if n is not None):
        digest = xxhash.xxh64_intdigest(struct.pack("<q", value), digest)
    return digest >> 1


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        # Unused budget is reallocated to the nearest siblings, so each domain still gets half.
        ({"tokens": 1_000}, [230, 20, 250, 440, 60]),
        # Budget moves between domains only when an entire domain is exhausted.
        ({"tokens": 50_000}, [14_950, 20, 14_970, 20_000, 60]),
        ({"share": 5.0}, [20_000, 20, 20_000, 20_000, 60]),
        (
            {"tokens": 101, "domains": {"books": 0}, "languages": {"de": 2}},
            [17, 17, 67, None, None],
        ),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(
    spark, options, expected
):
    budgets = compute_budgets(spark, SUPPLY, MixConfig(**options))
    assert [budgets.get(leaf[:3]) for leaf in SUPPLY] == expected


def test_fills_each_leaf_budget_in_seeded_epoch_order(spark, no_broadcast):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["wiki", "spam", None]
    rows = [
        (
            i,
            "w " * rng.randint(1, 60),
            rng.choice(["aa", "aa", "bb", None]),
            rng.choice(sources),
        )
        for i in range(1_500)
    ]
    rows += [
        (2_000 + i, text, "aa", "hot")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "w " * 9_000])
    ]
    rows += [rows[0], rows[1], (None, "no id", "aa", "hot")]
    config = MixConfig(
        {"wiki": "books"}, domains={"web": 9}, sources={"spam": 0}, share=0.7, seed=7
    )

    docs_by_leaf = defaultdict(list)
    for doc_id, text, lang, source in rows:
        if num_tokens := len((text or "").encode().split()):
            leaf = (
                config.domain_of.get(source, "web"),
                lang or "unknown",
                source or "unknown",
            )
            docs_by_leaf[leaf].append((doc_id, num_tokens))
    token_counts = [
        (*leaf, num_tokens)
        for leaf, docs in docs_by_leaf.items()
        for _, num_tokens in docs
    ]
    expected = Counter()
    for leaf, remaining_budget in compute_budgets(spark, token_counts, config).items():
        for epoch in range(config.max_epochs):
            for doc_id, num_tokens in sorted(
                docs_by_leaf[leaf], key=lambda doc: place(7, epoch, doc[0])
            ):
                if remaining_budget > 0 or (doc_id, epoch) in expected:
                    expected[doc_id, epoch] += 1
                    remaining_budget -= num_tokens

    docs_df = with_conflicting_columns(
        documents(spark, rows), "epoch", "Domain", "row", "cutoff", "copies"
    )
    actual = mix_sources(docs_df, config).collect()
    assert Counter((row.doc_id, row.epoch) for row in actual) == expected
    assert {row.epoch for row in actual} == {0, 1}
    assert {row[:4] for row in actual} <= set(rows)
    assert {(row.row, row.cutoff, row["odd.na`me"]) for row in actual} == {("own",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MixConfig()).collect() == []


@pytest.mark.parametrize(
    "options", [{"sources": {"a": -1}}, {"share": float("nan")}, {"max_epochs": 0}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
