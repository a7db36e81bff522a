"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    brute_force_components,
    with_conflicting_columns,
    words,
)
from tricorn.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1)) if tokens]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = {i: reference_fingerprint(text) for i, text in rows}
    group_ids = brute_force_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    return [(i, fingerprints[i], group_ids[i]) for i, _ in rows]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "Two Words", "two\nwords", "É a b", "é a b"]
    for _ in range(4):
        mutated_words = words(rng, 400)
        for _ in range(50):
            mutated_words[rng.randrange(400)] = words(rng, 1)[0]
            texts.append(" ".join(mutated_words))
    texts += [texts[20]] * 100 + [generate_text(rng, n) for n in (3, 50, 50, 30_000)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[3], rows[30]]


@pytest.mark.parametrize(("radius", "shard"), [(2, 65_536), (2, 4), (4, 16)])
def test_groups_match_brute_force(spark, no_broadcast, corpus, radius, shard):
    docs = with_conflicting_columns(
        documents(spark, corpus), "fingerprint", "component_id"
    )
    actual = find_near_duplicate_groups(
        docs, radius=radius, shard_fingerprints=shard
    ).collect()
    expected = brute_force_groups(corpus, radius)
    assert Counter(
        (i, simhash % 2**64, group_id) for i, simhash, group_id in actual
    ) == Counter(expected)
    assert (
        len({group_id for *_, group_id in expected})
        < len({simhash for _, simhash, _ in expected}) - 50
    )


def test_keeps_one_row_per_group(spark, corpus):
    docs = with_conflicting_columns(
        documents(spark, [*corpus, (None, "x"), (None, "y")]), "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    group_ids = {group_id for *_, group_id in brute_force_groups(corpus, 2)}
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*group_ids, None, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
