"""Test line deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import patch

import duckdb
import pytest
import regex

from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    with_conflicting_columns,
    words,
)
from tricorn.llm import line_dedup
from tricorn.llm.contraction import component_roots
from tricorn.llm.line_dedup import dedup_lines, seed_widths
from tricorn.plans.storage import materialize


def normal(line: str) -> str:
    return " ".join(regex.findall(r"\p{Alphabetic}+", line.lower()))


def is_similar(a: str, b: str) -> bool:
    max_distance = max(len(a), len(b)) // 5
    if abs(len(a) - len(b)) > max_distance:
        return False
    ((distance,),) = duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchall()
    return distance <= max_distance


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    first_seen = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for pos, line in enumerate(text.split("\n")):
            first_seen.setdefault(normal(line), (doc_id, pos))
    normalized_lines = {
        location: normalized
        for normalized, location in first_seen.items()
        if normalized
    }

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        return is_similar(normalized_lines[left], normalized_lines[right])

    roots = brute_force_components(normalized_lines, is_near_duplicate)
    results = []
    for doc_id, text in rows:
        lines = dict(enumerate(text.split("\n"))) if None not in (doc_id, text) else {}
        root_by_pos = {
            pos: roots.get(first_seen[normal(line)]) for pos, line in lines.items()
        }
        removed = {
            pos
            for pos, root in root_by_pos.items()
            if root not in (None, (doc_id, pos))
        }
        deduped_text = "\n".join(
            line for pos, line in lines.items() if pos not in removed
        )
        results.append(
            (doc_id, deduped_text if removed else text, tuple(sorted(removed)))
        )
    return results


def run_dedup_lines(spark, rows: list[tuple]) -> list[tuple]:
    docs_df = with_conflicting_columns(
        documents(spark, rows), "removed_lines", "place", "form", "line"
    )
    result_df = dedup_lines(docs_df)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    actual = result_df.collect()
    assert all(row.place == row.line == "own" for row in actual)
    return [(row.doc_id, row.text, tuple(row.removed_lines)) for row in actual]


def test_keeps_first_occurrence(spark):
    rows = [
        (2, "Page 2 of 9.\nOwn\n\n--\nown!"),
        (1, "page  1 of 9\n\n--"),
        (3, "OWN"),
        (4, None),
    ]
    assert sorted(run_dedup_lines(spark, rows)) == [
        (1, "page  1 of 9\n\n--", ()),
        (2, "Own\n\n--", (0, 4)),
        (3, "", (0,)),
        (4, None, ()),
    ]
    assert run_dedup_lines(spark, []) == []


def test_dedup_matches_brute_force(spark, no_broadcast):
    rng, lines = random.Random(0), []
    for length in (30, 60, 150):
        base = words(rng, length)
        mutated = words(rng, length)
        for _ in range(70):
            pos = rng.randrange(length)
            mutated[pos] += "x"
            lines += [
                " ".join(mutated),
                " ".join([*base[:pos], *words(rng, 1), *base[pos + 1 :]]),
            ]
    # Permutations of the same words share many n-grams but are not near-duplicates.
    bag_of_words = [word + "kalom" for word in words(rng, 40)]
    for order in (bag_of_words, bag_of_words[::-1], sorted(bag_of_words)):
        lines += [" ".join(order), " ".join([order[1], order[0], *order[2:]])]
    lines += ["Read more"] * 200
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    texts += [*EDGE_CASE_TEXTS, " ".join(words(rng, 40_000)), "ka\nlo\n" * 20_000]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (None, texts[0])]
    expected = brute_force_dedup(rows)
    assert Counter(run_dedup_lines(spark, rows)) == Counter(expected)
    assert sum(len(removed) for *_, removed in expected[:150]) > 350


def test_comparison_count_is_linear_in_cluster_size(spark):
    rng, pair_counts = random.Random(1), []
    base = words(rng, 120)
    original_similar = line_dedup._similar
    rows = [
        (i, " ".join([*base[: i % 120], *words(rng, 1), *base[i % 120 :]]))
        for i in range(1_000)
    ]

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.rows)
        return original_similar(pairs, *args)

    with patch.object(line_dedup, "_similar", spy_similar):
        assert sum(text == "" for _, text, _ in run_dedup_lines(spark, rows)) > 900
    assert sum(pair_counts) < 5 * len(rows)


def test_detects_near_duplicates_at_similarity_threshold(spark):
    rng, pairs = random.Random(2), []
    # The corrupted copies are synthetic.
    for length in (5, 10, 24, 25, 49, 50, 100, 200, 400, 1_000):
        for _ in range(30):
            line, num_edits = (
                "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=length)),
                length // 5,
            )
            pos, typo_positions = rng.randrange(length - num_edits), set(
                rng.sample(range(length), num_edits)
            )
            variants = {
                "replaced": line[:pos] + "z" * num_edits + line[pos + num_edits :],
                "cut": line[:pos] + line[pos + num_edits :],
                "typos": "".join(
                    "z" if i in typo_positions else char for i, char in enumerate(line)
                ),
                "too far": line[:pos]
                + "z" * (num_edits + 1)
                + line[pos + num_edits + 1 :],
            }
            for kind, variant in variants.items():
                # Give each pair its own alphabet so a variant can only match its original line.
                char_map = dict(
                    zip(
                        range(ord("a"), ord("z") + 1),
                        rng.sample(range(0x4E00, 0x9000), 26),
                    )
                )
                pairs.append((kind, length, f"{line}\n{variant}".translate(char_map)))
    actual = run_dedup_lines(spark, [(i, text) for i, (*_, text) in enumerate(pairs)])
    assert {removed for *_, removed in actual} == {(), (1,)}
    unmatched_pairs = [pairs[i] for i, _, removed in actual if not removed]
    unmatched_counts = Counter(kind for kind, *_ in unmatched_pairs)
    assert (
        unmatched_counts["replaced"],
        unmatched_counts["cut"],
        unmatched_counts["too far"],
    ) == (0, 0, 300)
    assert unmatched_counts["typos"] <= 0.05 * 300
    assert all(length >= 25 for kind, length, _ in unmatched_pairs if kind == "typos")


def test_seeds_and_pairs_are_materialized_in_batches(spark):
    rng = random.Random(3)
    lines = []
    materialized = []
    # The lines and their corrupted copies are synthetic.
    alphabet = "abcdefghijklmnopqrstuvwxy"
    shared_prefix = "".join(rng.choices(alphabet, k=150))
    for prefix in [shared_prefix] * 60 + [""] * 240:
        lines.append(prefix + "".join(rng.choices(alphabet, k=700 - len(prefix))))
    for line in lines[100:]:
        typo_positions = set(rng.sample(range(700), 70))
        lines.append(
            "".join("z" if i in typo_positions else char for i, char in enumerate(line))
        )

    def spy_materialize(df, **kwargs):
        materialized.append(materialize(df, **kwargs))
        return materialized[-1]

    with patch.multiple(
        line_dedup, create=True, materialize=spy_materialize, MIN_PASS_BYTES=1
    ):
        actual = run_dedup_lines(spark, list(enumerate(lines)))
    assert sorted(i for i, _, removed in actual if removed) == list(range(300, 500))
    max_seed_rows = max(
        table.rows for table in materialized if "bucket" in table.df.columns
    )
    max_pair_rows = max(table.rows for table in materialized if "a" in table.df.columns)
    assert max_seed_rows < 0.4 * line_dedup.SEEDS_PER_FORM * len(lines)
    assert max_pair_rows < 0.8 * math.comb(60, 2)


def test_pair_sharing_seeds_across_passes_is_compared_once(spark):
    rng = random.Random(4)
    pair_counts = []
    original_similar = line_dedup._similar
    # The lines are synthetic.
    alphabet = "abcdefghijklmnopqrstuvwxy"
    prefixes = ["".join(rng.choices(alphabet, k=200))] * 60 + [""] * 240
    lines = [
        prefix + "".join(rng.choices(alphabet, k=700 - len(prefix)))
        for prefix in prefixes
    ]

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.rows)
        return original_similar(pairs, *args)

    with patch.multiple(line_dedup, _similar=spy_similar, MIN_PASS_BYTES=1):
        assert not any(
            removed for *_, removed in run_dedup_lines(spark, list(enumerate(lines)))
        )
    assert math.comb(60, 2) <= sum(pair_counts) < 1.2 * math.comb(60, 2)


def test_low_byte_collisions_do_not_cause_false_matches(spark):
    # The lines are synthetic.
    line = "".join(random.Random(5).choices("abcdefghij", k=300))
    colliding_line = line[:100] + "".join(
        chr(0x4E00 + ord(char)) for char in line[100:]
    )
    rows = list(
        enumerate([line, colliding_line, line[:-9] + "ж𐐨", "é" + colliding_line[5:]])
    )
    assert sorted(i for i, _, removed in run_dedup_lines(spark, rows) if removed) == [
        2,
        3,
    ]


@pytest.mark.parametrize("percent", [70, 80, 90, 100])
def test_allowed_edits_leave_a_seed_intact_in_short_lines(percent):
    for min_length, max_length, width in seed_widths(percent / 100):
        for length in range(min_length, min(max_length + 1, line_dedup.CERTAIN_LENGTH)):
            for edit_positions in combinations(
                range(1, length + 1), length * (100 - percent) // 100
            ):
                assert any(
                    b - a > width
                    for a, b in pairwise([-1, *edit_positions, length + 2])
                )


def test_connected_components_of_long_path_and_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1_000, 1_001 + i) for i in range(50)]
    roots = dict(
        component_roots(
            materialize(spark.createDataFrame(edges, ["src", "dst"]))
        ).df.collect()
    )
    assert Counter(roots.values()) == {roots[0]: 301, roots[1_000]: 51}
