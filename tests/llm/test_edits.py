"""Test the edit distance lower bound against the exact Levenshtein distance."""

from __future__ import annotations

import random
from itertools import product

from tests.llm.corpus import words
from tricorn.llm.edits import (
    is_within_edit_distance,
    may_be_within_edit_distance,
    to_low_bytes,
    from_low_bytes,
)


def make_low_byte_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(
        [sorted(pair, key=len) for pair in pairs], "a string, b string"
    )
    low_byte_exprs = [f"{to_low_bytes(column)} AS narrow_{column}" for column in "ab"]
    return pairs_df.selectExpr("*", "levenshtein(a, b) AS edits", *low_byte_exprs)


def test_lower_bound_has_no_false_negatives(spark):
    rng = random.Random(0)
    # The texts and their corrupted copies are synthetic.
    short_texts = [
        "".join(chars) for length in range(7) for chars in product("a ", repeat=length)
    ]
    pairs = list(product(short_texts, short_texts))
    for alphabet in ("ab ", "abcdefghijklmnopqrstuvwxyé ", "данеколист𐐨一丁 "):
        for _ in range(400):
            text = corrupted = "".join(rng.choices(alphabet, k=rng.randint(20, 250)))
            for _ in range(rng.randrange(len(text) // 3)):
                pos = rng.randrange(len(corrupted))
                corrupted = (
                    corrupted[:pos]
                    + rng.choice(["", "z"])
                    + corrupted[pos + rng.randint(0, 1) :]
                )
            step, shift = rng.randint(3, 7), rng.randint(1, 9)
            evenly_edited = "".join(
                "z" if i % step == 0 else char for i, char in enumerate(text)
            )
            shifted = [
                "z" * shift + text[:-shift],
                text[shift:] + "z" * shift,
                text[shift:],
            ]
            pairs += [
                (text, variant) for variant in (corrupted, evenly_edited, *shifted)
            ]
    predicates = [
        may_be_within_edit_distance("narrow_a", "narrow_b", "edits"),
        is_within_edit_distance("a", "b", "edits"),
    ]
    counts_df = make_low_byte_pairs(spark, pairs).selectExpr(
        *(f"count_if({predicate})" for predicate in predicates)
    )
    assert tuple(counts_df.first()) == (len(pairs), len(pairs))


def test_lower_bound_prunes_pairs_with_few_shared_words(spark):
    rng, pairs = random.Random(1), []
    for lang, half_length in product(("aa", "bb", "cc"), (15, 50, 200)):
        for _ in range(20):
            shared = words(rng, 3, lang)
            texts = [
                [
                    *words(rng, half_length, lang),
                    *shared,
                    *words(rng, half_length, lang),
                ]
                for _ in "ab"
            ]
            pairs.append([" ".join(text) for text in texts])
    is_candidate = may_be_within_edit_distance(
        "narrow_a", "narrow_b", "int(length(b) / 5)"
    )
    assert make_low_byte_pairs(spark, pairs).where(is_candidate).count() <= 0.1 * len(
        pairs
    )


def test_to_low_bytes_returns_one_byte_per_character(spark):
    texts = ["", "ab c", "éßÿ", "aж\n", "𐐨一z"]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = texts_df.selectExpr(
        f"{to_low_bytes('text')} AS narrow", from_low_bytes("narrow")
    ).collect()
    assert [bytes(row.narrow) for row in actual] == [
        bytes(ord(c) % 256 for c in t) for t in texts
    ]
    assert [row[1] for row in actual[:3]] == texts[:3]
