"""Test that tree-reduction BPE matches tiktoken's token IDs and decodes losslessly."""

from __future__ import annotations

import random
import unicodedata
from array import array
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tricorn.llm import bpe

RANKS = bpe.load_ranks()
CODEC = bpe.Codec(RANKS)


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


REFERENCE_ENCODER = make_tiktoken_encoder(RANKS)


def ids(packed: bytes) -> list[int]:
    return array("I", packed).tolist()


@settings(deadline=None, max_examples=300)
@given(st.text(" \n\t'stlvdreé1.\x1c\x85 　漢😀", max_size=60))
def test_encoding_matches_tiktoken(text):
    assert ids(CODEC.encode(text)) == REFERENCE_ENCODER(text)
    assert CODEC.decode(CODEC.encode(text)) == text.encode()


def test_unicode_splitting_matches_tiktoken():
    chars = [chr(n) for n in [*range(0x3100), *range(0x3100, 0x20000, 17)]]
    text = "".join(
        f"a{c}1 {c}!" for c in chars if unicodedata.category(c) not in ("Cn", "Cs")
    )
    assert ids(CODEC.encode(text)) == REFERENCE_ENCODER(text)


@pytest.mark.parametrize(
    "text", ["a" * 20_001, "ab" * 9_000, " " * 9_000 + "x", "x \n\n y  " * 4_000]
)
def test_long_words_and_long_texts(text):
    assert ids(CODEC.encode(text)) == REFERENCE_ENCODER(text)
    assert CODEC.decode(CODEC.encode(text)) == text.encode()


def test_join_expands_window_when_distant_tokens_change():
    # Later pairs merge first here, so appending a letter shifts every preceding token boundary.
    letters = bytes(range(97, 123))
    ranks = {bytes([n]): n for n in range(256)} | {
        letters[i : i + 2]: 300 - i for i in range(25)
    }
    codec = bpe.Codec(ranks)
    reference_encoder = make_tiktoken_encoder(ranks)
    for split_pos in range(1, 26):
        left, right = (
            tuple(reference_encoder(part.decode()))
            for part in (letters[:split_pos], letters[split_pos:])
        )
        assert list(codec.join(left, right)) == reference_encoder(letters.decode())
    assert codec.join((), (97,)) == codec.join((97,), ()) == (97,)


def test_dataframe_round_trip_preserves_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(random.Random(0), 400_000, "bb"),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids", "Decoded")
    expected = Counter(
        (i, tuple(REFERENCE_ENCODER(t or "")), (t or "").encode(), "own")
        for i, t in rows
    )
    for result_df in (
        bpe.round_trip(docs_df, RANKS),
        bpe.decode(bpe.encode(docs_df, RANKS), RANKS),
    ):
        actual = [
            (r.doc_id, tuple(ids(r.token_ids)), r.decoded, r["odd.na`me"])
            for r in result_df.collect()
        ]
        assert Counter(actual) == expected
    assert bpe.round_trip(documents(spark, []), RANKS).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Codec({b"a": 0})
