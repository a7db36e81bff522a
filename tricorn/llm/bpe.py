"""Byte-level byte-pair encoding (BPE) as a tree reduction.

Encodings form a monoid: ``join`` combines the encodings of two byte strings into the encoding of
their concatenation. A text is therefore split in half recursively, short leaves are encoded with
standard BPE merges, and adjacent results are joined bottom-up.

Joining relies on this invariant: a token sequence is the encoding of its bytes if and only if
every adjacent token pair is the encoding of its own bytes. (The first merge across a boundary
would also occur if the two adjacent tokens were encoded in isolation.) Re-encoding a window around
the boundary is therefore correct once the window's outermost tokens are unchanged, because every
adjacent pair then occurs in a known encoding.
"""

from __future__ import annotations

import base64
import os
import weakref
from array import array
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.texts import valid_text, with_arrow_columns

# Pre-tokenization pattern: a token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A SPLIT_PATTERN match always starts here regardless of the preceding text, so the encoded halves
# can be concatenated without re-encoding the boundary.
RESTART_PATTERN = r" \S"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

LEAF_CHARACTERS = 8192
LEAF_BYTES = 4
LEAF_TOKENS = 1024
MAX_CACHE_ENTRIES = 250_000
MAX_CACHE_KEY_LENGTH = 40

Tokens = tuple[int, ...]


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file of ``base64-token rank`` lines, from ``$TOKENIZER_DIR`` by default."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``token_ids``: each text's token ids, packed as little-endian unsigned 32-bit integers.

    Null or empty text produces no ids, and special tokens are not recognized. Ties in rank merge
    leftmost first. Each row is encoded independently, regardless of its other columns.
    """
    codec = Codec(ranks)

    def encode_batch(texts: pa.Array) -> list:
        return [[codec.encode(text) for text in texts.to_pylist()]]

    return with_arrow_columns(docs, encode_batch, [valid_text()], "token_ids BINARY")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids`` (empty for null). Unknown ids raise an error."""
    codec = Codec(ranks)

    def decode_batch(packed: pa.Array) -> list:
        return [[codec.decode(ids or b"") for ids in packed.to_pylist()]]

    return with_arrow_columns(
        encoded, decode_batch, [F.col("token_ids")], "decoded BINARY"
    )


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker instead of two."""
    codec = Codec(ranks)

    def round_trip_batch(texts: pa.Array) -> list:
        packed = [codec.encode(text) for text in texts.to_pylist()]
        return [packed, [codec.decode(ids) for ids in packed]]

    return with_arrow_columns(
        docs, round_trip_batch, [valid_text()], "token_ids BINARY, decoded BINARY"
    )


class Codec:
    """Encodes and decodes individual texts, caching results for repeated words and subtrees."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 bytes.")
        self._ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self._split = regex.compile(SPLIT_PATTERN)
        self._restart = regex.compile(RESTART_PATTERN)
        # Avoid a reference cycle, which would keep finished tasks' caches alive in a reused worker.
        self._pieces, self._subtrees, self._merged = (
            _BoundedCache(partial(method, weakref.proxy(self)))
            for method in (Codec._piece, Codec._subtree, Codec._merge)
        )

    def __reduce__(self):
        return Codec, (self._ranks,)

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        if len(text) > LEAF_CHARACTERS and (
            boundary := self._restart.search(text, len(text) // 2)
        ):
            return self.encode(text[: boundary.start()]) + self.encode(
                text[boundary.start() :]
            )
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        """Decode packed token ids to bytes."""
        if len(packed) <= 4 * LEAF_TOKENS:
            return b"".join(map(self._bytes_of, array("I", packed)))
        middle = len(packed) // 8 * 4
        return self.decode(packed[:middle]) + self.decode(packed[middle:])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings, doubling each side of the window until its outer token is stable."""
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            merged = self._merged[b"".join(map(self._bytes_of, window))]
            left_stable = left_width >= len(left) or merged[0] == window[0]
            right_stable = right_width >= len(right) or merged[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_width] + merged + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (self._ranks[data],) if data in self._ranks else self._subtree(data)
        return array("I", tokens).tobytes()

    def _subtree(self, data: bytes) -> Tokens:
        if len(data) <= LEAF_BYTES:
            return self._merged[data]
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def _merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by merging the lowest-rank adjacent pair until none can merge."""
        get_rank, missing_rank = self._ranks.get, 2**32
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], missing_rank) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < missing_rank:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], missing_rank)
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], missing_rank)
        return tuple(map(get_rank, parts))


class _BoundedCache(dict):
    """Memoizes a function for short keys. Evicts all entries when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value
