"""Depth-limited radix sort of suffixes within Spark partitions of a corpus.

Suffixes are compared on their first ``width`` bytes, the *window*. The leading radix digit is a
*signature*: the minimum hash over the window's 16-byte substrings (a minimizer). Equal windows
have equal signatures, as do most adjacent windows, so suffixes are stored and shuffled as *runs*
that share their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tricorn.llm.texts import (
    byte_sizes,
    chunk_slices,
    sliding_uint64_view,
    is_run_start,
    concat_ranges,
    hash_uint64,
)

ANCHOR_BYTES = 16
MAX_RUN_LENGTH = 40
# Number of suffixes hashed or sorted per batch, chosen so the arrays fit in the CPU cache.
STEP = 2**16


class SuffixRuns(NamedTuple):
    """Runs of ``count`` consecutive suffixes with the same signature, stored as parallel arrays.

    ``start`` is a run's byte offset in document ``doc``; ``at`` is its offset in the task's buffer.
    """

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    at: np.ndarray
    signature: np.ndarray

    def take(self, selector: np.ndarray | slice) -> SuffixRuns:
        """Return the runs selected by an index array, boolean mask or slice."""
        return SuffixRuns(*(column[selector] for column in self))


class SuffixSorter:
    """Splits texts into runs, serializes them for a shuffle, and finds duplicate windows.

    A window whose signature is listed in ``hot`` uses the hash of all its bytes as its signature
    instead. This reduces skew by spreading out the many contexts of a very common phrase.
    """

    def __init__(self, width: int, hot: np.ndarray | None = None):
        if width < ANCHOR_BYTES:
            raise ValueError(f"Windows must have at least {ANCHOR_BYTES} bytes.")
        self.width = width
        self._hot = np.zeros(0, np.uint64) if hot is None else np.sort(hot)
        self._anchors = width - ANCHOR_BYTES + 1

    def cut(
        self, doc_ids: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, SuffixRuns]:
        """Return a buffer of the concatenated texts and runs covering each window exactly once."""
        data = self._buffer(texts.to_pylist())
        sizes = byte_sizes(texts)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        stops = np.maximum(ends - self.width + 1, ends - sizes)
        bounds = np.column_stack([starts, stops]).ravel()
        run_batches = []
        for base in range(0, int(ends[-1]) + 1, STEP):
            signatures = self._sliding_signatures(
                data[base : base + STEP + self.width - 1]
            )
            is_start = is_run_start(signatures)
            if (is_hot := self._is_hot(signatures[is_start])).any():
                hot_offsets = np.flatnonzero(is_hot[np.cumsum(is_start) - 1])
                signatures[hot_offsets] = self._whole_hashes(data, base + hot_offsets)
                is_start = is_run_start(signatures)
            is_start[
                bounds[slice(*np.searchsorted(bounds, [base, base + len(is_start)]))]
                - base
            ] = True
            offsets, lengths = _run_extents(is_start)
            positions = base + offsets
            doc_idx = np.searchsorted(starts, positions, side="right") - 1
            runs = SuffixRuns(
                doc_ids[doc_idx],
                positions - starts[doc_idx],
                lengths,
                positions,
                signatures[offsets],
            )
            run_batches.append(runs.take(positions < stops[doc_idx]))
        return data, SuffixRuns(*map(np.concatenate, zip(*run_batches)))

    def settle(
        self, data: np.ndarray, runs: SuffixRuns
    ) -> tuple[np.ndarray, SuffixRuns]:
        """Find windows that duplicate a window from an earlier document in these runs.

        Returns the duplicate byte spans as rows ``doc, start, stop``, and the runs that still
        contain a non-duplicate window. First occurrences are always retained, so any subset of
        the corpus can be deduplicated locally before it is combined with the rest.
        """
        order = np.argsort(runs.signature)
        group_starts = np.flatnonzero(is_run_start(runs.signature[order]))
        group_sizes = np.diff(group_starts, append=len(order))
        run_docs = runs.doc[order]
        is_multi_doc = np.minimum.reduceat(
            run_docs, group_starts
        ) < np.maximum.reduceat(run_docs, group_starts)
        group_starts = group_starts[is_multi_doc]
        group_sizes = group_sizes[is_multi_doc]
        spans = [np.zeros((3, 0), np.int64)]
        keep_mask = np.ones(len(order), dtype=bool)
        for chunk in chunk_slices(group_sizes, 2 * STEP // MAX_RUN_LENGTH):
            batch_idx = order[concat_ranges(group_starts[chunk], group_sizes[chunk])]
            batch = runs.take(batch_idx)
            run_idx = np.repeat(np.arange(len(batch_idx)), batch.count)
            positions = concat_ranges(batch.at, batch.count)
            suffix_idx, is_start = self.equal_groups(
                data, positions, is_run_start(batch.signature[run_idx])
            )
            suffix_docs = batch.doc[run_idx[suffix_idx]]
            earliest_docs = np.minimum.reduceat(suffix_docs, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            is_duplicate = np.zeros(len(positions), dtype=bool)
            is_duplicate[suffix_idx[suffix_docs > earliest_docs]] = True
            run_idx = run_idx[is_duplicate]
            positions = positions[is_duplicate]
            keep_mask[batch_idx] = (
                np.bincount(run_idx, minlength=len(batch_idx)) < batch.count
            )
            start_idx, lengths = _run_extents(
                is_run_start(run_idx)
                | is_run_start(positions - np.arange(len(positions)))
            )
            starts = (batch.start - batch.at)[run_idx[start_idx]] + positions[start_idx]
            spans.append(
                np.stack(
                    [
                        batch.doc[run_idx[start_idx]],
                        starts,
                        starts + lengths + self.width - 1,
                    ]
                )
            )
        return merge_spans(*np.concatenate(spans, axis=1)), runs.take(keep_mask)

    def equal_groups(
        self, data: np.ndarray, positions: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group the suffixes at ``positions`` by their first ``width`` bytes using MSD radix sort.

        ``is_start`` marks the start of each group of equal signatures. Each pass sorts every group
        by its next few bytes, splits it, and drops singletons. Returns the indices of the
        remaining suffixes and a mask marking the start of each group of equal windows.
        """
        digits = sliding_uint64_view(data, ">")
        suffix_idx = np.arange(len(positions))
        depth = 0
        while depth < self.width and len(suffix_idx):
            group_ids = np.cumsum(is_start, dtype=np.uint64)
            # Each digit uses as many bytes as fit alongside the group ID in a 64-bit sort key.
            step = min((64 - int(group_ids[-1]).bit_length()) // 8, self.width - depth)
            keys = (group_ids << 8 * step) | (
                digits[positions[suffix_idx] + depth] >> (64 - 8 * step)
            )
            order = np.argsort(keys, kind="stable")
            is_start = is_run_start(keys[order])
            has_match = ~(is_start & np.append(is_start[1:], True))
            suffix_idx = suffix_idx[order[has_match]]
            is_start = is_start[has_match]
            depth = depth + step
        return suffix_idx, is_start

    def pack(
        self, data: np.ndarray, runs: SuffixRuns, shard_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the shard ID, compressed run metadata and compressed text for each shard."""
        compress = zstandard.ZstdCompressor(level=1).compress
        max_bytes = MAX_RUN_LENGTH + self.width - 1
        rows = sliding_window_view(data, max_bytes)
        length_masks = np.tri(max_bytes + 1, max_bytes, -1, bool)
        order = np.argsort(shard_ids, kind="stable")
        for run_idx in np.split(order, np.flatnonzero(is_run_start(shard_ids[order])))[
            1:
        ]:
            batch = runs.take(run_idx)
            metadata = np.stack(
                [np.diff(batch.doc, prepend=0), batch.start, batch.count], axis=1
            )
            # Transposing groups the zero high bytes of these small integers, which compress well.
            byte_planes = metadata.view(np.uint8).T.tobytes()
            text = rows[batch.at][length_masks[batch.count + self.width - 1]].tobytes()
            yield int(shard_ids[run_idx[0]]), compress(byte_planes), compress(text)

    def unpack(
        self, metadata_blocks: list[bytes], text_blocks: list[bytes]
    ) -> tuple[np.ndarray, SuffixRuns]:
        """Deserialize blocks produced by ``pack`` into a buffer and its runs."""
        decompress = zstandard.ZstdDecompressor().decompress
        tables = []
        for block in metadata_blocks:
            table = (
                np.frombuffer(decompress(block), np.uint8)
                .reshape(24, -1)
                .T.copy()
                .view(np.int64)
            )
            table[:, 0] = np.cumsum(table[:, 0])
            tables.append(table)
        doc_ids, starts, lengths = np.concatenate(tables).T
        data = self._buffer([decompress(block) for block in text_blocks])
        sizes = lengths + self.width - 1
        positions = np.cumsum(sizes) - sizes
        chunks = np.array_split(positions, 1 + len(positions) * self._anchors // STEP)
        signatures = np.concatenate(
            [self._signatures_at(data, chunk) for chunk in chunks]
        )
        return data, SuffixRuns(doc_ids, starts, lengths, positions, signatures)

    def _buffer(self, chunks: list[bytes]) -> np.ndarray:
        """Concatenate the chunks, zero-padded so a full run can be read past the last byte."""
        return np.frombuffer(
            b"".join([*chunks, bytes(MAX_RUN_LENGTH + self.width)]), np.uint8
        )

    def _sliding_signatures(self, data: np.ndarray) -> np.ndarray:
        min_hashes = _anchor_hashes(sliding_uint64_view(data).copy())
        covered = 1
        while covered < self._anchors:
            shift = min(covered, self._anchors - covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            covered = covered + shift
        return min_hashes

    def _signatures_at(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(sliding_uint64_view(data), self.width - 7)[
            positions
        ]
        signatures = _anchor_hashes(windows).min(axis=1)
        is_hot = self._is_hot(signatures)
        signatures[is_hot] = self._whole_hashes(data, positions[is_hot])
        return signatures

    def _whole_hashes(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, self.width - 8, 8), self.width - 8]:
            hashes = hash_uint64(hashes + sliding_uint64_view(data)[positions + offset])
        return hashes

    def _is_hot(self, signatures: np.ndarray) -> np.ndarray:
        return self._hot.searchsorted(signatures, "right") > self._hot.searchsorted(
            signatures
        )


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Sort and merge adjacent or overlapping spans per document into rows ``doc, start, stop``."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    stops = stops[order]
    # Offset each document past the previous one so a single running maximum works for all.
    doc_offsets = np.cumsum(is_run_start(doc_ids)) << 32
    max_stops = np.maximum.accumulate(stops + doc_offsets)
    start_idx = np.flatnonzero(starts + doc_offsets > np.append(-1, max_stops[:-1]))
    return np.stack(
        [doc_ids[start_idx], starts[start_idx], np.maximum.reduceat(stops, start_idx)]
    )


def _anchor_hashes(words: np.ndarray) -> np.ndarray:
    """Hash each 16-byte substring, given the 64-bit word at each offset along the last axis."""
    hashes = words[..., :-8] * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= words[..., 8:]
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _run_extents(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, splitting runs longer than ``MAX_RUN_LENGTH``."""
    starts = np.flatnonzero(is_start)
    num_chunks = (
        np.diff(starts, append=len(is_start)) + MAX_RUN_LENGTH - 1
    ) // MAX_RUN_LENGTH
    starts = np.repeat(starts, num_chunks) + MAX_RUN_LENGTH * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    return starts, np.diff(starts, append=len(is_start))
