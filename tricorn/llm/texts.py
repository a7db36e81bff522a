"""Helpers for tokenizing text and processing it in bounded-size chunks with NumPy and Arrow."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20
ROW_BYTES = 16


def valid_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and malformed UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return the ``text`` column cast to binary, with nulls as empty bytes."""
    return F.coalesce("text", F.lit("")).cast("binary")


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_arrow_columns(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    inputs: Sequence[Column],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl``; ``kernel`` must return one array or list per column.

    The kernel receives ``inputs`` as Arrow arrays, chunked so that the first input, which must be
    string or binary, holds about ``chunk_bytes``. All other columns stay in the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in chunk_slices(byte_sizes(arrays[0]) + ROW_BYTES, chunk_bytes):
                results = kernel(*(array[chunk] for array in arrays))
                outputs = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(outputs, fields=fields)
        _release_unused_memory()

    # Mark the UDF nondeterministic so a downstream filter on its output doesn't evaluate it twice.
    kernel_udf = F.arrow_udf(apply_kernel, schema).asNondeterministic()
    temp_col = temp_column_name()
    result_df = df.withColumn(temp_col, kernel_udf(F.struct(*inputs)))
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, which a reused worker would hold while the JVM needs it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices totalling about ``limit``, exceeding it by at most one item."""
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes at each offset of ``data`` as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values so that all output bits are evenly distributed."""
    mixed = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> 32)


class TokenizedTexts:
    """Dictionary-encoded tokens, so expensive string operations run once per distinct word.

    For each token, in order, ``owner`` is the index of its text and ``code`` is its index in
    ``vocabulary``. ``counts`` holds the number of tokens in each text.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        is_word = (byte_sizes(encoded.dictionary) > 0)[codes]
        self.vocabulary = encoded.dictionary
        self.code = codes[is_word]
        self.owner = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Look up each token's value in an array aligned with the vocabulary."""
        return np.asarray(vocab_values)[self.code]

    def count(self, vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Count the tokens in each text whose vocabulary entry is true in ``vocab_mask``."""
        return np.bincount(
            self.owner[self.each(vocab_mask)], minlength=len(self.counts)
        )
