"""Group near-duplicate documents using an exact, tiled comparison of SimHash fingerprints.

Fingerprints are deduplicated, then partitioned into tiles of bounded size by popcount (number of
set bits). Tiles are compared pairwise by Hamming distance (XOR and bit count). Tile pairs whose
popcounts differ by more than the radius are skipped, since they cannot contain a match.

That alone would still be quadratic, so tiles are built within shards. Fingerprints within the
radius must agree on at least one of radius + 1 bit blocks, so each block's prefix serves as a shard
key. The prefix is long enough to keep the shards small, and no matches are missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricorn.llm.texts import temp_column_name, text_bytes, with_arrow_columns
from tricorn.operators.components import connected_components
from tricorn.operators.kernels import local_stars
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import lookup, no_hot_keys, task_count
from tricorn.plans.storage import MaterializedTable, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHARD_FINGERPRINTS = 65_536
PAIRS_PER_BATCH = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_fingerprints: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row; other columns are ignored.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null texts and texts with no words have fingerprint 0
    and are matched normally. A row with a null id still connects other rows and gets its
    component's id, which is null only if every member's id is null.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    hashed_df = with_arrow_columns(
        docs, compute_fingerprints, [text_bytes()], "fingerprint BIGINT"
    )
    fingerprints = materialize(hashed_df.select("doc_id", "fingerprint"))
    distinct = materialize(
        aggregate(fingerprints.df, ["fingerprint"], first_id="min(doc_id)")
    )
    edges_df = _tile_pairs(distinct, radius, shard_fingerprints).mapInArrow(
        partial(_compare_tiles, radius), "src BIGINT, dst BIGINT"
    )
    # Materialize first: two Python operators in one task would double the workers per executor.
    roots_df = connected_components(materialize(edges_df).df).select(
        "id AS fingerprint", "root"
    )
    membership = distinct.derive(
        lookup(distinct, roots_df, "fingerprint", "left", no_hot_keys).selectExpr(
            "fingerprint", "first_id", "coalesce(root, fingerprint) AS root"
        )
    )
    component_ids = distinct.derive(
        aggregate(membership.df, ["root"], component_id="min(first_id)")
    )
    groups = materialize(
        lookup(membership, component_ids, "root").select("fingerprint", "component_id")
    )
    return lookup(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns.

    Rows with a null id are always kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, radius)
    duplicate_ids = materialize(
        groups_df.where("doc_id != component_id").select("doc_id")
    )
    canonical_df = lookup(docs, duplicate_ids, "doc_id", "left_anti", no_hot_keys)
    temp_name = temp_column_name()
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return (
        canonical_df.withColumn(temp_name, row_number)
        .where(f"{temp_name} = 1 OR doc_id IS NULL")
        .drop(temp_name)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only A-Z is lower-cased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _tile_pairs(
    distinct: MaterializedTable, radius: int, shard_fingerprints: int
) -> DataFrame:
    """Return the candidate tile pairs as fingerprint arrays ``lower`` and ``upper``."""
    block_bits = FINGERPRINT_BITS // (radius + 1)
    prefix_bits = min(
        math.ceil(math.log2(max(distinct.rows / shard_fingerprints, 1))), block_bits, 56
    )
    shard_keys = [
        f"{block << prefix_bits}L + (shiftrightunsigned(fingerprint, {(block + 1) * block_bits - prefix_bits})"
        f" & {2**prefix_bits - 1}L)"
        for block in range(radius + 1 if prefix_bits else 1)
    ]
    sharded = distinct.df.selectExpr(
        "fingerprint", f"explode(array({', '.join(shard_keys)})) AS shard"
    )
    sharded = distinct.derive(sharded, growth=len(shard_keys))
    # Salt shards skewed by many near duplicates, so they get more tiles rather than larger ones.
    slice_counts_df = aggregate(
        sharded.df, ["shard"], slices=f"ceil(count(*) / {shard_fingerprints})"
    )
    salted_df = lookup(sharded, materialize(slice_counts_df), "shard").selectExpr(
        "*",
        "bit_count(fingerprint) AS ones",
        "pmod(xxhash64(fingerprint), slices) AS slice",
    )
    tile_sql = "sort_array(collect_list(fingerprint))"
    tiles_df = materialize(
        aggregate(salted_df, ["shard", "slices", "ones", "slice"], tile=tile_sql)
    ).df
    replicated_df = tiles_df.selectExpr(
        "*", f"explode(sequence(0, {radius})) AS gap"
    ).selectExpr("*", "explode(sequence(0, slices - 1)) AS other")
    join_keys = ["shard", "gap", "ones", "lower_slice", "upper_slice"]
    lower_df = replicated_df.selectExpr(
        "shard", "gap", "ones", "slice", "other", "tile"
    )
    upper_df = replicated_df.selectExpr(
        "shard", "gap", "ones - gap", "other", "slice", "tile"
    )
    n_partitions = task_count(distinct.df.sparkSession, 10 * sharded.rows)
    unique_pair_sql = "gap > 0 OR lower_slice <= upper_slice"
    lower_df, upper_df = (
        df.toDF(*join_keys, name)
        .where(unique_pair_sql)
        .repartition(n_partitions, *join_keys)
        for df, name in ((lower_df, "lower"), (upper_df, "upper"))
    )
    return lower_df.join(upper_df.hint("merge"), join_keys).select("lower", "upper")


def _compare_tiles(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each tile pair's matches to at most one edge per fingerprint, keeping connectivity."""
    for batch in batches:
        for lower, upper in zip(batch["lower"], batch["upper"]):
            near_pairs = _find_near_pairs(
                lower.values.to_numpy(), upper.values.to_numpy(), radius
            )
            for star_edges in local_stars(
                near_pairs, salt=0, max_links=16 * PAIRS_PER_BATCH
            ):
                yield star_edges.rename_columns(["src", "dst"])


def _find_near_pairs(
    lower: np.ndarray, upper: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(PAIRS_PER_BATCH // len(upper), 1)
    for start in range(0, len(lower), chunk_size):
        chunk = lower[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ upper).view(np.uint64))
        # Subtracting 1 wraps a uint8 distance of 0 around to 255, which excludes self-matches.
        i, j = np.divmod(np.flatnonzero(distances - 1 < radius), len(upper))
        if len(i):
            yield pa.record_batch({"src": chunk[i], "dst": upper[j]})
