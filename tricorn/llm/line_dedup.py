"""Exact and near-duplicate line removal, implemented in pure Spark SQL.

Each line is normalized to its lowercase alphabetic words, ignoring numbers, punctuation and
whitespace. Two normalized lines ("forms") share an edge if their edit similarity is high. Only the
first occurrence in the corpus is kept from each connected component.

Candidate generation uses the pigeonhole principle: d edits leave d + 1 segments of a form intact,
so similar forms share a character n-gram (a "seed") at about the same position. Each form has many
seeds, and one match is enough. A pair is verified only if it is not yet connected, so a large
cluster costs about one comparison per member.

The seeds are many times larger than the text, and the number of pairs that share one by chance is
quadratic in its size. Seeds are therefore generated in sequential passes, and pairs are verified
in sequential batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.llm.contraction import component_roots
from tricorn.llm.edits import (
    is_within_edit_distance,
    may_be_within_edit_distance,
    to_low_bytes,
    from_low_bytes,
)
from tricorn.llm.texts import temp_column_name
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.skew import (
    HotKeyBuckets,
    self_semi_join,
    hot_keys,
    lookup,
    skew_inner_join,
    no_hot_keys,
    task_count,
)
from tricorn.plans.storage import MaterializedTable, materialize, scratch_scope

LETTERS = r"\p{IsAlphabetic}+"
# Minimum length of each class. A pair is matched on the seeds of its longer form's class.
LENGTH_CLASSES = (1, 10, 25, 50, 100, 200, 400)
# Below this length, seeds are short enough that every similar pair shares one.
CERTAIN_LENGTH = 25
# For longer forms, the probability that the maximum number of random edits alters every seed.
MISS_CHANCE = 0.03
# Forms with more n-grams keep those with the smallest hashes, so similar forms sample consistently.
SEEDS_PER_FORM = 64
# Enough seeds per form to connect most of a large cluster before the full search.
EARLY_SEEDS = 8
# Below this length, the exact edit distance is as cheap to compute as its lower bound.
BOUNDED_LENGTH = 128
GRAM_STARTS = "sequence(1, greatest(length(marked) - span, 0) + 1, 4)"
MEMBER = "struct(form, root, size, low, high)"
# Approximate on-disk shuffle size of a seed, and of a pair excluding its text.
SEED_BYTES = 48
PAIR_BYTES = 48
MIN_PASS_BYTES = 64 * 2**20


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.8, pass_bytes: int | None = None
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their positions in ``removed_lines``.

    Lines are split on line feeds and indexed from 0. Two forms match if their edit distance is at
    most (1 - ``min_similarity``) times the longer length. The occurrence with the smallest id and
    position is kept, including within a document. There are no false positives, but at 25 or more
    characters a pair can be missed if many evenly spaced edits alter every seed.

    Lines without letters are always kept, and null text stays null. No row is dropped, though its
    text may become empty. Rows sharing an id get the same edits; rows with a null id are unchanged.

    ``pass_bytes`` is the approximate limit on seeds or pairs held on disk at once. It affects the
    plan but not the result, and defaults to the size of the distinct lines.
    """
    corpus = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    removed_col = temp_column_name()
    with scratch_scope() as keep:
        duplicates = _find_duplicate_lines(corpus, min_similarity, pass_bytes)
        positions = aggregate(
            duplicates, ["doc_id"], **{removed_col: "sort_array(collect_set(place))"}
        )
        removals = keep(materialize(positions))
    # A set difference keeps the cost linear for documents with very many lines.
    lines = F.split("text", "\n")
    line_indices = F.transform(lines, lambda line, i: i)
    remaining_lines = F.transform(
        F.array(lines),
        lambda all_lines: F.transform(
            F.array_except(line_indices, removed_col), lambda i: all_lines[i]
        ),
    )
    updates = {
        "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(
            F.array_join(remaining_lines[0], "\n")
        ),
        "removed_lines": F.coalesce(removed_col, F.array().cast("array<int>")),
    }
    return (
        lookup(docs, removals, "doc_id", "left", no_hot_keys)
        .withColumns(updates)
        .drop(removed_col)
    )


def hash_normalized_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, place, form`` for each line with a letter; ``form`` is a 64-bit hash."""
    return _split_lines(docs).drop("words")


@cache
def seed_widths(min_similarity: float) -> list[tuple[int, int, int]]:
    """Return the minimum length, maximum length and seed width of each class, in characters."""

    def max_seed_width(length: int) -> int:
        edits = int((1 - min_similarity) * length + 1e-9)
        # The start and end markers of a form are never edited.
        intact = length + 2 - edits
        width = math.ceil(intact / (edits + 1))
        while (
            length >= CERTAIN_LENGTH
            and _miss_probability(intact, edits, width + 1) <= MISS_CHANCE
        ):
            width += 1
        return width

    return [
        (
            start,
            end - 1,
            min(map(max_seed_width, range(start, min(end, start + CERTAIN_LENGTH)))),
        )
        for start, end in pairwise([*LENGTH_CLASSES, 2**31])
    ]


def _miss_probability(intact: int, edits: int, width: int) -> float:
    """Estimate the probability that random edits leave no intact n-gram, or none that is a seed."""
    p_no_intact_ngram = sum(
        (-1) ** k
        * math.comb(edits + 1, k)
        * math.comb(intact - k * width + edits, edits)
        for k in range(intact // width + 1)
    )
    p_intact = (intact / (intact + edits)) ** width
    p_not_sampled = (1 - p_intact) ** SEEDS_PER_FORM
    return p_no_intact_ngram / math.comb(intact + edits, edits) + p_not_sampled


def _extract_words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(LETTERS), 0)


def _split_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, place, words, form`` for each line that contains a letter."""
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    tokenized = lines.select(
        "doc_id", "place", _extract_words(F.col("line")).alias("words")
    )
    # Avoid a filter here: predicate pushdown would evaluate the tokenization twice.
    form_expr = "explode(IF(size(words) > 0, array(xxhash64(words)), NULL)) AS form"
    return tokenized.selectExpr("*", form_expr)


def _allowed_edits(longer_length: int | str, min_similarity: float) -> str:
    return f"int({1 - min_similarity}D * {longer_length} + 1e-9)"


def _length_filter(a: str, b: str, min_similarity: float) -> str:
    """Build a SQL predicate checking that lengths and seed offsets differ within the edit limit."""
    gaps = f"abs({a}.size - {b}.size), {a}.low - {b}.high, {b}.low - {a}.high"
    return f"greatest({gaps}) <= {_allowed_edits(f'greatest({a}.size, {b}.size)', min_similarity)}"


def _in_length_class(
    min_length: int | str, max_length: int | str, min_similarity: float
) -> str:
    """Build a SQL predicate for forms that could be in a pair whose longer form is in this range."""
    return f"size BETWEEN {min_length} - {_allowed_edits(min_length, min_similarity)} AND {max_length}"


def _find_duplicate_lines(
    corpus: DataFrame, min_similarity: float, pass_bytes: int | None
) -> DataFrame:
    """Return the lines, keyed by ``doc_id`` and ``place``, that are not first in their cluster."""
    lines = materialize(hash_normalized_lines(corpus))
    first_expr = "min(struct(doc_id, place))"
    forms = materialize(
        aggregate(lines.df, ["form"], first=first_expr, uses="count(*)")
    )
    canonical = forms.df.where("uses > 1").select("form", "first")
    if (roots := _cluster_similar_lines(corpus, min_similarity, pass_bytes)).rows:
        clusters = materialize(
            lookup(forms.select("form", "first"), roots, "form", hot=no_hot_keys)
        )
        cluster_stats = aggregate(
            clusters.df, ["root"], first="min(first)", n="count(*)"
        )
        first_by_root = clusters.derive(cluster_stats.where("n > 1").drop("n"))
        first_by_form = lookup(
            clusters.select("form", "root"), first_by_root, "root"
        ).drop("root")
        canonical = aggregate(
            canonical.unionByName(first_by_form), ["form"], first="min(first)"
        )
    return lookup(lines, materialize(canonical), "form").where(
        "struct(doc_id, place) != first"
    )


def _distinct_normalized_lines(corpus: DataFrame) -> MaterializedTable:
    """Return ``form, size, narrow, wide`` for each distinct normalized line.

    ``narrow`` stores one byte per character. ``wide`` holds the full text only if that is lossy.
    """
    texts = (
        _split_lines(corpus)
        .selectExpr("form", "concat_ws(' ', words) AS text")
        .distinct()
    )
    texts = texts.selectExpr(
        "*", "length(text) AS size", f"{to_low_bytes('text')} AS narrow"
    )
    wide_expr = f"nullif(text, {from_low_bytes('narrow')}) AS wide"
    return materialize(
        texts.selectExpr("form", "size", "narrow", wide_expr), compact=True
    )


def _decode_text(prefix: str = "") -> str:
    return f"coalesce({prefix}wide, {from_low_bytes(f'{prefix}narrow')})"


@dataclass(frozen=True)
class _BucketPass:
    """A pass over one hash partition of the buckets of ``classes``, up to a ``cutoff`` column."""

    classes: list[tuple[int, int, int]]
    cutoff: str = "cutoff"
    part: int = 0
    parts: int = 1


def _plan_passes(
    texts: MaterializedTable, min_similarity: float, pass_bytes: int
) -> Iterator[_BucketPass]:
    """Yield passes that cover each bucket once, combining small classes and splitting large ones."""
    classes = seed_widths(min_similarity)
    form_bytes = f"{SEED_BYTES}L * least(size, {SEEDS_PER_FORM})"
    size_exprs = [
        f"sum(IF({_in_length_class(a, b, min_similarity)}, {form_bytes}, 0))"
        for a, b, _ in classes
    ]
    groups: list[tuple[list, int]] = []
    for length_class, num_bytes in zip(
        classes, texts.df.selectExpr(*size_exprs).first()
    ):
        if groups and groups[-1][1] + num_bytes <= pass_bytes:
            group_classes, group_bytes = groups.pop()
            groups.append(([*group_classes, length_class], group_bytes + num_bytes))
        elif num_bytes:
            groups.append(([length_class], num_bytes))
    for group_classes, num_bytes in groups:
        parts = math.ceil(num_bytes / pass_bytes)
        yield from (
            _BucketPass(group_classes, part=part, parts=parts) for part in range(parts)
        )


def _fixed_width_text() -> str:
    """Build SQL encoding the text as UTF-32, so slicing an n-gram needs no scan of the prefix."""
    return f"encode(concat('^', {_decode_text()}, '$'), 'UTF-32') AS marked"


def _ngram_hash(encoded_text: str) -> str:
    return f"xxhash64(shortest, substring({encoded_text}, at, span))"


def _assign_length_classes(
    texts: MaterializedTable, min_similarity: float
) -> MaterializedTable:
    """Assign each text to its own length class and to any longer class where it could match.

    ``shortest`` identifies the class and ``span`` is its n-gram width in bytes. ``cutoff`` and
    ``early_cutoff`` are the maximum hashes of seeds and early seeds, so no pass re-ranks n-grams.
    """
    class_structs = ", ".join(
        f"named_struct('shortest', {min_length}, 'longest', {max_length}, 'span', {4 * width})"
        for min_length, max_length, width in seed_widths(min_similarity)
    )
    in_class = _in_length_class("c.shortest", "c.longest", min_similarity)
    classified = texts.df.repartition("form").selectExpr(
        "*", f"inline(filter(array({class_structs}), c -> {in_class}))"
    )
    # Sort by class so that each pass can skip the data pages of other classes.
    classified = classified.sortWithinPartitions("shortest")
    ngram_hashes = f"transform({GRAM_STARTS}, at -> {_ngram_hash('whole')})"
    # Referencing the column directly in the inner lambda would copy it once per n-gram.
    ngrams_expr = f"explode(transform(array(marked), whole -> {ngram_hashes})) AS grams"
    hashed = classified.selectExpr("*", _fixed_width_text()).selectExpr(
        "*", ngrams_expr
    )
    ranked = hashed.selectExpr("*", "sort_array(array_distinct(grams)) AS ranked")
    cutoffs = [
        f"ranked[least({num_seeds}, size(ranked)) - 1] AS {name}"
        for name, num_seeds in (
            ("cutoff", SEEDS_PER_FORM),
            ("early_cutoff", EARLY_SEEDS),
        )
    ]
    return materialize(ranked.selectExpr(*classified.columns, *cutoffs), compact=True)


def _extract_seeds(classified: DataFrame, bucket_pass: _BucketPass) -> DataFrame:
    """Return ``bucket, form, size, low, high`` per seed in a pass; ``size`` is the form's length.

    ``low`` and ``high`` are the seed's first and last offsets from the middle, in half characters.
    """
    starts = classified.selectExpr("*", _fixed_width_text()).selectExpr(
        "*", f"explode({GRAM_STARTS}) AS at"
    )
    ngrams = starts.selectExpr("*", f"{_ngram_hash('marked')} AS bucket")
    seeds = ngrams.where(
        f"bucket <= {bucket_pass.cutoff} AND pmod(bucket, {bucket_pass.parts}) = {bucket_pass.part}"
    )
    offset = "int((at + 3) div 2) - size"
    return aggregate(
        seeds, ["bucket", "form", "size"], low=f"min({offset})", high=f"max({offset})"
    )


def _find_candidate_seeds(
    classified: MaterializedTable, min_similarity: float, bucket_pass: _BucketPass
) -> MaterializedTable:
    """Return the seeds in a pass that are shared with a form of compatible length and offset."""
    seeds = materialize(_extract_seeds(classified.df, bucket_pass))
    join_condition = f"a.form != b.form AND {_length_filter('a', 'b', min_similarity)}"
    candidates = materialize(
        self_semi_join(seeds.df, "bucket", join_condition).distinct()
    )
    seeds.release()
    return candidates


def _cluster_similar_lines(
    corpus: DataFrame, min_similarity: float, pass_bytes: int | None
) -> MaterializedTable:
    """Return ``form, root`` for each matched form; ``root`` identifies its connected component.

    Two initial rounds use a few seeds per form to connect the large clusters. Later passes verify
    all pairs that share a seed and are still in different clusters, so no candidate match is missed.
    """
    texts = _distinct_normalized_lines(corpus)
    pass_bytes = pass_bytes or max(texts.size, MIN_PASS_BYTES)
    plan = [
        (
            _BucketPass(seed_widths(min_similarity), "early_cutoff"),
            [_propose_top_leader_pairs, _propose_star_pairs],
        )
    ]
    plan += [
        (bucket_pass, [_propose_cross_group_pairs])
        for bucket_pass in _plan_passes(texts, min_similarity, pass_bytes)
    ]
    roots = materialize(texts.df.selectExpr("form", "form AS root").limit(0))
    classified = _assign_length_classes(texts, min_similarity)
    texts.release()
    pending: list[MaterializedTable] = []
    for bucket_pass, strategies in plan:
        first_class = bucket_pass.classes[0][0]
        last_class = bucket_pass.classes[-1][0]
        pass_texts = classified.where(
            f"shortest BETWEEN {first_class} AND {last_class}"
        )
        pending.append(_find_candidate_seeds(pass_texts, min_similarity, bucket_pass))
        candidates = _union_tables(pending)
        # Batch a class's partitions into one round while they fit, to verify each pair only once.
        next_fits = SEED_BYTES * (candidates.rows + pending[-1].rows) <= pass_bytes
        if next_fits and bucket_pass.part + 1 < bucket_pass.parts:
            continue
        distinct_texts = pass_texts.where(
            f"size >= shortest OR shortest = {first_class}"
        )
        for propose_pairs in strategies if candidates.rows else []:
            roots = _run_merge_round(
                propose_pairs,
                candidates,
                roots,
                distinct_texts,
                min_similarity,
                pass_bytes,
            )
        while pending:
            pending.pop().release()
    classified.release()
    return roots


def _union_tables(tables: list[MaterializedTable]) -> MaterializedTable:
    rows = sum(table.rows for table in tables)
    size = sum(table.size for table in tables)
    return MaterializedTable(
        union_by_name(*(table.df for table in tables)), rows, size, {}
    )


def _run_merge_round(
    propose_pairs: Callable[..., DataFrame],
    candidates: MaterializedTable,
    roots: MaterializedTable,
    texts: MaterializedTable,
    min_similarity: float,
    pass_bytes: int,
) -> MaterializedTable:
    """Verify the proposed pairs, merge matching clusters and return the updated ``roots``."""
    spark = texts.df.sparkSession
    with_roots = lookup(candidates, roots, "form", "left", no_hot_keys)
    members = candidates.derive(
        with_roots.withColumn("root", F.coalesce("root", "form")), growth=2
    )
    near = (
        f"own.root != other.root AND {_length_filter('own', 'other', min_similarity)}"
    )
    # Sample the candidates: sampling the members would run their join and leave shuffle files.
    hot = partial(hot_keys, candidates, "bucket")
    with scratch_scope() as keep:
        edge_batches = [
            materialize(_similar(pairs, texts, min_similarity))
            for pairs in _iter_pair_batches(
                propose_pairs(members, near, hot), pass_bytes
            )
        ]
        if not any(edges.rows for edges in edge_batches):
            return roots
        edges = materialize(
            union_by_name(*(edges.df for edges in edge_batches if edges.rows))
        )
        components = component_roots(edges)
        relabeled = lookup(
            roots, components.select("id AS root", "root AS merged"), "root", "left"
        )
        relabeled = relabeled.selectExpr("form", "coalesce(merged, root) AS root")
        all_roots = relabeled.union(components.df.select("id", "root"))
        num_partitions = task_count(spark, roots.rows + components.rows)
        updated_roots = keep(
            materialize(all_roots.repartition(num_partitions, "form").distinct())
        )
    roots.release()
    return updated_roots


def _iter_pair_batches(
    candidate_pairs: DataFrame, pass_bytes: int
) -> Iterator[MaterializedTable]:
    """Yield batches of forms ``a, b`` and roots ``src, dst``, releasing each before the next.

    Every pair is included. Only the number of batches is estimated, from a sample of the forms.
    """
    sample_factor = 16
    sample = candidate_pairs.where(f"pmod(own.form, {sample_factor}) = 0")
    text_bytes = "approx_count_distinct(own.form ^ other.form) * avg(least(own.size, other.size))"
    sample_bytes = sample.selectExpr(
        f"{PAIR_BYTES} * count(*) + bigint({text_bytes}) AS bytes"
    )
    estimated_bytes = sample_factor * (
        materialize(sample_bytes, load="sum(bytes)").stats["load"] or 0
    )
    num_batches = estimated_bytes // pass_bytes + 1
    endpoints = ", ".join(
        f"struct({side}.size, {side}.form, {side}.root)" for side in ("own", "other")
    )
    num_partitions = task_count(
        candidate_pairs.sparkSession, estimated_bytes // num_batches // PAIR_BYTES
    )
    for batch_id in range(num_batches):
        batch = candidate_pairs.where(f"pmod(own.form, {num_batches}) = {batch_id}")
        ordered_pairs = batch.selectExpr(
            f"sort_array(array({endpoints})) AS ends"
        ).selectExpr(
            "ends[0].form AS a",
            "ends[1].form AS b",
            "ends[0].root AS src",
            "ends[1].root AS dst",
        )
        pairs = materialize(
            ordered_pairs.repartition(num_partitions, "a", "b").distinct()
        )
        if pairs.rows:
            yield pairs
        pairs.release()


def _propose_top_leader_pairs(
    members: MaterializedTable, near: str, hot: Callable[[], HotKeyBuckets]
) -> DataFrame:
    """Pair each form (``own``) with the most frequent leader of its buckets (``other``)."""
    key_exprs = [
        f"struct({side}.form, {side}.root, {side}.size) AS {side}"
        for side in ("own", "other")
    ]
    pair_counts = (
        _propose_star_pairs(members, near, hot)
        .selectExpr(*key_exprs)
        .groupBy("own", "other")
        .count()
    )
    return aggregate(pair_counts, ["own"], other="max_by(other, struct(count, other))")


def _propose_star_pairs(
    members: MaterializedTable, near: str, hot: Callable[[], HotKeyBuckets]
) -> DataFrame:
    """Pair each member (``own``) with its bucket's leader (``other``), the smallest form hash."""
    leaders = members.derive(aggregate(members.df, ["bucket"], other=f"min({MEMBER})"))
    with_leaders = lookup(members, leaders, "bucket", hot=hot)
    return with_leaders.selectExpr(f"{MEMBER} AS own", "other").where(near)


def _propose_cross_group_pairs(
    members: MaterializedTable, near: str, hot: Callable[[], HotKeyBuckets]
) -> DataFrame:
    """Within each bucket, pair members outside the largest cluster (``own``) with every ``other``."""
    cluster_sizes = aggregate(
        members.df.where("root != form"), ["bucket", "root"], n="count(*)"
    )
    largest_clusters = materialize(
        aggregate(cluster_sizes, ["bucket"], largest="max_by(root, struct(n, root))")
    )
    with_largest = materialize(lookup(members, largest_clusters, "bucket", "left", hot))
    outside_largest = with_largest.where("root IS DISTINCT FROM largest")
    probes = outside_largest.select("bucket", "largest", f"{MEMBER} AS own")
    joined = skew_inner_join(
        probes, with_largest.df.selectExpr("bucket", f"{MEMBER} AS other"), "bucket"
    )
    return joined.where(f"(own.form < other.form OR other.root = largest) AND {near}")


def _similar(
    pairs: MaterializedTable, texts: MaterializedTable, min_similarity: float
) -> DataFrame:
    """Return ``src, dst`` for pairs whose forms ``a`` and ``b`` (the longer) meet the threshold."""
    # Selecting the same columns for both sides lets the two joins reuse one shuffle of the texts.
    joined = pairs.df
    texts = texts.select("form", "narrow", "wide")
    for side in "ab":
        joined = lookup(
            joined,
            texts.keyed_as("form", side),
            side,
            hot=partial(hot_keys, pairs, side),
        )
    max_edits = _allowed_edits("length(b_narrow)", min_similarity)
    lower_bound_check = may_be_within_edit_distance("a_narrow", "b_narrow", max_edits)
    prefilter = f"length(b_narrow) < {BOUNDED_LENGTH} OR {lower_bound_check}"
    exact_check = is_within_edit_distance(
        _decode_text("a_"), _decode_text("b_"), max_edits
    )
    return joined.where(f"IF({prefilter}, {exact_check}, false)").select("src", "dst")
