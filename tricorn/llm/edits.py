"""Pure SQL predicates for whether two texts are within a given edit distance.

Computing the edit distance is quadratic in the threshold, even for very different texts. A
lower-bound prefilter rejects nearly all such pairs much faster, with no false negatives.
"""

from __future__ import annotations

# Levenshtein thresholds to try first, since the cost grows with the threshold.
EDIT_LIMITS = (12, 48, 192, 768, 3072, 12288)
# Lengths of the segments of one text to search for in the other. They only affect performance.
SEGMENT_WIDTHS = (3, 4, 5, 6, 8, 12, 18, 27, 40, 80, 160, 320)


def to_low_bytes(text: str) -> str:
    """Return SQL that extracts each character's low byte, allowing constant-time indexing."""
    low_bytes = (
        f"unhex(regexp_replace(hex(encode({text}, 'UTF-32')), '.{{6}}(..)', '$1'))"
    )
    return f"IF({text} RLIKE r'\\A[\\x00-\\xff]*+\\z', encode({text}, 'ISO-8859-1'), {low_bytes})"


def from_low_bytes(low_bytes: str) -> str:
    """Return SQL that inverts ``to_low_bytes`` for Latin-1 text."""
    return f"decode({low_bytes}, 'ISO-8859-1')"


def may_be_within_edit_distance(shorter: str, longer: str, max_edits: str) -> str:
    """Return a SQL predicate that is false only if the edit distance exceeds ``max_edits``.

    Both texts must be encoded with ``to_low_bytes``. An unedited segment of the longer text also
    occurs in the shorter one, shifted no further than the edits allow, so each unmatched segment
    requires its own edit. Unmatched segments are consumed greedily, and the pair is rejected if
    there are more than ``max_edits`` of them.
    """
    length_diff = f"(length({longer}) - length({shorter}))"
    # A shift beyond the length difference must be reversed later, so it costs twice the edits.
    slack = f"int(({max_edits} - {length_diff}) / 2)"
    # Left-pad so that each segment and its search window start at the same offset.
    padded = f"concat(binary(space({length_diff} + {slack})), {shorter})"
    # Referencing the columns directly in the inner lambda would copy them once per segment.
    pair = f"struct({padded} AS a, {longer} AS b, {length_diff} + 2 * {slack} AS reach)"
    sentinel = 2**31 - 1
    when_clauses = " ".join(
        f"WHEN NOT contains(substring(p.a, at, p.reach + {width}), substring(p.b, at, {width}))"
        f" THEN at + {width}"
        for width in SEGMENT_WIDTHS
    )
    advance_lambda = f"(at, edit) -> CASE WHEN at = {sentinel} THEN at {when_clauses} ELSE {sentinel} END"
    end_offset = f"aggregate(sequence(0, {max_edits}), 1, {advance_lambda})"
    return f"exists(array({pair}), p -> {end_offset} > length(p.b) + 1)"


def is_within_edit_distance(a: str, b: str, max_edits: str) -> str:
    """Return a SQL predicate for whether two texts are at most ``max_edits`` edits apart."""
    # A failed attempt is wasted work, so only try thresholds well below the final one.
    attempts = [
        *((f"{max_edits} >= {4 * limit}", limit) for limit in EDIT_LIMITS),
        ("true", max_edits),
    ]
    predicates = [
        f"({guard} AND levenshtein({a}, {b}, {limit}) >= 0)"
        for guard, limit in attempts
    ]
    return f"({' OR '.join(predicates)})"
