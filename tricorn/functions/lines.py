"""Parsing and validation of edge lines: two signed 64-bit integers, then optional extra fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]+"


def parse_edge_ids(line_col: str, sep: str = "\t") -> Column:
    """Parse a line into a ``src, dst`` struct. At least one id is null for an invalid line."""
    id_fields = F.substring_index(line_col, sep, 2)
    src = F.substring_index(line_col, sep, 1).try_cast("long").alias("src")
    dst = F.substring_index(id_fields, sep, -1).try_cast("long").alias("dst")
    return F.when(_starts_with_integers(line_col, sep), F.struct(src, dst))


def verdict(line_col: str, sep: str = "\t") -> Column:
    """Return ``good`` or the line's first rejection reason. Whitespace is not trimmed."""
    text = F.col(line_col)
    ids = parse_edge_ids(line_col, sep)
    return (
        F.when(ids["src"].isNotNull() & ids["dst"].isNotNull(), "good")
        .when(text.rlike(r"\A[ \t]*\z"), "blank")
        .when(text.startswith("#"), "comment")
        .when(~text.contains(sep), "missing_field")
        .when(_starts_with_integers(line_col, sep), "out_of_range")
        .otherwise("not_integer")
        .alias("verdict")
    )


def _starts_with_integers(line_col: str, sep: str) -> Column:
    # Use \z because $ would also match before a trailing Unicode line separator.
    escaped_sep = re.escape(sep)
    return F.col(line_col).rlike(
        rf"\A{INTEGER_PATTERN}{escaped_sep}{INTEGER_PATTERN}(?:{escaped_sep}|\z)"
    )
