"""Read and write edge list files: one ``src<TAB>dst`` per line, with optional trailing fields."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.lines import parse_edge_ids, verdict
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import lookup
from tricorn.plans.storage import get_file_system, materialize

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINES_PER_PART = 1_000_000
SAFE_FILE_NAME_PATTERN = "^[A-Za-z0-9._-]{0,200}[A-Za-z0-9]$"
IS_VALID_LINE = "src IS NOT NULL AND dst IS NOT NULL"
QUARANTINE_SCHEMA = "file_path STRING, line_text STRING, verdict STRING"
# Commit markers, checksums and working directories, plus partition directories (which Spark reads).
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_.*|\..*\.crc|\.DS_Store|_.*=.*"
)


class HiddenFileError(ValueError):
    """Raised when Spark would skip an edge file because its name marks it as hidden."""


def read_edge_list(
    spark: SparkSession, path: str, sep: str = "\t", quarantine: str | None = None
) -> DataFrame:
    """Read one raw ``src, dst`` row per line from the files under ``path``.

    The default is strict mode: a malformed line fails any query that evaluates it, even one
    that selects a single column. Passing a ``quarantine`` directory enables lenient mode:
    malformed lines are written there eagerly and dropped from the result. A hidden file that
    Spark would skip raises an error in strict mode and logs a warning in lenient mode.
    """
    lines = read_lines(spark, path, sep, strict=quarantine is None)
    if quarantine is None:
        return extract_edges_strict(lines)
    edges, _ = extract_edges_lenient(lines, quarantine, sep)
    return edges


def read_lines(
    spark: SparkSession, path: str, sep: str = "\t", strict: bool = False
) -> DataFrame:
    """Read and parse the lines of all files under ``path``; see ``parse_lines``."""
    check_hidden_files(spark, path, strict)
    return parse_lines(spark.read.text(path, recursiveFileLookup=True), sep)


def check_hidden_files(spark: SparkSession, path: str, strict: bool) -> None:
    """Raise or warn if Spark would skip a non-metadata path due to a leading ``_`` or ``.``."""

    def glob_statuses(pattern: str):
        fs, glob_path = get_file_system(spark.sparkContext, pattern)
        return fs.globStatus(glob_path) or []

    dir_pattern = path.rstrip("/")
    while len(glob_statuses(f"{dir_pattern}/*")):
        for status in glob_statuses(f"{dir_pattern}/[._]*"):
            if not METADATA_FILE_PATTERN.fullmatch(status.getPath().getName()):
                message = (
                    f"Spark skips {status.getPath().toString()} because of its name."
                )
                if strict:
                    raise HiddenFileError(message)
                log.warning(message)
        dir_pattern += "/*"


def parse_lines(text_df: DataFrame, sep: str = "\t") -> DataFrame:
    """Parse a batch or streaming text source into ``file_path, line_text, src, dst``."""
    lines = text_df.selectExpr("_metadata.file_path", "value AS line_text")
    # Use a generator so parsing runs once per line instead of being inlined into each later filter.
    return lines.select("*", F.inline(F.array(parse_edge_ids("line_text", sep))))


def filter_valid_edges(lines: DataFrame) -> DataFrame:
    """Return ``src, dst`` for the valid lines."""
    return lines.where(IS_VALID_LINE).select("src", "dst")


def bad_lines(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Return ``file_path, line_text, verdict`` for the malformed lines."""
    return lines.where(f"NOT ({IS_VALID_LINE})").select(
        "file_path", "line_text", verdict("line_text", sep)
    )


def extract_edges_strict(lines: DataFrame) -> DataFrame:
    """Return ``src, dst`` per line; evaluating a malformed line raises an error that quotes it."""
    error_expr = "raise_error(concat('Bad edge line in ', file_path, ': ', line_text))"
    # A generator is never pruned, and filters on its output cannot be pushed down past it.
    return lines.selectExpr(
        f"inline(IF({IS_VALID_LINE}, array(struct(src, dst)), {error_expr}))"
    )


def extract_edges_lenient(
    lines: DataFrame, quarantine: str, sep: str = "\t"
) -> tuple[DataFrame, int]:
    """Return the valid edges and the count of malformed lines written to ``quarantine``.

    That path must not exist yet. The parsed lines are materialized, so the text is read and
    parsed only once however often the edges are used.
    """
    quarantine_exprs = (
        f"IF({IS_VALID_LINE}, NULL, {name}) AS {name}"
        for name in ("file_path", "line_text")
    )
    parsed = materialize(
        lines.selectExpr("src", "dst", *quarantine_exprs), bad="count(line_text)"
    )
    bad_lines(parsed.df, sep).write.parquet(quarantine)
    return filter_valid_edges(parsed.df), parsed.stats["bad"]


def count_lines_by_verdict(edge_lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Count ``line_id, file_name, line_text`` rows by file and validation verdict."""
    classified = edge_lines.select("file_name", "line_id", verdict("line_text", sep))
    return aggregate(
        classified,
        ["file_name", "verdict"],
        line_count="count(*)",
        first_line_id="min(line_id)",
    )


def write_edge_list(edges: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``src, dst`` as text files without a header. Fails if ``path`` exists."""
    edges.select(F.concat_ws(sep, "src", "dst")).write.text(path)


def restore_text_files(
    lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore text files from a table of ``line_id, file_name, line_text``.

    Each ``file_name`` gets a partition directory containing one text file. Files with more than
    ``lines_per_part`` lines are split into parts to spread the write across tasks.
    Names that a file system might reject are replaced by their SHA-1 hash.
    """
    file_layout = aggregate(lines, ["file_name"], lines="count(*)").selectExpr(
        "file_name",
        f"IF(file_name RLIKE '{SAFE_FILE_NAME_PATTERN}', file_name, sha1(file_name)) AS file",
        f"ceil(lines / {lines_per_part}) AS parts",
    )
    bucketed = lookup(lines, materialize(file_layout), "file_name").selectExpr(
        "file", "pmod(xxhash64(line_id), parts) AS part", "line_id", "line_text"
    )
    numbered = bucketed.selectExpr(
        "*", "row_number() OVER (PARTITION BY file, part ORDER BY line_id) AS position"
    )
    # Readers strip one byte order mark (BOM) from the start of a file. If the first line
    # itself starts with a BOM, prepend another so that the original is preserved.
    needs_bom = f"position = 1 AND startswith(line_text, '{BYTE_ORDER_MARK}')"
    value_expr = f"concat(IF({needs_bom}, '{BYTE_ORDER_MARK}', ''), line_text) AS value"
    sorted_lines = numbered.sortWithinPartitions("file", "part", "line_id")
    sorted_lines.selectExpr("file", "part", value_expr).write.partitionBy(
        "file", "part"
    ).text(path)
