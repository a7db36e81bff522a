"""SQL strings for counting, hashing and time arithmetic in ``selectExpr`` and ``where``."""

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def pair_count(n: str) -> str:
    """Return SQL for the number of unordered pairs among ``n`` items."""
    return f"(CAST({n} AS BIGINT) * ({n} - 1) div 2)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for the quotient as a double, or 0 when the divisor is 0."""
    return f"coalesce(CAST({dividend} AS DOUBLE) / nullif({divisor}, 0), 0D)"


def uniform(seed: int, *columns: str) -> str:
    """Return SQL that hashes the seed and columns to a deterministic value in [0, 1).

    Unlike ``rand``, it does not depend on partitioning, row order or task retries.
    """
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(columns)}), 11) / {2**53}D)"
    )


def period_index(timestamp: str, micros: int) -> str:
    """Return SQL counting whole periods since the epoch, regardless of the session time zone."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {micros})) div {micros})"
