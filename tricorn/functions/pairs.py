"""SQL expressions over pairs and triples of node ids."""

EDGE_COLUMNS = ["src", "dst"]

# True when src precedes dst in degree order: ascending degree, with ties broken by lower id.
IS_FORWARD = "(src_degree < dst_degree OR (src_degree = dst_degree AND src < dst))"

# Unpivot the triangle a < b < c into one row per edge.
TRIANGLE_EDGES_SQL = "stack(3, a, b, a, c, b, c) AS (src, dst)"


def ordered_pair(left: str = "src", right: str = "dst") -> tuple[str, str]:
    """Return SQL expressions that select the lower id as ``src`` and the higher as ``dst``."""
    return f"least({left}, {right}) AS src", f"greatest({left}, {right}) AS dst"


def ordered_triple(x: str, y: str, z: str) -> tuple[str, str, str]:
    """Return SQL expressions that sort three values ascending into ``a``, ``b`` and ``c``."""
    return (
        f"least({x}, {y}, {z}) AS a",
        f"greatest(least({x}, {y}), least(greatest({x}, {y}), {z})) AS b",
        f"greatest({x}, {y}, {z}) AS c",
    )


def slice_after(array: str, position: str) -> str:
    """Return SQL for the array elements after a zero-based position."""
    return f"slice({array}, {position} + 2, size({array}))"
