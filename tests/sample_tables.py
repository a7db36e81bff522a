"""Small input tables that cover edge cases. All values are synthetic test data."""

from __future__ import annotations

import random
from functools import cache
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tricorn.functions.numbers import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from tricorn.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HUB, SECOND_HUB = 5_000_000_000, 17_000
START_MICROS = 20_148 * MICROS_PER_DAY
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}

# Synthetic, deliberately malformed or unusual lines, mapped to their expected parse status.
EDGE_CASE_LINES = {
    "\ufeff1\t2": "not_integer",
    "1\t2": "good",
    "+1\t-2\tfurther\tfields": "good",
    "3\t4\t": "good",
    '5\t6\t"größe 友': "good",
    f"{'0' * 40}7\t-{'0' * 40}": "good",
    f"{LOWEST}\t{HIGHEST}": "good",
    "8\t9\t" + "x" * 40_000: "good",
    "": "blank",
    " \t ": "blank",
    "# 1\t2": "comment",
    " # 1": "missing_field",
    "1,2": "missing_field",
    "1 2": "missing_field",
    "\u00a0": "missing_field",
    f"{HIGHEST + 1}\t2": "out_of_range",
    f"2\t{LOWEST - 1}\tx": "out_of_range",
    "1\t": "not_integer",
    "1\t\t2": "not_integer",
    " 1\t2": "not_integer",
    "1\t2 ": "not_integer",
    "1\t2\u2028": "not_integer",
    "1.0\t2": "not_integer",
    '"1"\t"2"': "not_integer",
    "١\t٢": "not_integer",
    "src\tdst": "not_integer",
    "+\t-": "not_integer",
}


@cache
def odd_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    friendships = _generate_friendships(rng)
    pairs = sorted({row for row in friendships if None not in row and row[0] != row[1]})
    nodes = sorted({node for pair in pairs for node in pair})
    handles = [None, " pad ", "友"]
    areas = [None, "", "Ash", "ash", "Ash"]
    link_types = ["FriendsWith"] * 4 + ["Follows", "friendswith"]
    parts = [*range(25), None, LOWEST]
    suppliers = [*range(9), None]
    return {
        "friendships": friendships,
        "edge_lines": _generate_edge_lines(rng, pairs),
        "friend_events": _generate_friend_events(rng, pairs),
        "friend_requests": _generate_friend_requests(rng, nodes),
        "accounts": [
            (node, rng.choice(handles), rng.choice(areas), None)
            for node in [*nodes[3:], 999_999]
        ],
        "account_reviews": [
            (i, node, rng.choice([True, False, False, None]), START_MICROS)
            for i, node in enumerate([*rng.choices(nodes, k=120), 999_999])
        ]
        + [(-1, HUB, True, START_MICROS)],
        "stored_links": [
            (3 * i - 50, *pair, rng.choice(link_types), START_MICROS)
            for i, pair in enumerate(
                rng.choices([*pairs[:60], (4, 4), (1, 888), (888, 1)], k=200)
            )
        ],
        "lineitem": [
            (rng.randrange(90), rng.choice(parts), rng.choice(suppliers))
            for _ in range(300)
        ]
        + [(7, 3, supplier) for supplier in [*range(40), HIGHEST]],
    }


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; any missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read(folder: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def _generate_friendships(rng: random.Random) -> list[tuple]:
    base_nodes = [LOWEST, -5, *range(36), HIGHEST]
    edges = [pair for pair in combinations(base_nodes, 2) if rng.random() < 0.17]
    edges += [(HUB, node) for node in base_nodes if rng.random() < 0.8]
    edges += [(SECOND_HUB, node) for node in [*base_nodes[::2], HUB]]
    edges += combinations([0, 1, *range(100, 106)], 2)
    edges += combinations([LOWEST, HIGHEST, 104, 105], 2)
    edges += pairwise([2, *range(200, 230)])
    triangle_strip = range(300, 312)
    edges += [*pairwise(triangle_strip), *zip(triangle_strip, triangle_strip[2:])]
    edges += [
        (400, 401),
        (401, 402),
        (400, 402),
        (402, 403),
        (403, 404),
        (402, 404),
        (500, 501),
    ]
    directions = [(1, -1), (1,), (-1,), (1, 1, -1)]
    rows = [edge[::step] for edge in edges for step in rng.choice(directions)]
    rows += [
        (None, 1),
        (1, None),
        (None, None),
        (3, 3),
        (3, 3),
        (600, 600),
        (601, None),
    ]
    rows += [(HUB, 0)] * 400
    rng.shuffle(rows)
    return rows


def _generate_edge_lines(rng: random.Random, pairs: list[tuple]) -> list[tuple]:
    lines = [("_odd/名=" * 50, text) for text in EDGE_CASE_LINES] * 2 + [
        ("only_mark", "\ufeff7\t8")
    ]
    file_names = ["edges_0.csv", "edges_1.csv.gz", ".hidden"]
    lines += [
        (rng.choice(file_names), f"{a}\t{b}") for a, b in [*pairs, *pairs[:40], (9, 9)]
    ]
    return [
        (1000 * i - 5, file_name, text) for i, (file_name, text) in enumerate(lines)
    ]


def _generate_friend_events(rng: random.Random, pairs: list[tuple]) -> list[tuple]:
    changes, active_nodes = [], [*range(14), 700, 701, HUB]
    for _ in range(150):
        event_time = (
            START_MICROS
            + rng.choice([0, 1, 2, 9]) * MICROS_PER_DAY
            + rng.randrange(30) * 7 * MICROS_PER_MINUTE
        )
        event_type = rng.choice(["add", "add", "remove"])
        pair = rng.choice(pairs) if rng.random() < 0.4 else rng.sample(active_nodes, 2)
        changes.append((*pair, event_type, event_time))
        if rng.random() < 0.8:
            changes.append(
                (
                    *pair[::-1],
                    event_type,
                    event_time
                    + rng.choice(
                        [0, 5, -MICROS_PER_HOUR, MICROS_PER_HOUR, MICROS_PER_HOUR + 1]
                    ),
                )
            )
    # Bursts of add events: gaps of exactly ten minutes, one slightly longer, and repeated targets.
    changes += [
        (800, i, "add", START_MICROS + i * 10 * MICROS_PER_MINUTE + (i > 11))
        for i in range(23)
    ]
    changes += [
        (801, i % 9, "add", START_MICROS + MICROS_PER_DAY - 3 + i) for i in range(15)
    ]
    changes += [
        (802, i, "add", START_MICROS + 8 * MICROS_PER_DAY + i * 9 * MICROS_PER_MINUTE)
        for i in range(30)
    ]
    # A node that loses its only edge and later gains another, then two events with the same timestamp.
    changes += [
        (500, 501, "remove", START_MICROS),
        (500, 3, "add", START_MICROS + 9 * MICROS_PER_DAY),
    ]
    changes += [(400, 401, "add", START_MICROS), (401, 400, "remove", START_MICROS)]
    changes += [
        (1, 2, event_type, START_MICROS + 20 * MICROS_PER_DAY)
        for event_type in (None, "", "ADD", "remove ", "mute")
    ]
    changes += [
        (None, 2, "add", START_MICROS),
        (2, None, "remove", START_MICROS),
        (2, 2, "add", START_MICROS),
    ]
    delays = [
        1,
        1,
        1,
        -MICROS_PER_MINUTE,
        MICROS_PER_HOUR,
        MICROS_PER_HOUR + 1,
        12 * MICROS_PER_DAY,
    ]
    events = [
        (i, *row, row[3] + rng.choice(delays)) for i, row in enumerate(changes, -9)
    ]
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events


def _generate_friend_requests(rng: random.Random, nodes: list[int]) -> list[tuple]:
    ids = [*nodes[:45], HUB, HUB, SECOND_HUB, HIGHEST, 999_998, 999_999, None]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(200)]
    pairs += [(HUB, SECOND_HUB), (SECOND_HUB, HUB), (1, 1), (999_998, 999_999)]
    responses = [True, False, None]
    return [
        (i, *pair, START_MICROS, rng.choice(responses))
        for i, pair in enumerate(pairs, -20)
    ]
