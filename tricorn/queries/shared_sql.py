"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""


def _build_graph_ctes(source_table: str) -> str:
    return f"""
edges AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
          FROM {source_table} WHERE src <> dst),
arcs AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
nodes AS (SELECT src AS id, count(*) AS degree FROM arcs GROUP BY src),
triples AS (SELECT x.src AS a, x.dst AS b, y.dst AS c
            FROM edges x JOIN edges y ON y.src = x.dst
                         JOIN edges z ON z.src = x.src AND z.dst = y.dst),
corners AS (SELECT a AS id, b AS src, c AS dst FROM triples
            UNION ALL SELECT b, a, c FROM triples UNION ALL SELECT c, a, b FROM triples),
node_triangles AS (SELECT id, degree, count(src) AS triangles
                   FROM nodes LEFT JOIN corners USING (id) GROUP BY id, degree),
ties AS (SELECT src, dst, s.degree AS src_degree, d.degree AS dst_degree,
                count(corners.id) AS support
         FROM edges LEFT JOIN corners USING (src, dst)
              JOIN nodes s ON s.id = src JOIN nodes d ON d.id = dst GROUP BY ALL),
ranks AS (SELECT *, row_number() OVER (ORDER BY degree, id) AS place FROM nodes),
upward AS (SELECT src, dst, d.place FROM arcs JOIN ranks s ON s.id = src JOIN ranks d ON d.id = dst
           WHERE s.place < d.place),
wedges AS (SELECT x.src AS apex, x.dst AS v, y.dst AS w
           FROM upward x JOIN upward y ON x.src = y.src AND x.place < y.place),
triangles AS (SELECT wedges.* FROM wedges JOIN arcs ON src = v AND dst = w),
subgraph_edges AS (SELECT apex, v AS src, w AS dst, 'rim' AS kind FROM triangles
                   UNION SELECT apex, apex, v, 'spoke' FROM triangles
                   UNION SELECT apex, apex, w, 'spoke' FROM triangles)"""


# The simple undirected graph of friendships. `triples` finds triangles without using degrees.
GRAPH = _build_graph_ctes("friendships")

LINES = """
fields AS (SELECT *, split_part(line_text, chr(9), 1) AS one,
                  split_part(line_text, chr(9), 2) AS two
           FROM edge_lines),
lines AS (SELECT *, regexp_full_match(one, '[+-]?[0-9]+') AND regexp_full_match(two, '[+-]?[0-9]+')
                      AS integers,
                 IF(integers, TRY_CAST(one AS BIGINT), NULL) AS src,
                 IF(integers, TRY_CAST(two AS BIGINT), NULL) AS dst
          FROM fields),
good AS (SELECT src, dst FROM lines WHERE src IS NOT NULL AND dst IS NOT NULL)"""

FILE_GRAPH = f"{LINES}, {_build_graph_ctes('good')}"

EVENTS = """
counted AS (SELECT DISTINCT * FROM friend_events
            WHERE src <> dst AND event_type IN ('add', 'remove')),
adds AS (SELECT * FROM counted WHERE event_type = 'add')"""

# The friendship graph before and after applying all events.
CHANGED_GRAPH = f"""{GRAPH}, {EVENTS},
decided AS (SELECT least(src, dst) AS low, greatest(src, dst) AS high, event_type, event_id
            FROM counted
            QUALIFY row_number() OVER (PARTITION BY low, high
                                       ORDER BY event_time DESC, event_id DESC) = 1),
next_edges AS (SELECT coalesce(src, low) AS src, coalesce(dst, high) AS dst,
                      src IS NULL AS is_new, event_id AS last_event_id
               FROM edges FULL JOIN decided ON src = low AND dst = high
               WHERE event_type IS DISTINCT FROM 'remove'),
next_triples AS (SELECT x.src AS a, x.dst AS b, y.dst AS c
                 FROM next_edges x JOIN next_edges y ON y.src = x.dst
                                   JOIN next_edges z ON z.src = x.src AND z.dst = y.dst)"""
