"""Queries on the co-purchase and supplier-part graphs derived from ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators import baskets, motifs
from tricorn.sources.tables import load_table

COPURCHASES = """
pairs AS (SELECT x.l_partkey AS src, y.l_partkey AS dst, count(DISTINCT l_orderkey) AS weight
          FROM lineitem x JOIN lineitem y USING (l_orderkey)
          WHERE x.l_partkey < y.l_partkey GROUP BY ALL),
triples AS (SELECT x.src AS part_a, x.dst AS part_b, y.dst AS part_c,
                   least(x.weight, y.weight, z.weight) AS min_weight,
                   x.weight + y.weight + z.weight AS total_weight
            FROM pairs x JOIN pairs y ON y.src = x.dst
                         JOIN pairs z ON z.src = x.src AND z.dst = y.dst)"""


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    line_items = load_table(spark, data_dir, "lineitem")
    return line_items.selectExpr("l_orderkey AS basket", "l_partkey AS item")


def copurchase_total_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes, edges and triangles in the graph of parts ordered together."""
    return baskets.cooccurrence_totals(_load_order_lines(spark, data_dir))


COPURCHASE_TOTAL_TRIANGLES_SQL = f"""WITH {COPURCHASES}
SELECT (SELECT count(*) FROM (SELECT src FROM pairs UNION SELECT dst FROM pairs)) AS nodes,
       (SELECT count(*) FROM pairs) AS edges, count(*) AS triangles
FROM triples"""


def copurchase_strongest_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 part triangles, ranked by minimum pairwise co-purchase count."""
    top_triangles = baskets.strongest_triangles(
        _load_order_lines(spark, data_dir), top=100
    )
    return top_triangles.withColumnsRenamed(
        {"a": "part_a", "b": "part_b", "c": "part_c"}
    )


COPURCHASE_STRONGEST_TRIANGLES_SQL = f"""WITH {COPURCHASES}
SELECT row_number() OVER (ORDER BY min_weight DESC, total_weight DESC, part_a, part_b, part_c)::INT
         AS place, *
FROM triples QUALIFY place <= 100"""


def supplier_butterflies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's butterflies: pairs of parts shared with another supplier."""
    counts = motifs.butterflies(
        load_table(spark, data_dir, "lineitem"), "l_suppkey", "l_partkey"
    )
    return counts.selectExpr("key AS supplier", "degree AS parts", "butterflies")


SUPPLIER_BUTTERFLIES_SQL = """
WITH links AS (SELECT DISTINCT l_suppkey AS supplier, l_partkey AS item FROM lineitem
               WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL),
shared AS (SELECT x.supplier, y.supplier AS partner, count(*) AS n
           FROM links x JOIN links y USING (item) GROUP BY ALL)
SELECT supplier, max(n) AS parts,
       sum(IF(partner = supplier, 0, n * (n - 1) // 2))::BIGINT AS butterflies
FROM shared GROUP BY supplier"""
