"""Reports over links between items: replenish-as chains and substitution families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import pointer_key, trim_blank
from landfall.operators.graph import connected_components, resolve_pointers
from landfall.tables import read_table


def replenish_chain_resolve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follow every replenish-as pointer to the item actually replenished, flagging loops and dead ends."""
    items = read_table(spark, sf_dir, "item_source")
    pointers = (items.select(F.col("item_no").alias("node"), pointer_key("replenish_as_item_no").alias("target"))
                .where(F.col("target").isNotNull()))
    resolved = resolve_pointers(items.select(F.col("item_no").alias("node")), pointers)
    return resolved.select(F.col("node").alias("item_no"), F.col("final").alias("final_no"),
                           F.col("hops").cast("int").alias("hops"), "outcome")


def alternative_item_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Substitution families: items connected through alternative-item links, in either direction."""
    items = read_table(spark, sf_dir, "item_source")
    known = items.select(F.col("item_no").alias("b"))
    links = (items.select(F.col("item_no").alias("a"), trim_blank("alternative_item_no").alias("b"))
             .join(known, "b", "left_semi").where(F.col("a") != F.col("b")))
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("item_no"), F.col("component").alias("family_no"), "family_size"))


# Reference SQL (DuckDB): the same answers by walking every chain and every link one step at a time.

_TRIMMED = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

REPLENISH_CHAINS_SQL = f"""
WITH RECURSIVE ptr AS (
  SELECT item_no AS node, {_TRIMMED.format(c="replenish_as_item_no")} AS target FROM item_source
  WHERE replenish_as_item_no IS NOT NULL
    AND {_TRIMMED.format(c="replenish_as_item_no")} NOT IN ('', 'NULL')),
walk AS (
  SELECT node AS start, target AS cur, 1 AS hops, [node] AS path FROM ptr
  UNION ALL
  SELECT w.start, p.target, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN ptr p ON p.node = w.cur
  WHERE w.cur IN (SELECT item_no FROM item_source) AND NOT list_contains(w.path, w.cur)),
ends AS (
  SELECT start, cur, hops,
         CASE WHEN cur NOT IN (SELECT item_no FROM item_source) THEN 'dangling'
              WHEN list_contains(path, cur) THEN 'cycle'
              WHEN cur NOT IN (SELECT node FROM ptr) THEN 'resolved' END AS outcome
  FROM walk)
SELECT start AS item_no, CASE WHEN outcome = 'cycle' THEN NULL ELSE cur END AS final_no,
       CAST(hops AS INTEGER) AS hops, outcome
FROM ends WHERE outcome IS NOT NULL
"""

SUBSTITUTION_FAMILIES_SQL = f"""
WITH RECURSIVE links AS (
  SELECT item_no AS a, {_TRIMMED.format(c="alternative_item_no")} AS b FROM item_source
  WHERE {_TRIMMED.format(c="alternative_item_no")} IN (SELECT item_no FROM item_source)
    AND {_TRIMMED.format(c="alternative_item_no")} <> item_no),
e AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT a AS node, b AS other FROM e
          UNION SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a),
family AS (SELECT node, other FROM reach UNION SELECT node, node FROM reach)
SELECT node AS item_no, min(other) AS family_no, count(DISTINCT other) AS family_size
FROM family GROUP BY node
"""
