"""Merging captured item versions into the warehouse item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import load_rule
from landfall.operators.keyed import UNCHANGED, UPDATED, create_keyed, keyed_rows, merge_keyed, publish_keyed
from landfall.session import run_folder
from landfall.tables import read_table

MERGED_COLUMNS = ["description", "unit_price", "unit_price_including_vat", "unit_cost", "blocked",
                  "item_category_code", "vendor_no", "veg", "last_date_modified"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest captured row per item: greatest modification time, then row version, then entry."""
    latest = (changes.groupBy("item_no")
              .agg(F.max(F.struct("last_datetime_modified", "row_version", "entry_no", *MERGED_COLUMNS))
                   .alias("v")))
    return latest.select(
        "item_no",
        *[(load_rule(F.col(f"v.{c}")) if c in ("description", "item_category_code")
           else F.to_date(F.col(f"v.{c}")) if c == "last_date_modified"
           else F.col(f"v.{c}")).alias(c) for c in MERGED_COLUMNS])


def one_per_item(target: DataFrame) -> DataFrame:
    """The merged columns of a warehouse table whose repeated rows are identical."""
    return (target.groupBy("item_no").agg(F.max(F.struct(*MERGED_COLUMNS)).alias("t"))
            .select("item_no", *[F.col(f"t.{c}").alias(c) for c in MERGED_COLUMNS]))


def merge_latest_versions(target: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Merge the latest captured version of each item into a keyed table below ``root`` that starts as ``target``.

    Items with a captured version take its values, the others keep the target's.  Only parts of the
    table with an item that differs are written again.  Returns the merged table; ``change`` tells
    ``updated`` (also if the version has the values that the target had), ``inserted`` or ``unchanged``.
    """
    spark = target.sparkSession
    create_keyed(one_per_item(target), "item_no", root)
    merged = merge_keyed(spark, root, latest_changes(changes))
    change = F.when(F.col("change") == UNCHANGED, UPDATED).otherwise(F.coalesce("change", F.lit(UNCHANGED)))
    return keyed_rows(spark, root).join(merged, "item_no", "left").withColumn("change", change)


def item_change_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest version of each changed item into the warehouse item table, which the catalog names ``item_merged``."""
    root = run_folder(spark, "item_change_upsert")
    merged = merge_latest_versions(read_table(spark, sf_dir, "target_items"), read_table(spark, sf_dir, "item_changes"), root)
    publish_keyed(spark, root, "item_merged")
    return merged


# Reference SQL (DuckDB) of the upsert; the tests compare the job with it.

_LOAD_RULE = ("CASE WHEN regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') IN ('', 'NULL') THEN NULL "
              "ELSE regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END")


def _merged_sql(column: str) -> str:
    if column in ("description", "item_category_code"):
        changed = _LOAD_RULE.format(c=f"l.{column}")
    elif column == "last_date_modified":
        changed = f"CAST(l.{column} AS DATE)"
    else:
        changed = f"l.{column}"
    return f"CASE WHEN l.item_no IS NOT NULL THEN {changed} ELSE c.{column} END AS {column}"


UPSERT_SQL = (
    "WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT item_no, " + ", ".join(MERGED_COLUMNS)
    + ", row_number() OVER (PARTITION BY item_no ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in MERGED_COLUMNS) + ") AS rn FROM target_items) WHERE rn = 1),\n"
    "latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY item_no ORDER BY "
    "last_datetime_modified DESC, row_version DESC, entry_no DESC) AS rn FROM item_changes) WHERE rn = 1)\n"
    "SELECT coalesce(l.item_no, c.item_no) AS item_no, " + ", ".join(_merged_sql(c) for c in MERGED_COLUMNS) + ",\n"
    "       CASE WHEN l.item_no IS NOT NULL AND c.item_no IS NOT NULL THEN 'updated'\n"
    "            WHEN l.item_no IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS change\n"
    "FROM latest l FULL OUTER JOIN cur c ON l.item_no = c.item_no\n")
