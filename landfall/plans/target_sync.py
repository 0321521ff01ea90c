"""Bring the warehouse item table in line with its source by writing only the rows that differ."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.reconcile import item_differences, stored_form
from landfall.session import run_folder
from landfall.tables import item_columns, read_table

log = logging.getLogger(__name__)

INSERTED, UPDATED, UNCHANGED, DELETED = "inserted", "updated", "unchanged", "deleted"


def key_changes(source: DataFrame, target: DataFrame, specs: list) -> DataFrame:
    """``item_no``, ``change`` and ``target_copies`` of every item number on either side.

    An item is unchanged if the target has it once and equal in every column; repeated rows count as
    updated, so that one of them is left.  Target rows without an item number are deleted.
    """
    diffs = item_differences(source, target, specs)
    columns = [s.target_column for s in specs if s.target_column != "item_no"]
    differs = F.array_contains(F.array(*[F.col(f"diff.{c}") for c in columns]), True)
    change = (F.when(~F.col("in_source"), DELETED).when(F.col("target_copies") == 0, INSERTED)
              .when((F.col("target_copies") > 1) | differs, UPDATED).otherwise(UNCHANGED))
    return diffs.select("item_no", change.alias("change"), "target_copies")


def sync_target(source: DataFrame, target: DataFrame, specs: list, root: str) -> None:
    """Write below ``root`` what turns ``target`` into ``source``: changes by key, new rows, then counts.

    Rows that agree are never written again.  The counts are written last and complete the sync;
    ``target`` itself stays as it is, so its rows are readable throughout.
    """
    spark = source.sparkSession
    key_changes(source, target, specs).write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    types, by_name = {f.name: f.dataType for f in source.schema.fields}, {s.target_column: s for s in specs}
    stored = [F.col("item_no") if c == "item_no" else stored_form(F.col(c), types[c], by_name[c]).alias(c)
              for c in target.columns]
    written = changes.where(F.col("change").isin(INSERTED, UPDATED)).select("item_no", "change")
    source.select(*stored).join(written, "item_no").select(*target.columns, "change").write.parquet(f"{root}/rows")
    counts = changes.groupBy("change").agg(F.count(F.lit(1)).alias("items"), F.sum("target_copies").alias("rows_before"))
    counts.repartition(1).write.parquet(f"{root}/counts")
    for row in spark.read.parquet(f"{root}/counts").collect():  # one row for each kind of change
        log.info("target sync: %s %d items (%d rows before)", row.change, row["items"], row.rows_before)


def synced_rows(target: DataFrame, root: str) -> DataFrame:
    """The target after the sync below ``root``: its unchanged rows and the written ones, with ``change``."""
    spark = target.sparkSession
    same = spark.read.parquet(f"{root}/changes").where(F.col("change") == UNCHANGED).select("item_no")
    kept = target.join(same, "item_no", "left_semi").select(*target.columns, F.lit(UNCHANGED).alias("change"))
    return kept.unionByName(spark.read.parquet(f"{root}/rows"))


def item_target_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The warehouse item table after a sync with the source, with what happened to each row."""
    target, root = read_table(spark, sf_dir, "target_items"), run_folder(spark, "item_target_sync")
    sync_target(read_table(spark, sf_dir, "item_source"), target, item_columns(spark, sf_dir), root)
    return synced_rows(target, root)
