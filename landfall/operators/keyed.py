"""A warehouse table that is changed by key, part by part.

Rows are dealt to a fixed number of parts by a hash of their key.  A merge writes new versions of only
those parts whose rows really change, and then one small list of them.  Writing the list is the switch:
readers take each part's newest listed version, so they see all of a merge or nothing of it.

Layout below the table's folder::

    layout/                   key column and number of parts
    rows/merge=<id>/part=<n>  the rows of a part as a merge left them
    current/merge=<id>        the parts that the merge rewrote
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import stage

INSERTED, UPDATED, UNCHANGED, DELETED = "inserted", "updated", "unchanged", "deleted"
ROWS_PER_PART = 1_000_000


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _layout(spark: SparkSession, root: str) -> tuple[str, int]:
    row = spark.read.parquet(f"{root}/layout").first()
    return row["key"], row["parts"]


def _publish(rows: DataFrame, parts: DataFrame, root: str) -> None:
    """Write ``rows`` as the new versions of ``parts``, then list those parts, which switches readers to them."""
    merge = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows.repartition("part").write.partitionBy("part").parquet(f"{root}/rows/merge={merge}")
    parts.repartition(1).write.parquet(f"{root}/current/merge={merge}")


def create_keyed(rows: DataFrame, key: str, root: str, rows_per_part: int = ROWS_PER_PART) -> None:
    """Start a keyed table below ``root`` with ``rows``; repeated and null keys are kept as they are."""
    spark = rows.sparkSession
    parts = max(1, -(-rows.count() // rows_per_part))
    spark.range(1).select(F.lit(key).alias("key"), F.lit(parts).alias("parts")).write.parquet(f"{root}/layout")
    spark.createDataFrame([], rows.schema).write.parquet(f"{root}/rows/merge=columns/part=-1")  # holds the columns of an empty table
    _publish(rows.withColumn("part", _part(key, parts)), spark.range(parts).select(F.col("id").cast("int").alias("part")), root)


def _current(spark: SparkSession, root: str) -> DataFrame:
    newest = spark.read.parquet(f"{root}/current").groupBy("part").agg(F.max("merge").alias("merge"))
    # One row for each part of the table, so only the newest folders are read.
    return spark.read.parquet(f"{root}/rows").join(F.broadcast(newest), ["merge", "part"], "left_semi").drop("merge")


def keyed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The table as the last merge left it, for any session that can read ``root``."""
    return _current(spark, root).drop("part")


def publish_keyed(spark: SparkSession, root: str, target: str) -> None:
    """Name the table in the catalog.  The view follows later merges without being replaced."""
    columns = ", ".join(f"`{c}`" for c in keyed_rows(spark, root).columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{target}` AS SELECT {columns} FROM parquet.`{root}/rows` LEFT SEMI JOIN "
              f"(SELECT part, max(merge) AS merge FROM parquet.`{root}/current` GROUP BY part) USING (merge, part)")


def merge_keyed(spark: SparkSession, root: str, rows: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """Put ``rows`` (one for each key) in place of those with the same key, and drop the keys in ``gone``.

    Returns ``change`` for every key given: ``inserted``, ``updated`` (also where a key was repeated),
    ``unchanged``, or ``deleted``.  Parts in which nothing changes keep their files, so a merge of the same
    rows again writes none.  A merge that stops on the way leaves the table as it was.
    """
    key, parts = _layout(spark, root)
    names = [c for c in _current(spark, root).columns if c != "part"]
    given = rows.select(*names).withColumn("_gone", F.lit(False))
    if gone is not None:
        nothing = [F.col(key) if c == key else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in names]
        given = given.union(gone.select(*nothing, F.lit(True)))
    given = stage(spark, given.withColumn("part", _part(key, parts)), "merge-given")
    touched = given.select("part").distinct()  # at most the table's parts
    before = _current(spark, root).join(F.broadcast(touched), "part", "left_semi")

    same = F.struct(*(f"old.{c}" for c in names)).eqNullSafe(F.struct(*(f"new.{c}" for c in names)))
    found = (given.alias("new").join(before.alias("old"), F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")), "left")
             .groupBy(F.col(f"new.{key}").alias(key), F.col("new.part").alias("part"), F.col("new._gone").alias("_gone"))
             .agg(F.count("old.part").alias("copies"), F.min(same).alias("same")))
    change = (F.when(F.col("_gone"), F.when(F.col("copies") > 0, DELETED).otherwise(UNCHANGED)).when(F.col("copies") == 0, INSERTED)
              .when((F.col("copies") == 1) & F.col("same"), UNCHANGED).otherwise(UPDATED))
    changes = stage(spark, found.select(key, "part", change.alias("change")), "merge-changes")

    real = changes.where(F.col("change") != UNCHANGED)
    rewritten = stage(spark, real.select("part").distinct(), "merge-parts")
    if rewritten.limit(1).count():
        equal = lambda a, b: a[key].eqNullSafe(b[key])
        kept = before.join(F.broadcast(rewritten), "part", "left_semi")
        kept = kept.join(real, equal(kept, real), "left_anti")
        new = given.where("not _gone").drop("_gone")
        written = real.where(F.col("change") != DELETED)
        _publish(kept.select(*names, "part").union(new.join(written, equal(new, written), "left_semi").select(*names, "part")), rewritten, root)
    return changes.select(key, "change")
