"""The item table of each business unit as it stood at any time, from landed snapshots and captured versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.temporal import ntz_literal
from landfall.functions.text import load_rule
from landfall.plans.landing_reports import RUN_KEY, bound_records
from landfall.plans.upsert import MERGED_COLUMNS
from landfall.session import stage
from landfall.sources.landed import is_data_file, key_parts
from landfall.tables import item_columns, read_table

AS_OF = dt.datetime(2026, 7, 1)
TEXT = ("description", "item_category_code", "vendor_no")


def stamp_time(stamp: str):
    """A ``yyyyMMdd_HHmm`` run stamp as a zoneless timestamp."""
    return F.regexp_replace(stamp, r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)$", "$1-$2-$3 $4:$5:00").try_cast("timestamp_ntz")


def base_snapshots(lines: DataFrame, specs: list, as_of: dt.datetime) -> DataFrame:
    """The typed rows of each unit's newest snapshot at or before ``as_of`` that has records and no malformed one.

    Candidates are parsed from the newest backwards, one of each unit at a time, and no older text is parsed
    once all units have their base.
    """
    spark, parts = lines.sparkSession, key_parts("key")
    keyed = lines.withColumns({name: parts[name] for name in RUN_KEY})
    runs = stage(spark, keyed.where(is_data_file("key") & (F.col("line_no") > 1) & (stamp_time("run_stamp") <= ntz_literal(as_of)))
                 .select(*RUN_KEY).distinct(), "snapshot-runs")
    columns, found = [s.target_column for s in specs], None
    while True:
        newest = stage(spark, runs.groupBy("source_schema").agg(F.max("run_stamp").alias("run_stamp")), "newest-runs")
        if not newest.limit(1).count() and found is not None:
            return found
        parsed = stage(spark, bound_records(keyed.join(newest, RUN_KEY, "left_semi").select(lines.columns), specs)
                       .select(*RUN_KEY, *columns, F.col("reason").isNotNull().alias("_bad")), "snapshot-rows")
        good = stage(spark, parsed.groupBy(*RUN_KEY).agg(F.max("_bad").alias("_bad")).where("not _bad").select(*RUN_KEY), "usable-runs")
        rows = parsed.drop("_bad").join(good, RUN_KEY, "left_semi")
        found = rows if found is None else found.unionByName(rows)
        older = runs.join(good.select("source_schema"), "source_schema", "left_anti").join(newest, RUN_KEY, "left_anti")
        runs = stage(spark, older, "snapshot-runs")


def items_as_of(lines: DataFrame, changes: DataFrame, specs: list, as_of: dt.datetime) -> DataFrame:
    """Each unit's items at ``as_of``: its base snapshot, with the item versions modified since in place of its rows.

    ``origin`` tells ``snapshot`` or ``version``.  Captures show no deletions, so deleted items stay until the
    next snapshot.  A unit without a usable snapshot gives no rows.
    """
    base = stage(lines.sparkSession, base_snapshots(lines, specs, as_of).select(*RUN_KEY, "item_no", *MERGED_COLUMNS), "base-items")
    units = base.groupBy("source_schema").agg(F.max("run_stamp").alias("base_stamp"))
    own = changes.withColumn("source_schema", F.concat(F.lit("bu"), F.substring("item_no", 1, 3)))
    since = (own.join(F.broadcast(units), "source_schema")  # one row for each business unit
             .where((F.col("last_datetime_modified") > stamp_time("base_stamp")) & (F.col("last_datetime_modified") <= ntz_literal(as_of))))
    latest = (since.groupBy("source_schema", "item_no")
              .agg(F.max(F.struct("last_datetime_modified", "row_version", "entry_no", *MERGED_COLUMNS)).alias("v")))
    value = lambda c: load_rule(f"v.{c}") if c in TEXT else F.col(f"v.{c}").cast("date") if c == "last_date_modified" else F.col(f"v.{c}")
    versions = latest.select("source_schema", "item_no", *(value(c).alias(c) for c in MERGED_COLUMNS), F.lit("version").alias("origin"))
    kept = base.drop("run_stamp").join(latest, ["source_schema", "item_no"], "left_anti").withColumn("origin", F.lit("snapshot"))
    return kept.unionByName(versions)


def item_table_as_of(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The item table of every business unit as it stood at ``as_of``."""
    return items_as_of(read_table(spark, sf_dir, "landed_lines"), read_table(spark, sf_dir, "item_changes"), item_columns(spark, sf_dir), as_of)
