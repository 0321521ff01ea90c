"""Reports and loads over the landing area: its file listing and its raw text lines."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import run_folder, stage
from landfall.sources.landed import (bind_fields, header_lines, is_data_file, key_parts, landed_records,
                                     record_fields)
from landfall.tables import item_columns, read_table

RUN_KEY = ["source_schema", "run_stamp"]


def manifest(files: DataFrame) -> DataFrame:
    """One row per distinct data-file key of a landing-area listing."""
    parts = key_parts("key")
    return (files.where(is_data_file("key")).groupBy("key").agg(F.max("size").alias("size"))
            .select(F.col("key").alias("path"), parts["source_schema"].alias("source_schema"),
                    parts["target_table"].alias("target_table"), parts["run_stamp"].alias("run_stamp"),
                    parts["file_name"].alias("file_name"), "size"))


def snapshot_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The data files of every landed snapshot: names ending in csv, in any case."""
    return manifest(read_table(spark, sf_dir, "landed_files"))


def empty_snapshot_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed data files that hold only their header line: the trace of an empty extract."""
    lines = read_table(spark, sf_dir, "landed_lines").where(is_data_file("key"))
    parts = key_parts("key")
    return (lines.groupBy("key")
            .agg(F.count_distinct("line_no").alias("n"), F.min("line_no").alias("first"))
            .where((F.col("n") == 1) & (F.col("first") == 1))
            .select("key", parts["source_schema"].alias("source_schema"), parts["run_stamp"].alias("run_stamp")))


def bound_records(lines: DataFrame, specs: list) -> DataFrame:
    """The records of landed lines, split into fields and bound to the column specs."""
    return bind_fields(record_fields(landed_records(lines)), specs)


def parsed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed item record, written once to the shared root for plans that read it more than once."""
    lines = read_table(spark, sf_dir, "landed_lines")
    return stage(spark, bound_records(lines, item_columns(spark, sf_dir)), "parsed_records")


def snapshot_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files, records and malformed records of every landed item snapshot."""
    lines = read_table(spark, sf_dir, "landed_lines").where(is_data_file("key"))
    parts = key_parts("key")
    files = (lines.select("key").distinct()
             .groupBy(parts["source_schema"].alias("source_schema"), parts["run_stamp"].alias("run_stamp"))
             .agg(F.count(F.lit(1)).alias("files")))
    counts = (bound_records(lines, item_columns(spark, sf_dir)).groupBy(*RUN_KEY)
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("malformed")))
    return (files.join(counts, RUN_KEY, "left")
            .select(*RUN_KEY, "files", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"))
            .withColumn("well_formed", F.col("records") - F.col("malformed")))


def typed_columns(spark: SparkSession, sf_dir: str) -> list[str]:
    return [s.target_column for s in item_columns(spark, sf_dir)]


def stage_runs(parsed: DataFrame, columns: list[str], root: str) -> tuple[str, DataFrame]:
    """Write the typed rows of the runs in ``parsed`` below ``root``, where no reader sees them yet.

    Returns the name of this load and, per run, its rows and malformed records as counted on the staged table.
    """
    load = f"load-{time.time_ns():020d}-{uuid.uuid4().hex}"
    staged = f"{root}/rows/load={load}"
    parsed.select(*RUN_KEY, *columns, F.col("reason").isNotNull().alias("_malformed")).write.parquet(staged)
    return load, (parsed.sparkSession.read.parquet(staged).groupBy(*RUN_KEY)
                  .agg(F.count(F.lit(1)).alias("target_rows"), F.count_if("_malformed").alias("malformed")))


def publish_runs(runs: DataFrame, load: str, root: str) -> None:
    """Show readers the staged ``runs`` of a load: one small table switches them all."""
    runs.repartition(1).write.parquet(f"{root}/runs/load={load}")


def refresh_targets(parsed: DataFrame, columns: list[str], root: str) -> None:
    """Load the runs in ``parsed`` into the item targets below ``root``, all or nothing per run.

    The typed rows of all runs are staged in one write, counted, and then published.  Until then, and
    for good if a run has a malformed record, readers see the rows published before.
    """
    load, runs = stage_runs(parsed, columns, root)
    publish_runs(runs, load, root)


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs whose rows are published, with the number of rows each loaded."""
    return spark.read.parquet(f"{root}/runs").where(F.col("malformed") == 0).drop("malformed")


def published_rows(spark: SparkSession, root: str, latest_only: bool = True) -> DataFrame:
    """The rows of each unit's target: the newest run of its latest load, or every published run."""
    runs = published_runs(spark, root).select("load", *RUN_KEY)
    if latest_only:
        newest = F.row_number().over(Window.partitionBy("source_schema").orderBy(F.desc("load"), F.desc("run_stamp")))
        runs = runs.withColumn("_newest", newest).where(F.col("_newest") == 1).drop("_newest")
    return spark.read.parquet(f"{root}/rows").join(runs, ["load", *RUN_KEY], "left_semi").drop("load", "_malformed")


def item_target_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each landed item snapshot by position and typed schema; return the rows of the published runs."""
    root = run_folder(spark, "item_target_refresh")
    lines = read_table(spark, sf_dir, "landed_lines")
    refresh_targets(bound_records(lines, item_columns(spark, sf_dir)), typed_columns(spark, sf_dir), root)
    return published_rows(spark, root, latest_only=False)


QUARANTINE_COLUMNS = ["key", "line_no", "record", "n_fields", "reason", "bad_column"]


def load_with_quarantine(parsed: DataFrame, columns: list[str], path: str) -> dict[str, str]:
    """Write well-formed records as typed rows and malformed ones to a quarantine, in one pass.

    Both land in one table partitioned by ``accepted``; the target and the
    quarantine are its two partitions, and per-run counts come from it as well.
    """
    out = parsed.select(*RUN_KEY, *columns, *QUARANTINE_COLUMNS,
                        F.col("reason").isNull().alias("accepted"))
    out = out.withColumn("record", F.when(~F.col("accepted"), F.col("record")))
    out.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    return {"target": f"{path}/accepted=true", "quarantine": f"{path}/accepted=false", "all": path}


def snapshot_load_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load landed snapshots record by record; return the malformed records set aside."""
    columns = typed_columns(spark, sf_dir)
    records = bound_records(read_table(spark, sf_dir, "landed_lines"), item_columns(spark, sf_dir))
    paths = load_with_quarantine(records, columns, run_folder(spark, "quarantine"))
    stored = spark.read.parquet(paths["all"]).withColumn("accepted", F.col("accepted").cast("boolean"))
    counts = (stored.groupBy(*RUN_KEY)
              .agg(F.count(F.when(F.col("accepted"), F.lit(1))).alias("loaded"),
                   F.count(F.when(~F.col("accepted"), F.lit(1))).alias("quarantined")))
    counts.write.parquet(f"{paths['all']}_run_counts")
    return stored.where(~F.col("accepted")).select(*QUARANTINE_COLUMNS)


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items added, removed and changed between the two latest snapshots of each unit.

    The two runs are chosen by their keys, so that no other run's text is parsed.
    """
    lines = read_table(spark, sf_dir, "landed_lines")
    parts = key_parts("key")
    runs = (lines.where(is_data_file("key"))
            .select(parts["source_schema"].alias("source_schema"), parts["run_stamp"].alias("run_stamp"))
            .distinct()
            .withColumn("rank", F.row_number().over(Window.partitionBy("source_schema").orderBy(F.desc("run_stamp"))))
            .where(F.col("rank") <= 2))
    pairs = runs.groupBy("source_schema").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 2)
    runs = stage(spark, runs.join(pairs.select("source_schema"), "source_schema"), "compared-runs")

    chosen = (lines.withColumns({"_schema": parts["source_schema"], "_stamp": parts["run_stamp"]})
              .join(runs.select(F.col("source_schema").alias("_schema"), F.col("run_stamp").alias("_stamp")),
                    ["_schema", "_stamp"], "left_semi").select(lines.columns))
    # Written before the filter: pushed below the parse, it would split each record once per column.
    parsed = stage(spark, bound_records(chosen, item_columns(spark, sf_dir)).select(*RUN_KEY, "fields", "reason"),
                   "compared-records")
    good = parsed.where(F.col("reason").isNull()).join(runs, RUN_KEY)
    header = (header_lines(chosen).select(key_parts("key")["source_schema"].alias("source_schema"),
                                         key_parts("key")["run_stamp"].alias("run_stamp"), "header")
              .join(runs.where(F.col("rank") == 1), RUN_KEY)
              .groupBy("source_schema").agg(F.min("header").alias("header")))
    both = (good.groupBy("source_schema", F.col("fields")[1].alias("item_no"))
            .agg(F.min(F.when(F.col("rank") == 1, F.col("fields"))).alias("new"),
                 F.min(F.when(F.col("rank") == 2, F.col("fields"))).alias("old"))
            .join(header, "source_schema", "left"))
    changed = F.filter(
        F.transform("header", lambda h, i: F.when(
            ~F.try_element_at("old", i + 1).eqNullSafe(F.try_element_at("new", i + 1)), h)),
        lambda x: x.isNotNull())
    status = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("changed")))
    return (both.select("source_schema", "item_no", status.alias("status"),
                        F.when(status == "changed", changed).otherwise(F.array().cast("array<string>"))
                        .alias("changed_columns"))
            .where(F.col("status").isNotNull()))


# Reference SQL (DuckDB) of the listing reports; the tests compare each report with it.

MANIFEST_SQL = """
SELECT key AS path, split_part(key, '/', 1) AS source_schema, split_part(key, '/', 2) AS target_table,
       split_part(key, '/', 3) AS run_stamp, string_split(key, '/')[-1] AS file_name, max(size) AS size
FROM landed_files
WHERE lower(string_split(key, '/')[-1]) LIKE '%csv'
GROUP BY key
"""

HEADER_ONLY_FILES_SQL = """
SELECT key, split_part(key, '/', 1) AS source_schema, split_part(key, '/', 3) AS run_stamp
FROM landed_lines
WHERE lower(string_split(key, '/')[-1]) LIKE '%csv'
GROUP BY key
HAVING count(DISTINCT line_no) = 1 AND min(line_no) = 1
"""
