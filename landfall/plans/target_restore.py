"""Bring warehouse item tables back to a landed snapshot after a bad load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.temporal import ntz_literal
from landfall.operators.ledger import (RUN_LABELS, SUCCESS, append_events, ledger_current, ledger_failure, ledger_open,
                                       ledger_success, read_ledger)
from landfall.plans.item_load import DEFAULT_RUN_TIME, CountMismatch
from landfall.plans.landing_reports import RUN_KEY, bound_records, publish_runs, published_rows, stage_runs
from landfall.session import run_folder, stage
from landfall.sources.landed import key_parts, landed_records
from landfall.tables import item_columns, read_table

RESTORE_JOB = "item_target_restore"


def restore_targets(lines: DataFrame, ledger: DataFrame, specs: list, root: str, ledger_path: str, at: dt.datetime) -> DataFrame:
    """Publish for each unit its newest usable landed run in the targets below ``root``; return their rows.

    A run is usable if the ledger has it as successful, it holds records and none is malformed.  Each
    restored unit gets a run of its own in the ledger at ``ledger_path``.  Its rows are published once they
    agree in number with the records of the snapshot; if they do not, its run ends as failed and
    ``CountMismatch`` is raised after the other units are done.  A unit that is not restored keeps the rows
    published before.
    """
    spark, parts = lines.sparkSession, key_parts("key")
    successes = (ledger_current(ledger).where((F.col("status") == SUCCESS) & (F.col("target_table") == "item"))
                 .groupBy(*RUN_KEY).agg(F.max(F.struct(*RUN_LABELS)).alias("labels")))
    landed = (lines.withColumns({name: parts[name] for name in RUN_KEY})
              .join(successes, RUN_KEY, "left_semi").select(lines.columns))
    load, staged = stage_runs(bound_records(landed, specs), [s.target_column for s in specs], root)
    newest = (staged.where(F.col("malformed") == 0).groupBy("source_schema")
              .agg(F.max(F.struct("run_stamp", "target_rows", "malformed")).alias("run")).select("source_schema", "run.*"))

    records = landed_records(landed).groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("source_rows"))
    runs = stage(spark, newest.join(records, RUN_KEY, "left").join(successes, RUN_KEY)
                 .select(F.expr("uuid()").alias("run_id"), ntz_literal(at).alias("logged_at"), "source_rows", "target_rows", "malformed",
                         *[F.lit(RESTORE_JOB).alias(c) if c == "job_name" else F.col(f"labels.{c}") for c in RUN_LABELS]),
                 "restored-runs")
    append_events(ledger_open(runs), ledger_path)
    agrees = F.col("source_rows").eqNullSafe(F.col("target_rows"))
    complete, differing = runs.where(agrees), runs.where(~agrees)
    try:
        publish_runs(complete.select(*RUN_KEY, "target_rows", "malformed"), load, root)
    except Exception as error:
        _fail(runs, str(error), ledger_path)
        raise
    append_events(ledger_success(read_ledger(spark, ledger_path), complete.select("run_id", "source_rows", "target_rows", "logged_at")), ledger_path)
    if not differing.isEmpty():
        message = "a staged target does not hold as many rows as its snapshot has records"
        _fail(differing, message, ledger_path)
        raise CountMismatch(message)
    return published_rows(spark, root).join(successes, RUN_KEY, "left_semi")


def _fail(runs: DataFrame, message: str, ledger_path: str) -> None:
    failures = runs.select("run_id", F.lit(message).alias("message"), "logged_at")
    append_events(ledger_failure(read_ledger(runs.sparkSession, ledger_path), failures), ledger_path)


def item_target_restore(spark: SparkSession, sf_dir: str, at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The rows of every item target after it was brought back to its newest usable snapshot."""
    base = run_folder(spark, "item_target_restore")
    return restore_targets(read_table(spark, sf_dir, "landed_lines"), read_table(spark, sf_dir, "load_ledger"),
                           item_columns(spark, sf_dir), f"{base}/targets", f"{base}/ledger", at)
