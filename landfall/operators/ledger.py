"""The run ledger: append-only events, read as the current state of every run.

A load run writes an opening event (``seq`` 0, ``Inprogress``, zero counts) and
then one closing event (``seq`` 1, ``Success`` with both counts, or ``Failed``
with the error text).  Events are only ever appended; the ledger users read is
derived: per ``run_id`` the event with the highest ``seq``, where among equal
``seq`` a failure beats a success, which beats ``Inprogress``.  Identical
repeated events change nothing, and a close with no opening event is ignored.

Every event batch is written to a folder of its own, so concurrent jobs never
share a committer's temporary directory, and readers look the folders up
recursively.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_stamp", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("source_database", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("source_schema", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])
LEDGER_COLUMNS = LEDGER_SCHEMA.names
# The columns of a run as the ledger view shows it: every event column but the event time.
RUN_COLUMNS = [c for c in LEDGER_COLUMNS if c != "logged_at"]
RUN_LABELS = ["run_stamp", "job_name", "source_database", "source_table", "source_schema",
              "target_table", "service", "load_type"]

IN_PROGRESS, SUCCESS, FAILED = "Inprogress", "Success", "Failed"


def status_rank(status: Column) -> Column:
    """Order of outcomes within one ``seq``: Failed over Success over Inprogress."""
    return (F.when(status == F.lit(FAILED), 3).when(status == F.lit(SUCCESS), 2)
            .when(status == F.lit(IN_PROGRESS), 1).otherwise(0))


def _events(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def ledger_open(runs: DataFrame) -> DataFrame:
    """Opening events for any number of runs.

    ``runs`` holds ``run_id``, ``logged_at`` and the run labels (stamp, job,
    source database/table/schema, target table, service, load type).
    """
    return _events(runs.select(
        *RUN_LABELS, "run_id", "logged_at",
        F.lit(0).cast("long").alias("source_rows"), F.lit(0).cast("long").alias("target_rows"),
        F.lit(IN_PROGRESS).alias("status"), F.lit("").alias("comment"), F.lit(0).alias("seq")))


def opening_events(ledger: DataFrame) -> DataFrame:
    """One opening event per run that has one."""
    return (ledger.where(F.col("seq") == 0)
            .groupBy("run_id").agg(F.min(F.struct(*RUN_LABELS)).alias("labels"))
            .select("run_id", "labels.*"))


def ledger_success(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Success events with both counts for the opened runs among ``outcomes``.

    ``outcomes``: ``run_id``, ``source_rows``, ``target_rows``, ``logged_at``.
    An outcome whose run was never opened adds nothing.
    """
    return _events(opening_events(ledger).join(outcomes, "run_id").select(
        *RUN_LABELS, "run_id", "logged_at", "source_rows", "target_rows",
        F.lit(SUCCESS).alias("status"), F.lit("").alias("comment"), F.lit(1).alias("seq")))


def clean_message(message: Column) -> Column:
    """Error text as the ledger stores it, at any length: without quotes, and with passwords masked."""
    return F.regexp_replace(F.translate(message, "\"'", ""), r"(?i)(password=)[^; \t\r\n]*", "$1***")


def ledger_failure(ledger: DataFrame, failures: DataFrame) -> DataFrame:
    """Failed events with the quote-stripped message; both counts stay 0.

    ``failures``: ``run_id``, ``message``, ``logged_at``.
    """
    return _events(opening_events(ledger).join(failures, "run_id").select(
        *RUN_LABELS, "run_id", "logged_at",
        F.lit(0).cast("long").alias("source_rows"), F.lit(0).cast("long").alias("target_rows"),
        F.lit(FAILED).alias("status"), clean_message(F.col("message")).alias("comment"),
        F.lit(1).alias("seq")))


def run_state_aggregates() -> list[Column]:
    """Aggregates of one run's events: ``opened_at`` and the chosen event ``cur``.

    Both are min/max, so they are idempotent (repeated events change nothing)
    and usable in a streaming aggregation as well as a batch one.
    """
    others = [c for c in LEDGER_COLUMNS if c not in ("seq", "status", "logged_at", "run_id")]
    chosen = F.struct(F.col("seq"), status_rank(F.col("status")).alias("rank"),
                      F.col("status"), F.col("logged_at"), *[F.col(c) for c in others])
    return [F.min(F.when(F.col("seq") == 0, F.col("logged_at"))).alias("opened_at"), F.max(chosen).alias("cur")]


def run_state_columns() -> list[Column]:
    """The ledger columns of the chosen event, plus ``opened_at`` and ``closed_at``."""
    return [*[F.col(f"cur.{c}").alias(c) if c != "run_id" else F.col("run_id") for c in RUN_COLUMNS],
            F.col("opened_at"),
            F.when(F.col("cur.status") != F.lit(IN_PROGRESS), F.col("cur.logged_at")).alias("closed_at")]


def ledger_current(ledger: DataFrame) -> DataFrame:
    """The current state of every opened run, with ``opened_at`` and ``closed_at``.

    One hash aggregation per ``run_id``: min/max are idempotent, so repeated
    events need no separate de-duplication pass, and partial aggregation keeps
    the shuffle to one row per run and map task.
    """
    return (ledger.groupBy("run_id").agg(*run_state_aggregates())
            .where(F.col("opened_at").isNotNull())
            .select(*run_state_columns()))


def append_events(events: DataFrame, ledger_path: str) -> str:
    """Append a batch of events to the ledger folder, in a subfolder of its own.

    A batch of a few events becomes one file; one that closes many runs is written by several tasks.
    """
    path = f"{ledger_path.rstrip('/')}/batch-{uuid.uuid4().hex}"
    _events(events).hint("rebalance").write.mode("errorifexists").parquet(path)
    return path


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """All events appended to a ledger folder."""
    return (spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(ledger_path))


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / F.lit(3600)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds, with fractions, between two zoneless timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)
