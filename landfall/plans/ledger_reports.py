"""Reports over the run ledger of the master-data load jobs.

All of them start from the ledger as users read it (:func:`ledger_current`):
one aggregation per run over the append-only events.  The ledger grows with the
number of runs, not with the data loaded, so these plans are light; they still
avoid driver-side loops and keep every grouping a hash aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.temporal import ntz_literal
from landfall.operators.ledger import (FAILED, IN_PROGRESS, LEDGER_COLUMNS, SUCCESS, append_events, hours_between,
                                       ledger_current, ledger_failure, read_ledger, seconds_between)
from landfall.session import run_folder
from landfall.sources.landed import is_data_file, key_parts
from landfall.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def _ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "load_ledger")


def _current(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_current(_ledger(spark, sf_dir))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def load_ledger_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current state of every opened run, with when it was opened and closed."""
    return _current(spark, sf_dir)


def stalled_runs(current: DataFrame, as_of: dt.datetime, max_open_hours: int) -> DataFrame:
    """Runs still ``Inprogress`` whose opening is more than ``max_open_hours`` before ``as_of``."""
    as_of_col = ntz_literal(as_of)
    open_for = seconds_between(F.col("opened_at"), as_of_col)
    return (current.where((F.col("status") == IN_PROGRESS) & (open_for > F.lit(max_open_hours * 3600.0)))
            .select("run_id", "job_name", "run_stamp", "source_schema", "target_table", "opened_at",
                    hours_between(F.col("opened_at"), as_of_col).alias("open_hours")))


def stalled_run_closures(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         max_open_hours: int = 6) -> DataFrame:
    """Failed closing events to append for every stalled run, each with its own comment."""
    stalled = stalled_runs(ledger_current(ledger), as_of, max_open_hours)
    failures = stalled.select(
        "run_id", ntz_literal(as_of).alias("logged_at"),
        F.format_string("run stopped without an outcome: open %d hours at %s",
                        F.col("open_hours"), F.lit(as_of.isoformat(sep=" "))).alias("message"))
    return ledger_failure(ledger, failures)


def recover_stalled_runs(spark: SparkSession, ledger_path: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         max_open_hours: int = 6) -> DataFrame:
    """Close every stalled run of a ledger folder as failed and return restart requests.

    The closing events are appended to the ledger.  Each job and unit is asked for once, however many
    of its runs stalled: under a new run id (derived from its latest stopped run and ``as_of``, so the
    same recovery always asks for the same ids) and a minute stamp from ``as_of`` on that no other
    restart into the same landing folder has.
    """
    ledger = read_ledger(spark, ledger_path)
    append_events(stalled_run_closures(ledger, as_of, max_open_hours), ledger_path)
    return restart_requests(stalled_runs(ledger_current(ledger), as_of, max_open_hours), as_of)


def restart_requests(stalled: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One request per job and unit with a stalled run, each with a run id and landing stamp of its own."""
    latest = Window.partitionBy("job_name", "source_schema").orderBy(F.desc("opened_at"), "run_id")
    place = Window.partitionBy("source_schema", "target_table").orderBy("job_name")
    new_id = F.upper(F.substring(F.sha2(F.concat_ws("|", F.col("run_id"), F.lit(as_of.isoformat())), 256), 1, 32))
    minute = ntz_literal(as_of) + F.make_dt_interval(mins=F.row_number().over(place) - 1)
    return (stalled.withColumn("nth", F.row_number().over(latest)).where(F.col("nth") == 1)
            .select(F.col("run_id").alias("stopped_run_id"), "job_name", "source_schema", "target_table",
                    new_id.alias("new_run_id"), F.date_format(minute, "yyyyMMdd_HHmm").alias("new_run_stamp")))


def stalled_run_recovery(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         max_open_hours: int = 6) -> DataFrame:
    """Close runs stopped without an outcome as failed, request their restart, and return them.

    The ledger table itself is only read: the closing events and the restart requests are written
    below the shared root, as ``ledger`` and ``restarts`` of one run folder.
    """
    base = run_folder(spark, "stalled_run_recovery")
    stalled = stalled_runs(_current(spark, sf_dir), as_of, max_open_hours)
    append_events(stalled_run_closures(_ledger(spark, sf_dir), as_of, max_open_hours), f"{base}/ledger")
    restart_requests(stalled, as_of).write.parquet(f"{base}/restarts")
    return stalled


def ledger_run_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Duration and outcome of every run, from its opening and closing events."""
    return _current(spark, sf_dir).select(
        "run_id", "job_name", "source_schema", "run_stamp", "status", "opened_at", "closed_at",
        seconds_between(F.col("opened_at"), F.col("closed_at")).alias("duration_seconds"))


def job_daily_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily run outcomes per job and business unit, by the day each run opened."""
    return (_current(spark, sf_dir)
            .groupBy("job_name", "source_schema", F.to_date("opened_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 _count_if(F.col("status") == SUCCESS).alias("succeeded"),
                 _count_if(F.col("status") == FAILED).alias("failed"),
                 _count_if(F.col("status") == IN_PROGRESS).alias("in_progress")))


def job_failure_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of failed runs per job over the whole ledger."""
    return (_current(spark, sf_dir).groupBy("job_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 _count_if(F.col("status") == FAILED).alias("failed"),
                 _count_if(F.col("status") == IN_PROGRESS).alias("stalled"))
            .withColumn("failure_rate", F.col("failed").cast("double") / F.col("runs")))


def error_class(comment) -> F.Column:
    """Leading run of ASCII letters, digits, underscore and dot: ``KeyError(Contents)`` -> ``KeyError``."""
    return F.regexp_extract(comment, r"^[A-Za-z0-9_.]*", 0)


def failure_reason_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failed runs grouped by the kind of error in their comment."""
    return (_current(spark, sf_dir).where(F.col("status") == FAILED)
            .groupBy("job_name", error_class(F.col("comment")).alias("error_class"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("closed_at").alias("first_seen"), F.max("closed_at").alias("last_seen")))


def count_mismatch_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs recorded as successful although source and target counts differ."""
    return (_current(spark, sf_dir)
            .where((F.col("status") == SUCCESS) & (F.col("source_rows") != F.col("target_rows")))
            .select("run_id", "job_name", "source_schema", "run_stamp", "source_rows", "target_rows",
                    (F.col("source_rows") - F.col("target_rows")).alias("row_diff")))


def same_minute_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of one job and unit sharing a minute stamp, hence a landing folder."""
    opened = (_ledger(spark, sf_dir).where(F.col("seq") == 0)
              .select("job_name", "source_schema", "run_stamp", "run_id").distinct())
    return (opened.groupBy("job_name", "source_schema", "run_stamp")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.array_sort(F.collect_list("run_id")).alias("run_ids"))
            .where(F.col("n_runs") > 1))


def orphan_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closing events whose run was never opened; the ledger view ignores them."""
    ledger = _ledger(spark, sf_dir)
    opened = ledger.where(F.col("seq") == 0).select("run_id")
    return (ledger.where(F.col("seq") > 0).join(opened, "run_id", "left_anti")
            .dropDuplicates(LEDGER_COLUMNS)
            .select("run_id", "job_name", "run_stamp", "status", "source_rows", "target_rows", "logged_at"))


def flipped_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs closed as successful and later as failed; their counts were lost."""
    return (_ledger(spark, sf_dir).groupBy("run_id")
            .agg(F.min(F.when(F.col("seq") == 0, F.struct("job_name", "run_stamp"))).alias("opening"),
                 F.min(F.when(F.col("status") == SUCCESS, F.col("logged_at"))).alias("success_at"),
                 F.min(F.when(F.col("status") == FAILED, F.col("logged_at"))).alias("failed_at"),
                 F.max(F.when(F.col("status") == SUCCESS, F.col("source_rows"))).alias("lost_source_rows"))
            .where(F.col("opening").isNotNull() & F.col("success_at").isNotNull()
                   & F.col("failed_at").isNotNull())
            .select("run_id", "opening.job_name", "opening.run_stamp", "success_at", "failed_at",
                    "lost_source_rows"))


def job_freshness(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Time since each job last loaded its target successfully, per business unit."""
    as_of_col = ntz_literal(as_of)
    good = (F.col("status") == SUCCESS) & (F.col("closed_at") <= as_of_col)
    return (_current(spark, sf_dir).groupBy("job_name", "source_schema")
            .agg(F.max(F.when(good, F.col("closed_at"))).alias("last_success_at"))
            .withColumn("hours_since", hours_between(F.col("last_success_at"), as_of_col)))


def duplicate_ledger_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events written more than once, identical in every column."""
    return (_ledger(spark, sf_dir).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("run_id", "seq", "status", "logged_at", "copies"))


def row_count_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change in extracted rows from one successful run of a job to the next."""
    w = Window.partitionBy("job_name", "source_schema").orderBy("opened_at", "run_id")
    prev = F.lag("source_rows").over(w)
    return (_current(spark, sf_dir).where(F.col("status") == SUCCESS)
            .select("run_id", "job_name", "source_schema", "opened_at", "source_rows",
                    prev.alias("prev_source_rows"))
            .withColumn("change", F.col("source_rows") - F.col("prev_source_rows"))
            .withColumn("change_ratio", F.when(F.col("prev_source_rows") != 0,
                                               F.col("change").cast("double") / F.col("prev_source_rows"))))


def landing_folders(files: DataFrame) -> DataFrame:
    """One row per landed snapshot folder with its data files, bytes, marker and strays."""
    parts = key_parts("key")
    name = parts["file_name"]
    data = is_data_file("key")
    return (files.dropDuplicates(["key"])
            .groupBy(parts["source_schema"].alias("source_schema"), parts["target_table"].alias("target_table"),
                     parts["run_stamp"].alias("run_stamp"))
            .agg(_count_if(data).alias("data_files"),
                 F.coalesce(F.sum(F.when(data, F.col("size"))), F.lit(0)).cast("long").alias("data_bytes"),
                 F.max(name == F.lit("_SUCCESS")).alias("has_success"),
                 _count_if(~data & (name != F.lit("_SUCCESS")) & ~name.endswith(".crc")).alias("other_files")))


def landing_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each landed snapshot folder: data files, bytes, completion marker and stray files."""
    return landing_folders(read_table(spark, sf_dir, "landed_files"))


def ledger_vs_landing_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Successful runs without data files, and data folders without a successful run."""
    keys = ["source_schema", "target_table", "run_stamp"]
    ok_runs = _current(spark, sf_dir).where(F.col("status") == SUCCESS).select(*keys).distinct()
    folders = landing_folders(read_table(spark, sf_dir, "landed_files")).where(F.col("data_files") > 0)
    with_files = folders.select(*keys)
    no_files = ok_runs.join(with_files, keys, "left_anti").withColumn("issue", F.lit("success_without_files"))
    no_success = with_files.join(ok_runs, keys, "left_anti").withColumn("issue", F.lit("files_without_success"))
    return no_files.unionByName(no_success)


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the reports return; the tests compare each report with it.

def run_spans(ledger: DataFrame) -> DataFrame:
    """When each run was ``opened`` and ``closed`` (null if never), with its job and unit; closings alone are no runs."""
    opening = F.min(F.when(F.col("seq") == 0, F.struct("logged_at", "job_name", "source_schema")))
    return (ledger.groupBy("run_id").agg(opening.alias("first"), F.max(F.when(F.col("seq") == 1, F.col("logged_at"))).alias("closed"))
            .where("first is not null").select("first.job_name", "first.source_schema", "run_id", F.col("first.logged_at").alias("opened"), "closed"))


def open_runs(ledger: DataFrame) -> DataFrame:
    """How many runs are open from each time at which one opens or closes, and how many of them never close.

    Openings and closings are swept in order.  Running sums are taken within each day, on top of the
    balance of the days before it, so that no task orders all events.
    """
    runs = run_spans(ledger).where("closed is null or closed > opened")
    never = F.when(F.isnull("closed"), 1).otherwise(0)
    events = (runs.select(F.col("opened").alias("changed_at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), never.alias("never"))
              .union(runs.where("closed is not null").select("closed", F.lit(0), F.lit(1), F.lit(0))))
    times = events.groupBy("changed_at").agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "never"))).withColumn("day", F.to_date("changed_at"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    days = (times.groupBy("day").agg(F.sum(F.col("opened") - F.col("closed")).alias("balance"), F.sum("never").alias("never_balance"))
            .select("day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("balance", "never_balance"))))
    within = Window.partitionBy("day").orderBy("changed_at")
    return times.join(days, "day").select(
        "changed_at", "opened", "closed", (F.col("balance") + F.sum(F.col("opened") - F.col("closed")).over(within)).alias("open_runs"),
        (F.col("never_balance") + F.sum("never").over(within)).alias("never_closed"))


def open_runs_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of load runs open at any time, over all jobs and units."""
    return open_runs(_ledger(spark, sf_dir))


def ledger_run_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of runs of one job and business unit that were open at the same time.

    Closed runs meet on the days they share, so runs far apart are never compared; runs that never
    closed overlap with everything after them and are joined on their job.
    """
    runs = run_spans(_ledger(spark, sf_dir))
    sides = lambda df: (df.select("job_name", "source_schema", *(c for c in df.columns if c == "day"),
                                  *(F.col(c).alias(f"{side}_{c}") for c in ("run_id", "opened", "closed"))) for side in ("a", "b"))
    earlier = (F.col("a_opened") < F.col("b_opened")) | ((F.col("a_opened") == F.col("b_opened")) & (F.col("a_run_id") < F.col("b_run_id")))
    end = F.least("a_closed", "b_closed")  # least ignores null, an open end
    overlap = earlier & (end.isNull() | (F.col("b_opened") < end))
    closed = runs.where("closed >= opened").withColumn("day", F.explode(F.sequence(F.to_date("opened"), F.to_date("closed"))))
    a, b = sides(closed)
    both = a.join(b, ["job_name", "source_schema", "day"]).where(overlap & (F.col("day") == F.to_date("b_opened")))
    a, b = sides(runs)
    left = a.join(b.where("b_closed is null"), ["job_name", "source_schema"]).where(overlap)
    right = a.where("a_closed is null").join(b.where("b_closed is not null"), ["job_name", "source_schema"]).where(overlap)
    return both.drop("day").unionByName(left).unionByName(right).select(
        "job_name", "source_schema", F.col("a_run_id").alias("first_run_id"), F.col("b_run_id").alias("second_run_id"),
        F.col("b_opened").alias("overlap_start"), end.alias("overlap_end"))


def landing_retention_candidates(spark: SparkSession, sf_dir: str, keep_runs: int = 3) -> DataFrame:
    """Snapshot folders older than the last ``keep_runs`` successful runs of their table, safe to archive."""
    table = ["source_schema", "target_table"]
    stamps = _current(spark, sf_dir).where(F.col("status") == SUCCESS).select(*table, "run_stamp").distinct()
    rank = F.row_number().over(Window.partitionBy(*table).orderBy(F.desc("run_stamp")))
    limits = stamps.withColumn("rank", rank).where(F.col("rank") == keep_runs).select(*table, F.col("run_stamp").alias("oldest"))
    parts = key_parts("key")
    files = read_table(spark, sf_dir, "landed_files").dropDuplicates(["key"])
    folders = (files.select(*(parts[c].alias(c) for c in (*table, "run_stamp")), "size").groupBy(*table, "run_stamp")
               .agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")))
    return folders.join(limits, table).where("run_stamp < oldest").select(*table, "run_stamp", "files", "bytes")


OPEN_RUNS_SQL = """
WITH runs AS (SELECT run_id, min(logged_at) FILTER (seq = 0) AS opened_at, max(logged_at) FILTER (seq = 1) AS closed_at
              FROM load_ledger GROUP BY run_id),
valid AS (SELECT * FROM runs WHERE opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at > opened_at)),
times AS (SELECT opened_at AS changed_at FROM valid UNION SELECT closed_at FROM valid WHERE closed_at IS NOT NULL)
SELECT changed_at, count(*) FILTER (opened_at = changed_at) AS opened, count(*) FILTER (closed_at = changed_at) AS closed,
       count(*) FILTER (opened_at <= changed_at AND (closed_at IS NULL OR closed_at > changed_at)) AS open_runs,
       count(*) FILTER (opened_at <= changed_at AND closed_at IS NULL) AS never_closed
FROM times, valid GROUP BY changed_at
"""

CURRENT_RUNS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM load_ledger),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id
    ORDER BY seq DESC,
             CASE status WHEN 'Failed' THEN 3 WHEN 'Success' THEN 2 WHEN 'Inprogress' THEN 1 ELSE 0 END DESC,
             status DESC, logged_at DESC, run_stamp DESC, job_name DESC, source_database DESC,
             source_table DESC, source_schema DESC, target_table DESC, source_rows DESC, target_rows DESC,
             service DESC, load_type DESC, comment DESC) AS rn
  FROM ev),
opened AS (SELECT run_id, min(logged_at) AS opened_at FROM ev WHERE seq = 0 GROUP BY run_id)
SELECT r.run_stamp, r.job_name, r.source_database, r.source_table, r.source_schema, r.target_table,
       r.source_rows, r.target_rows, r.service, r.status, r.load_type, r.comment, r.run_id, r.seq,
       o.opened_at, CASE WHEN r.status <> 'Inprogress' THEN r.logged_at END AS closed_at
FROM ranked r JOIN opened o USING (run_id)
WHERE r.rn = 1
"""


def _on_current(select: str) -> str:
    return f"WITH cur AS ({CURRENT_RUNS_SQL})\n{select}"


RUN_DURATIONS_SQL = _on_current("""
SELECT run_id, job_name, source_schema, run_stamp, status, opened_at, closed_at,
       (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 AS duration_seconds
FROM cur""")

DAILY_OUTCOMES_SQL = _on_current("""
SELECT job_name, source_schema, CAST(opened_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'Success') AS succeeded,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'Inprogress') AS in_progress
FROM cur GROUP BY ALL""")

FAILURE_RATE_SQL = _on_current("""
SELECT job_name, count(*) AS runs, count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'Inprogress') AS stalled,
       (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) AS failure_rate
FROM cur GROUP BY job_name""")

FAILURE_REASONS_SQL = _on_current("""
SELECT job_name, regexp_extract(comment, '^[A-Za-z0-9_.]*', 0) AS error_class, count(*) AS failures,
       min(closed_at) AS first_seen, max(closed_at) AS last_seen
FROM cur WHERE status = 'Failed' GROUP BY ALL""")

COUNT_MISMATCH_SQL = _on_current("""
SELECT run_id, job_name, source_schema, run_stamp, source_rows, target_rows, source_rows - target_rows AS row_diff
FROM cur WHERE status = 'Success' AND source_rows <> target_rows""")

SAME_MINUTE_SQL = """
SELECT job_name, source_schema, run_stamp, count(DISTINCT run_id) AS n_runs,
       list_sort(list(DISTINCT run_id)) AS run_ids
FROM load_ledger WHERE seq = 0
GROUP BY ALL HAVING count(DISTINCT run_id) > 1
"""

ORPHAN_OUTCOMES_SQL = """
SELECT run_id, job_name, run_stamp, status, source_rows, target_rows, logged_at
FROM (SELECT DISTINCT * FROM load_ledger
      WHERE seq > 0 AND run_id NOT IN (SELECT run_id FROM load_ledger WHERE seq = 0))
"""

FLIPPED_OUTCOMES_SQL = """
WITH runs AS (
  SELECT run_id,
         min(job_name) FILTER (WHERE seq = 0) AS job_name,
         min(run_stamp) FILTER (WHERE seq = 0) AS run_stamp,
         count(*) FILTER (WHERE seq = 0) AS opens,
         min(logged_at) FILTER (WHERE status = 'Success') AS success_at,
         min(logged_at) FILTER (WHERE status = 'Failed') AS failed_at,
         max(source_rows) FILTER (WHERE status = 'Success') AS lost_source_rows
  FROM load_ledger GROUP BY run_id)
SELECT run_id, job_name, run_stamp, success_at, failed_at, lost_source_rows
FROM runs WHERE opens > 0 AND success_at IS NOT NULL AND failed_at IS NOT NULL
"""

FRESHNESS_SQL = _on_current("""
SELECT job_name, source_schema, last_success_at,
       floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_success_at)) / 3600000000)::BIGINT
         AS hours_since
FROM (SELECT job_name, source_schema,
             max(closed_at) FILTER (WHERE status = 'Success' AND closed_at <= TIMESTAMP '2026-07-01 00:00:00')
               AS last_success_at
      FROM cur GROUP BY ALL)""")

DUPLICATE_EVENTS_SQL = """
SELECT run_id, seq, status, logged_at, count(*) AS copies
FROM load_ledger
GROUP BY run_stamp, job_name, source_database, source_table, source_schema, target_table, source_rows,
         target_rows, service, status, load_type, comment, run_id, seq, logged_at
HAVING count(*) > 1
"""

ROW_COUNT_TREND_SQL = _on_current("""
SELECT run_id, job_name, source_schema, opened_at, source_rows, prev_source_rows,
       source_rows - prev_source_rows AS change,
       CASE WHEN prev_source_rows <> 0 THEN (source_rows - prev_source_rows)::DOUBLE / prev_source_rows END
         AS change_ratio
FROM (SELECT *, lag(source_rows) OVER (PARTITION BY job_name, source_schema ORDER BY opened_at, run_id)
                  AS prev_source_rows
      FROM cur WHERE status = 'Success')""")

STALLED_RUNS_SQL = _on_current("""
SELECT run_id, job_name, run_stamp, source_schema, target_table, opened_at,
       floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(opened_at)) / 3600000000)::BIGINT AS open_hours
FROM cur
WHERE status = 'Inprogress'
  AND epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(opened_at) > 6 * 3600000000""")

_FOLDERS = """
WITH files AS (SELECT key, max(size) AS size FROM landed_files GROUP BY key),
named AS (SELECT key, size, split_part(key, '/', 1) AS source_schema, split_part(key, '/', 2) AS target_table,
                 split_part(key, '/', 3) AS run_stamp, string_split(key, '/')[-1] AS name FROM files)
SELECT source_schema, target_table, run_stamp,
       count(*) FILTER (WHERE lower(name) LIKE '%csv') AS data_files,
       coalesce(sum(size) FILTER (WHERE lower(name) LIKE '%csv'), 0)::BIGINT AS data_bytes,
       bool_or(name = '_SUCCESS') AS has_success,
       count(*) FILTER (WHERE NOT lower(name) LIKE '%csv' AND name <> '_SUCCESS' AND NOT name LIKE '%.crc')
         AS other_files
FROM named GROUP BY ALL
"""

LANDING_FOLDERS_SQL = _FOLDERS

LEDGER_VS_LANDING_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
ok AS (SELECT DISTINCT source_schema, target_table, run_stamp FROM cur WHERE status = 'Success'),
folders AS ({_FOLDERS})
SELECT source_schema, target_table, run_stamp, 'success_without_files' AS issue FROM ok
WHERE (source_schema, target_table, run_stamp) NOT IN
      (SELECT (source_schema, target_table, run_stamp) FROM folders WHERE data_files > 0)
UNION ALL
SELECT source_schema, target_table, run_stamp, 'files_without_success' FROM folders
WHERE data_files > 0 AND (source_schema, target_table, run_stamp) NOT IN
      (SELECT (source_schema, target_table, run_stamp) FROM ok)
"""

RUN_OVERLAPS_SQL = """
WITH runs AS (
  SELECT run_id, min(logged_at) FILTER (seq = 0) AS opened, max(logged_at) FILTER (seq = 1) AS closed,
         arg_min(job_name, logged_at) FILTER (seq = 0) AS job_name,
         arg_min(source_schema, logged_at) FILTER (seq = 0) AS source_schema
  FROM load_ledger GROUP BY run_id HAVING count(*) FILTER (seq = 0) > 0)
SELECT a.job_name, a.source_schema, a.run_id AS first_run_id, b.run_id AS second_run_id,
       b.opened AS overlap_start, least(a.closed, b.closed) AS overlap_end
FROM runs a JOIN runs b ON a.job_name = b.job_name AND a.source_schema = b.source_schema
  AND (a.opened < b.opened OR (a.opened = b.opened AND a.run_id < b.run_id))
WHERE b.opened < coalesce(least(a.closed, b.closed), TIMESTAMP '9999-01-01')
"""

RETENTION_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
stamps AS (SELECT DISTINCT source_schema, target_table, run_stamp FROM cur WHERE status = 'Success'),
limits AS (SELECT source_schema, target_table, run_stamp AS oldest FROM stamps
           QUALIFY row_number() OVER (PARTITION BY source_schema, target_table ORDER BY run_stamp DESC) = 3),
files AS (SELECT key, any_value(size) AS size FROM landed_files GROUP BY key),
folders AS (SELECT split_part(key, '/', 1) AS source_schema, split_part(key, '/', 2) AS target_table,
                   split_part(key, '/', 3) AS run_stamp, count(*) AS files, sum(size)::BIGINT AS bytes
            FROM files GROUP BY ALL)
SELECT f.* FROM folders f JOIN limits l USING (source_schema, target_table) WHERE f.run_stamp < l.oldest
"""
