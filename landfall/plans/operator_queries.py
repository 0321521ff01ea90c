"""The single operators of the load job, each run over the item tables on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.functions.temporal import timestamp_to_date as to_date_op
from landfall.functions.temporal import timestamp_to_text as to_text_op
from landfall.operators.columns import conform_by_position as conform_op
from landfall.operators.columns import normalize_nulls as normalize_op
from landfall.operators.columns import project_columns as project_op
from landfall.operators.ledger import (FAILED, SUCCESS, ledger_failure as failure_op, ledger_open as open_op,
                                       ledger_success as success_op, opening_events)
from landfall.operators.reconcile import reconcile_counts as reconcile_op
from landfall.operators.reconcile import source_row_count as count_op
from landfall.operators.refresh import full_refresh as refresh_op
from landfall.operators.refresh import target_row_count as target_count_op
from landfall.plans.item_load import extract, target_schema
from landfall.session import run_folder
from landfall.sources.delimited import delimited_export, delimited_load as load_op, render_text
from landfall.tables import item_columns, read_table


def _specs(spark, sf_dir):
    return item_columns(spark, sf_dir)


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The extract's one projection: spec order, ten temporal conversions, target names."""
    specs = [Row(**(s.asDict() | {"source_column": s.target_column})) for s in _specs(spark, sf_dir)]
    return project_op(read_table(spark, sf_dir, "item_source"), specs)


def conform_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The extract as text, bound by position to the typed target schema."""
    specs = _specs(spark, sf_dir)
    text = render_text(extract(read_table(spark, sf_dir, "item_source"), specs, binary_as_hex=True))
    return conform_op(text, target_schema(specs))


def normalize_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source item table with every text trimmed and empty or NULL text as null."""
    return normalize_op(read_table(spark, sf_dir, "item_source"))


def timestamp_to_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source item table with its eight date columns reduced to dates."""
    specs = _specs(spark, sf_dir)
    return to_date_op(read_table(spark, sf_dir, "item_source"),
                      [s.target_column for s in specs if s.conversion == "to_date"])


def timestamp_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source item table with its to_text columns rendered in each spec's own pattern.

    The item mapping's pattern is the 12-hour clock without a marker, as the
    source query renders it.
    """
    out = read_table(spark, sf_dir, "item_source")
    for spec in _specs(spark, sf_dir):
        if spec.conversion == "to_text":
            out = to_text_op(out, [spec.target_column], spec.pattern)
    return out


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source and warehouse row counts side by side per item type (inventory, service, non-inventory)."""
    return reconcile_op(read_table(spark, sf_dir, "item_source").select("item_type"),
                        read_table(spark, sf_dir, "target_items").select("item_type"), ["item_type"])


def source_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the item extract."""
    return count_op(read_table(spark, sf_dir, "item_source"))


def delimited_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the item extract, then load every file of it against the typed target schema."""
    specs = _specs(spark, sf_dir)
    path = f"{run_folder(spark, 'delimited_load')}/snapshot"
    delimited_export(extract(read_table(spark, sf_dir, "item_source"), specs, binary_as_hex=True), path, count=False)
    return load_op(spark, path, target_schema(specs))


def _refresh_item_target(spark: SparkSession, sf_dir: str) -> str:
    """Fill a target view with the warehouse copy, then refresh it from the item snapshot."""
    specs = _specs(spark, sf_dir)
    base = run_folder(spark, "full_refresh")
    view = f"item_refresh_{base.rsplit('-', 1)[-1]}"
    refresh_op(spark, read_table(spark, sf_dir, "target_items"), f"{base}/target", view, "1")
    delimited_export(extract(read_table(spark, sf_dir, "item_source"), specs, binary_as_hex=True),
                     f"{base}/snapshot", count=False)
    refresh_op(spark, load_op(spark, f"{base}/snapshot", target_schema(specs)), f"{base}/target", view, "2")
    return view


def full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill a target with the warehouse copy, refresh it from the item snapshot, read it."""
    return spark.table(_refresh_item_target(spark, sf_dir))


def target_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the item target after a refresh, counted on the target itself."""
    return target_count_op(spark, _refresh_item_target(spark, sf_dir))


def _runs(ledger: DataFrame) -> DataFrame:
    opened = ledger.where(F.col("seq") == 0).groupBy("run_id").agg(F.min("logged_at").alias("logged_at"))
    return opening_events(ledger).join(opened, "run_id")


def ledger_open(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Opening events for every run of the ledger, rebuilt from its labels."""
    return open_op(_runs(read_table(spark, sf_dir, "load_ledger")))


def ledger_success(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Success events for the ledger's successful closes, matched to their opened runs."""
    ledger = read_table(spark, sf_dir, "load_ledger")
    outcomes = (ledger.where((F.col("status") == SUCCESS) & (F.col("seq") > 0))
                .select("run_id", "source_rows", "target_rows", "logged_at").distinct())
    return success_op(open_op(_runs(ledger)), outcomes)


def ledger_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failed events for the ledger's failures, with the quote-stripped message."""
    ledger = read_table(spark, sf_dir, "load_ledger")
    failures = (ledger.where((F.col("status") == FAILED) & (F.col("seq") > 0))
                .select("run_id", F.col("comment").alias("message"), "logged_at").distinct())
    return failure_op(open_op(_runs(ledger)), failures)


# Reference SQL (DuckDB) of the operator queries SQL can state.

ITEM_TYPE_COUNTS_SQL = """
WITH s AS (SELECT item_type, count(*) AS n FROM item_source GROUP BY ALL),
t AS (SELECT item_type, count(*) AS n FROM target_items GROUP BY ALL)
SELECT coalesce(s.item_type, t.item_type) AS item_type, coalesce(s.n, 0) AS source_rows,
       coalesce(t.n, 0) AS target_rows, coalesce(s.n, 0) - coalesce(t.n, 0) AS row_diff,
       coalesce(s.n, 0) = coalesce(t.n, 0) AS is_match
FROM s FULL OUTER JOIN t ON s.item_type IS NOT DISTINCT FROM t.item_type
"""

SOURCE_COUNT_SQL = "SELECT count(*) AS source_rows FROM item_source"

_OPENINGS = """
WITH labels AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT run_id, run_stamp, job_name, source_database, source_table, source_schema, target_table, service,
           load_type,
           row_number() OVER (PARTITION BY run_id ORDER BY run_stamp, job_name, source_database, source_table,
                                                           source_schema, target_table, service, load_type) AS rn
    FROM load_ledger WHERE seq = 0)
  WHERE rn = 1),
opened AS (SELECT run_id, min(logged_at) AS logged_at FROM load_ledger WHERE seq = 0 GROUP BY run_id)
"""

OPENING_EVENTS_SQL = _OPENINGS + """
SELECT l.run_stamp, l.job_name, l.source_database, l.source_table, l.source_schema, l.target_table,
       0::BIGINT AS source_rows, 0::BIGINT AS target_rows, l.service, 'Inprogress' AS status, l.load_type,
       '' AS comment, l.run_id, 0 AS seq, o.logged_at
FROM labels l JOIN opened o USING (run_id)
"""

SUCCESS_EVENTS_SQL = _OPENINGS + """
SELECT l.run_stamp, l.job_name, l.source_database, l.source_table, l.source_schema, l.target_table,
       x.source_rows, x.target_rows, l.service, 'Success' AS status, l.load_type, '' AS comment, l.run_id,
       1 AS seq, x.logged_at
FROM labels l
JOIN (SELECT DISTINCT run_id, source_rows, target_rows, logged_at FROM load_ledger
      WHERE status = 'Success' AND seq > 0) x USING (run_id)
"""

FAILURE_EVENTS_SQL = _OPENINGS + """
SELECT l.run_stamp, l.job_name, l.source_database, l.source_table, l.source_schema, l.target_table,
       0::BIGINT AS source_rows, 0::BIGINT AS target_rows, l.service, 'Failed' AS status, l.load_type,
       translate(x.comment, '"''', '') AS comment, l.run_id, 1 AS seq, x.logged_at
FROM labels l
JOIN (SELECT DISTINCT run_id, comment, logged_at FROM load_ledger WHERE status = 'Failed' AND seq > 0) x
  USING (run_id)
"""


def _column_sql():
    from landfall.plans.item_reports import TEXT_COLUMNS, TIMESTAMP_COLUMNS
    from landfall.plans.reconcile_reports import EXPORT_ORDER, TO_TEXT_COLUMNS

    source_order = ("item_no", "row_version") + EXPORT_ORDER[2:]
    return TEXT_COLUMNS, TIMESTAMP_COLUMNS, EXPORT_ORDER, TO_TEXT_COLUMNS, source_order


_TEXT, _STAMPS, _EXPORT, _TO_TEXT, _SOURCE_ORDER = _column_sql()
_TRIM_SQL = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

NORMALIZED_ITEMS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {_TRIM_SQL.format(c=c)} IN ('', 'NULL') THEN NULL ELSE {_TRIM_SQL.format(c=c)} END AS {c}"
    if c in _TEXT else c for c in _SOURCE_ORDER) + " FROM item_source"

DATED_ITEMS_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS DATE) AS {c}" if c in _STAMPS and c not in _TO_TEXT else c for c in _SOURCE_ORDER
) + " FROM item_source"

TWELVE_HOUR_ITEMS_SQL = "SELECT " + ", ".join(
    f"strftime({c}, '%Y-%m-%d %I:%M:%S') AS {c}" if c in _TO_TEXT else c for c in _SOURCE_ORDER
) + " FROM item_source"

PROJECTED_ITEMS_SQL = "SELECT " + ", ".join(
    f"strftime({c}, '%Y-%m-%d %H:%M:%S') AS {c}" if c in _TO_TEXT
    else f"CAST({c} AS DATE) AS {c}" if c in _STAMPS else c for c in _EXPORT) + " FROM item_source"

TARGET_COUNT_SQL = "SELECT count(*) AS target_rows FROM item_source"

ROUNDTRIP_LAW_SQL = """
SELECT position, target_column AS "column", (SELECT count(*) FROM item_source) AS rows_compared,
       0::BIGINT AS mismatches
FROM (SELECT DISTINCT position, target_column FROM column_specs WHERE job_name = 'item_full_load')
"""

_BINARY = ("row_version", "picture")


def _loaded(c: str) -> str:
    """A column of the item extract as the typed load keeps it."""
    if c in _TO_TEXT:
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    if c in _STAMPS:
        return f"CAST({c} AS DATE)"
    if c in _BINARY:
        return f"CASE WHEN hex({c}) = '' THEN NULL ELSE lower(hex({c})) END"
    if c in _TEXT:
        return f"CASE WHEN {_TRIM_SQL.format(c=c)} IN ('', 'NULL') THEN NULL ELSE {_TRIM_SQL.format(c=c)} END"
    return c


def _bound(c: str) -> str:
    """A column of the item extract rendered as text and cast back by position, without the load rule."""
    if c in _TO_TEXT:
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    if c in _STAMPS:
        return f"CAST({c} AS DATE)"
    if c in _BINARY:
        return f"lower(hex({c}))"
    if c in _TEXT:
        return f"trim({c}, ' ' || chr(9))"
    return c


LOADED_ITEMS_SQL = "SELECT " + ", ".join(f"{_loaded(c)} AS {c}" for c in _EXPORT) + " FROM item_source"

BOUND_ITEMS_SQL = "SELECT " + ", ".join(f"{_bound(c)} AS {c}" for c in _EXPORT) + " FROM item_source"


def _as_read_back(c: str) -> str:
    """A column of the landed item extract as read back with the source types."""
    if c in _BINARY:
        return c
    return _loaded(c)


SNAPSHOT_READ_BACK_SQL = ("SELECT " + ", ".join(f"{_as_read_back(c)} AS {c}" for c in _EXPORT)
                          + ", '20260701_0130' AS run_stamp FROM item_source")


def _value_text(c: str) -> str:
    if c in _TO_TEXT:
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    if c in _STAMPS:
        return f"strftime({c}, '%Y-%m-%d')"
    if c in _BINARY:
        return f"'[' || trim(regexp_replace(hex({c}), '(..)', '\\1 ', 'g')) || ']'"
    if c in _TEXT:
        return f"trim({c}, ' ' || chr(9))"
    if c in ("item_type", "blocked", "price_includes_vat", "low_level_code", "sales_blocked", "is_deal", "veg"):
        return f"CAST({c} AS VARCHAR)"
    return f"CASE WHEN {c} = 0 THEN '0E-20' ELSE CAST({c} AS VARCHAR) END"


def _field(c: str) -> str:
    t = _value_text(c)
    return (f"CASE WHEN ({t}) IS NULL THEN '' WHEN ({t}) = '' THEN '\"\"' "
            f"WHEN regexp_matches({t}, '[|\"\\n\\r]') THEN '\"' || replace(replace({t}, '\\', '\\\\'), '\"', '\\\"') || '\"' ELSE {t} END")


EXPORTED_RECORDS_SQL = ("SELECT trim(item_no, ' ' || chr(9)) AS item_no, concat_ws('|', "
                        + ", ".join(_field(c) for c in _EXPORT) + ") AS record FROM item_source")
