"""Snapshot dialect, temporal text and the audited full load, on rows the tests build."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.temporal import TWELVE_HOUR, TWENTY_FOUR_HOUR, timestamp_text
from landfall.operators.ledger import clean_message, ledger_current, read_ledger
from landfall.plans.item_load import LoadSpec, full_load, item_full_load

EDGE_TEXT = [(1, "plain", "plain"), (2, None, None), (3, "", None), (4, "NULL", None), (5, "a|b", "a|b"),
             (6, '12" pan', '12" pan'), (7, "  pad  ", "pad"), (8, "l1\nl2", "l1\nl2"),
             (9, "back\\slash", "back\\slash"), (10, "   ", None), (11, "null", "null"), (12, "crème", "crème")]


TEMPORAL = [("2024-03-05 00:10:00", "2024-03-05 12:10:00", "2024-03-05 00:10:00"),
            ("2024-03-05 12:10:00", "2024-03-05 12:10:00", "2024-03-05 12:10:00"),
            ("2024-03-05 23:59:59.997", "2024-03-05 11:59:59", "2024-03-05 23:59:59"),
            ("1753-01-01 00:00:00", "1753-01-01 12:00:00", "1753-01-01 00:00:00"),
            (None, None, None)]


def test_timestamp_text_both_clocks(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEMPORAL], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("ts"))
    got = df.select(timestamp_text("ts", TWELVE_HOUR), timestamp_text("ts", TWENTY_FOUR_HOUR),
                    F.col("ts").cast("date").cast("string")).collect()
    assert [tuple(r) for r in got] == [(a, b, t[:10] if t else None) for t, a, b in TEMPORAL]


def test_timestamp_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(timestamp_text(F.lit("2026-03-08 02:30:00").cast("timestamp_ntz"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2026-03-08 02:30:00"


def _spec(base: str) -> LoadSpec:
    return LoadSpec(job_name="item_full_load", source_database="db", source_table="Item", source_schema="bu001",
                    target_table="item_test", landing_root=f"{base}/landing", target_root=f"{base}/target",
                    ledger_path=f"{base}/ledger")


SPECS = [Row(position=1, source_column="No_", target_column="item_no", conversion="none", pattern=None,
             target_type="varchar(256)"),
         Row(position=2, source_column="Type", target_column="item_type", conversion="none", pattern=None,
             target_type="integer"),
         Row(position=3, source_column="Last DateTime Modified", target_column="modified", conversion="to_text",
             pattern="yyyy-MM-dd hh:mm:ss", target_type="varchar(19)"),
         Row(position=4, source_column="Last Date Modified", target_column="modified_date", conversion="to_date",
             pattern=None, target_type="date")]


def _source(spark, n: int, bad: bool = False):
    rows = [(f"{i:05d}", "x" if bad and i == 3 else str(i % 3), dt.datetime(2024, 3, 5, 0, 10), dt.datetime(2024, 3, 5))
            for i in range(n)]
    return spark.createDataFrame(rows, "item_no string, item_type string, modified timestamp_ntz, "
                                       "modified_date timestamp_ntz").repartition(3)


def test_full_load_success_and_failure_keep_the_target(spark, scratch):
    spec = _spec(scratch)
    ok = full_load(spark, _source(spark, 10), SPECS, spec, dt.datetime(2024, 1, 1, 9, 30), run_id="R1").first()
    assert (ok.status, ok.source_rows, ok.target_rows, ok.comment, ok.seq) == ("Success", 10, 10, "", 1)
    assert spark.table("item_test").count() == 10
    assert spark.table("item_test").first().modified == "2024-03-05 00:10:00"
    with pytest.raises(Exception):
        full_load(spark, _source(spark, 20, bad=True), SPECS, spec, dt.datetime(2024, 1, 2, 9, 30), run_id="R2")
    assert spark.table("item_test").count() == 10  # the failed run left the old rows readable
    ledger = {r.run_id: r for r in ledger_current(read_ledger(spark, spec.ledger_path)).collect()}
    assert ledger["R2"].status == "Failed" and ledger["R2"].source_rows == 0
    assert "'" not in ledger["R2"].comment and '"' not in ledger["R2"].comment
    with pytest.raises(Exception):  # the same minute again: its folder exists
        full_load(spark, _source(spark, 5), SPECS, spec, dt.datetime(2024, 1, 1, 9, 30, 50), run_id="R3")
    ledger = {r.run_id: r.status for r in ledger_current(read_ledger(spark, spec.ledger_path)).collect()}
    assert ledger == {"R1": "Success", "R2": "Failed", "R3": "Failed"}


def test_empty_extract_empties_the_target(spark, scratch):
    spec = _spec(scratch)
    row = full_load(spark, _source(spark, 0), SPECS, spec, dt.datetime(2024, 1, 1, 9, 30), run_id="E1").first()
    assert (row.status, row.source_rows, row.target_rows) == ("Success", 0, 0)
    assert spark.table("item_test").count() == 0


def test_item_full_load_on_the_tables(spark, sf_tiny):
    row = item_full_load(spark, sf_tiny).first()
    n = spark.read.parquet(os.path.join(sf_tiny, "item_source.parquet")).count()
    assert (row.status, row.source_rows, row.target_rows, row.run_stamp) == ("Success", n, n, "20260701_0130")


def test_count_mismatch_fails_the_run(spark, scratch, monkeypatch):
    import landfall.plans.item_load as job

    real_export = job.delimited_export

    def export_losing_a_row(df, path, count=True):
        # A made-up fault: one row is lost while the snapshot is written.
        return real_export(df.limit(df.count() - 1), path, count)

    monkeypatch.setattr(job, "delimited_export", export_losing_a_row)
    spec = dataclasses.replace(_spec(scratch), target_table="item_test_mismatch")
    with pytest.raises(job.CountMismatch):
        full_load(spark, _source(spark, 10), SPECS, spec, dt.datetime(2024, 1, 1, 9, 30), run_id="M1")
    row = ledger_current(read_ledger(spark, spec.ledger_path)).first()
    assert (row.status, row.source_rows, row.target_rows) == ("Failed", 0, 0)
    assert "source_rows 10" in row.comment and "target_rows 9" in row.comment
    assert "item_test_mismatch" not in [t.name for t in spark.catalog.listTables()]


def test_one_column_of_nulls_loses_no_row(spark, scratch):
    source = spark.createDataFrame([("a",), (None,), (None,), ("b",)], "item_no string")
    spec = dataclasses.replace(_spec(scratch), target_table="one_column_test")
    row = full_load(spark, source, SPECS[:1], spec, dt.datetime(2024, 1, 1, 9, 30)).first()
    assert (row.status, row.source_rows, row.target_rows) == ("Success", 4, 4)
    assert spark.table("one_column_test").where("item_no is null").count() == 2


def test_persistent_target_is_read_by_other_sessions_and_keeps_its_columns(spark, scratch):
    spec = dataclasses.replace(_spec(scratch), target_table="lasting_test", persistent_target=True)
    full_load(spark, _source(spark, 6), SPECS, spec, dt.datetime(2024, 1, 1, 9, 30))
    assert spark.newSession().table("lasting_test").count() == 6
    with pytest.raises(ValueError, match="other columns"):
        full_load(spark, _source(spark, 7), SPECS[:3], spec, dt.datetime(2024, 1, 2, 9, 30), run_id="C1")
    assert spark.table("lasting_test").count() == 6
    assert {r.run_id: r.status for r in ledger_current(read_ledger(spark, spec.ledger_path)).collect()}["C1"] == "Failed"
    spark.sql("DROP VIEW lasting_test")


def test_error_text_is_kept_whole_without_quotes_and_passwords(spark):
    # The credentials are made up for the test.
    text = "it's \"bad\"\nurl=x;PassWord=se'cret;a=b password= end " + "x" * 9000
    found = spark.createDataFrame([(text,)], "t string").select(clean_message(F.col("t"))).first()[0]
    assert found == "its bad\nurl=x;PassWord=***;a=b password=*** end " + "x" * 9000
