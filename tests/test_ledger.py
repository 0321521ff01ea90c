"""Run-ledger transitions on events the tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.operators.ledger import (append_events, ledger_current, ledger_failure, ledger_open, ledger_success,
                                       read_ledger)
from landfall.plans.ledger_reports import stalled_run_closures

T0 = dt.datetime(2024, 1, 1, 9, 30)


def _runs(spark, ids):
    return spark.createDataFrame(
        [("20240101_0930", "item_full_load", "db", "Item", "bu001", "item", "glue", "Full Load", i, T0) for i in ids],
        "run_stamp string, job_name string, source_database string, source_table string, source_schema string, "
        "target_table string, service string, load_type string, run_id string, logged_at timestamp_ntz")


def _state(spark, path):
    return {r.run_id: r for r in ledger_current(read_ledger(spark, path)).collect()}


def test_transitions(spark, scratch):
    path = f"{scratch}/ledger"
    append_events(ledger_open(_runs(spark, ["open", "ok", "fail", "flip", "a", "b"])), path)
    ledger = read_ledger(spark, path)
    t1 = dt.datetime(2024, 1, 1, 9, 40)
    ok = spark.createDataFrame([("ok", 200, 200, t1), ("flip", 200, 200, t1), ("ghost", 5, 5, t1), ("a", 1, 1, t1)],
                               "run_id string, source_rows long, target_rows long, logged_at timestamp_ntz")
    append_events(ledger_success(ledger, ok), path)
    # Error texts made up for the test.
    bad = spark.createDataFrame([("fail", "KeyError('Contents')", t1), ("flip", 'x "quoted" \'y\'', t1),
                                 ("b", "b failed", t1)], "run_id string, message string, logged_at timestamp_ntz")
    append_events(ledger_failure(ledger, bad), path)
    append_events(ledger_open(_runs(spark, ["open"])), path)  # an event written twice
    s = _state(spark, path)
    assert set(s) == {"open", "ok", "fail", "flip", "a", "b"}  # the outcome without an open run adds nothing
    assert (s["open"].status, s["open"].source_rows, s["open"].comment, s["open"].closed_at) == ("Inprogress", 0, "", None)
    assert (s["ok"].status, s["ok"].source_rows, s["ok"].target_rows) == ("Success", 200, 200)
    assert (s["fail"].status, s["fail"].comment, s["fail"].source_rows) == ("Failed", "KeyError(Contents)", 0)
    assert (s["flip"].status, s["flip"].comment, s["flip"].source_rows) == ("Failed", "x quoted y", 0)
    assert s["a"].status == "Success" and s["b"].status == "Failed"
    assert s["ok"].opened_at == T0 and s["ok"].closed_at == t1


def test_large_batches_are_written_in_parallel(spark, scratch):
    path, merge = f"{scratch}/ledger", "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # as if every part were large
    try:
        append_events(ledger_open(_runs(spark, [f"run{k}" for k in range(200)])), path)
    finally:
        spark.conf.unset(merge)
    ledger = read_ledger(spark, path)
    assert ledger.count() == 200 and len(ledger.inputFiles()) > 1


def test_stalled_runs_are_closed(spark, scratch):
    path = f"{scratch}/ledger"
    append_events(ledger_open(_runs(spark, ["stuck", "fresh"]).withColumn(
        "logged_at", F.when(F.col("run_id") == "fresh", F.lit(dt.datetime(2024, 1, 2, 8, 0)))
        .otherwise(F.col("logged_at")))), path)
    closures = stalled_run_closures(read_ledger(spark, path), as_of=dt.datetime(2024, 1, 2, 9, 0), max_open_hours=6)
    assert [r.run_id for r in closures.collect()] == ["stuck"]
    append_events(closures, path)
    s = _state(spark, path)
    assert s["stuck"].status == "Failed" and "open 23 hours" in s["stuck"].comment
    assert s["fresh"].status == "Inprogress"


def test_recovery_closes_and_requests_restarts(spark, scratch):
    from landfall.plans.ledger_reports import recover_stalled_runs

    path = f"{scratch}/ledger"
    append_events(ledger_open(_runs(spark, ["stuck"])), path)
    first = recover_stalled_runs(spark, path, as_of=dt.datetime(2024, 1, 2, 9, 0)).collect()
    assert [(r.stopped_run_id, r.new_run_stamp) for r in first] == [("stuck", "20240102_0900")]
    assert first[0].new_run_id != "stuck" and len(first[0].new_run_id) == 32
    assert _state(spark, path)["stuck"].status == "Failed"
    assert recover_stalled_runs(spark, path, as_of=dt.datetime(2024, 1, 2, 10, 0)).count() == 0


def test_each_job_and_unit_restarts_once(spark):
    from landfall.plans.ledger_reports import restart_requests

    at = dt.datetime(2024, 1, 1)
    stalled = spark.createDataFrame(
        [("r1", "items", "north", "item", at), ("r2", "items", "north", "item", at + dt.timedelta(hours=1)),
         ("r3", "items", "south", "item", at), ("r4", "prices", "north", "item", at)],
        "run_id string, job_name string, source_schema string, target_table string, opened_at timestamp_ntz")
    got = restart_requests(stalled, dt.datetime(2024, 1, 2, 9, 59)).collect()
    assert {(r.stopped_run_id, r.new_run_stamp) for r in got} == {
        ("r2", "20240102_0959"), ("r3", "20240102_0959"), ("r4", "20240102_1000")}
    assert len({r.new_run_id for r in got}) == 3
