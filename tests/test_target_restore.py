"""Restoring item targets from landed snapshots; the runs and records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from landfall.operators.ledger import LEDGER_SCHEMA, ledger_current, read_ledger
from landfall.plans import target_restore
from landfall.plans.item_load import CountMismatch
from landfall.plans.landing_reports import bound_records, published_rows, refresh_targets
from landfall.plans.target_restore import item_target_restore, restore_targets

SPECS = [Row(position=1, target_column="item_no", target_type="varchar(20)"),
         Row(position=2, target_column="blocked", target_type="smallint")]
AT = dt.datetime(2026, 7, 1, 1, 30)


def lines_of(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(key, n, line) for key, lines in files.items() for n, line in enumerate(["No_|Blocked", *lines], 1)],
                                 "key string, line_no long, line string")


def test_each_unit_returns_to_its_newest_usable_run(spark, scratch):
    files = {"a/item/20260101_0100/1.csv": ["old|0"], "a/item/20260102_0100/1.csv": ["good|0", "good|0"],
             "a/item/20260103_0100/1.csv": ["bad|x"], "a/item/20260104_0100/1.csv": ["failed|0"],
             "a/item/20260105_0100/1.csv": [], "b/item/20260101_0100/1.csv": ["bad|x"]}
    events = [(stamp, "item_full_load", "db", "Item", unit, "item", 1, 1, "glue", status, "Full Load", "", f"{unit}{stamp}", seq, AT)
              for unit, _, stamp, _ in (k.split("/") for k in files)
              for seq, status in ((0, "Inprogress"), (1, "Failed" if stamp == "20260104_0100" else "Success"))]
    lines, ledger = lines_of(spark, files), spark.createDataFrame(events, LEDGER_SCHEMA)
    root = f"{scratch}/targets"
    # Targets before the restore: a newer load that went wrong in unit a, and rows of unit b.
    earlier = lines_of(spark, {"a/item/20260109_0100/1.csv": ["wrong|1"], "b/item/20260109_0100/1.csv": ["kept|1"]})
    refresh_targets(bound_records(earlier, SPECS), ["item_no", "blocked"], root)

    found = restore_targets(lines, ledger, SPECS, root, f"{scratch}/ledger", AT)
    assert [(r.source_schema, r.run_stamp, r.item_no) for r in found.collect()] == [("a", "20260102_0100", "good")] * 2
    readers = published_rows(spark.newSession(), root).collect()
    assert sorted((r.source_schema, r.item_no) for r in readers) == [("a", "good"), ("a", "good"), ("b", "kept")]
    logged = ledger_current(read_ledger(spark, f"{scratch}/ledger")).collect()
    assert [(r.job_name, r.source_schema, r.status, r.source_rows, r.target_rows) for r in logged] == [("item_target_restore", "a", "Success", 2, 2)]


def test_a_unit_with_missing_rows_keeps_its_target(spark, scratch, monkeypatch):
    files = {f"{unit}/item/20260102_0100/1.csv": ["new|0"] for unit in "ab"}
    events = [("20260102_0100", "item_full_load", "db", "Item", unit, "item", 1, 1, "glue", status, "Full Load", "", unit, seq, AT)
              for unit in "ab" for seq, status in ((0, "Inprogress"), (1, "Success"))]
    root = f"{scratch}/targets"
    earlier = lines_of(spark, {f"{unit}/item/20260109_0100/1.csv": ["earlier|1"] for unit in "ab"})
    refresh_targets(bound_records(earlier, SPECS), ["item_no", "blocked"], root)

    count_records = target_restore.landed_records  # here it finds a record of unit b that was not staged
    monkeypatch.setattr(target_restore, "landed_records", lambda lines: (
        lambda found: found.unionAll(found.where(F.col("source_schema") == "b")))(count_records(lines)))
    with pytest.raises(CountMismatch):
        restore_targets(lines_of(spark, files), spark.createDataFrame(events, LEDGER_SCHEMA), SPECS, root, f"{scratch}/ledger", AT)
    assert sorted((r.source_schema, r.item_no) for r in published_rows(spark, root).collect()) == [("a", "new"), ("b", "earlier")]
    logged = ledger_current(read_ledger(spark, f"{scratch}/ledger")).collect()
    assert sorted((r.source_schema, r.status) for r in logged) == [("a", "Success"), ("b", "Failed")]


def test_restored_rows_of_the_tables(spark, sf_small):
    rows = item_target_restore(spark, sf_small)
    assert len(rows.columns) == 51 and rows.columns[:2] == ["source_schema", "run_stamp"]
    assert rows.select("source_schema").distinct().count() == rows.select("source_schema", "run_stamp").distinct().count() > 0
