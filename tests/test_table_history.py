"""The item table at several times against a plain replay; the snapshots and versions are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landfall.plans.reconcile_reports import source_target_checksum_diff, source_target_row_diff
from landfall.plans.table_history import MERGED_COLUMNS, items_as_of
from landfall.plans.landing_reports import bound_records
from landfall.tables import item_columns
from tests.compare import norm


@pytest.mark.parametrize("as_of", [dt.datetime(2026, 7, 1), dt.datetime(2026, 6, 15, 12), dt.datetime(2025, 1, 1), dt.datetime(2027, 1, 1)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_equals_a_replay(spark, data_root, folder, as_of):
    folder = os.path.join(data_root, folder)
    specs = item_columns(spark, folder)
    lines, changes = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("landed_lines", "item_changes"))
    snapshots = {}
    for r in bound_records(lines, specs).select("source_schema", "run_stamp", "reason", "item_no", *MERGED_COLUMNS).collect():
        snapshots.setdefault((r.source_schema, r.run_stamp), []).append(r)
    base = {}
    for (unit, stamp), rows in sorted(snapshots.items()):
        if dt.datetime.strptime(stamp, "%Y%m%d_%H%M") <= as_of and not any(r.reason for r in rows):
            base[unit] = (dt.datetime.strptime(stamp, "%Y%m%d_%H%M"), rows)
    latest = {}
    for r in changes.collect():
        unit = "bu" + r.item_no[:3]
        if unit in base and base[unit][0] < r.last_datetime_modified <= as_of:
            order = (r.last_datetime_modified, bytes(r.row_version), r.entry_no)
            latest[unit, r.item_no] = max(latest.get((unit, r.item_no), (order, r)), (order, r), key=lambda x: x[0])

    def loaded(column, value):
        if isinstance(value, str):
            value = value.strip("".join(map(chr, range(33))))
            return None if value in ("", "NULL") else value
        return value.date() if column == "last_date_modified" and value else value

    wanted = [(unit, r.item_no, *(r[c] for c in MERGED_COLUMNS), "snapshot") for unit, (_, rows) in base.items() for r in rows if (unit, r.item_no) not in latest]
    wanted += [(unit, item, *(loaded(c, r[c]) for c in MERGED_COLUMNS), "version") for (unit, item), (_, r) in latest.items()]
    found = items_as_of(lines, changes, specs, as_of).select("source_schema", "item_no", *MERGED_COLUMNS, "origin").collect()
    assert sorted((norm(tuple(r)) for r in found), key=repr) == sorted((norm(r) for r in wanted), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checksums_find_what_the_whole_comparison_finds(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    differing = lambda df: sorted(map(repr, df.where(F.col("status") != "same").collect()))
    assert differing(source_target_checksum_diff(spark, folder)) == differing(source_target_row_diff(spark, folder))
