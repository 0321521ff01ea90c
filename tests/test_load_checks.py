"""Checks around the item load and the sync of its target, against plain-Python answers."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.plans import load_checks, target_sync
from landfall.tables import item_columns
from tests.compare import assert_same
from tests.landed_reference import load_rule, records_of_file


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_dangling_codes_match_reference_sql(spark, folder):
    con = duckdb.connect()
    for table in {*load_checks.REFERENCES, *load_checks.REFERENCED_KEYS}:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert_same(load_checks.master_reference_check(spark, folder), con, load_checks.DANGLING_CODES_SQL)


def test_landing_losses_count_the_records_of_each_run(spark, folder):
    files: dict[str, set] = {}
    for r in spark.read.parquet(f"{folder}/landed_lines.parquet").collect():
        files.setdefault(r.key, set()).add((r.line_no, r.line))
    landed = Counter()
    for key, lines in files.items():
        schema, _, stamp, name = key.split("/")
        landed[schema, stamp] += len(records_of_file(sorted(lines))) if name.lower().endswith("csv") else 0
    found = load_checks.landing_loss_check(spark, folder).collect()
    assert found and {(r.source_schema, r.run_stamp) for r in found} <= set(landed)
    for r in found:
        n = landed[r.source_schema, r.run_stamp]
        assert (r.landed_records, r.lost_rows, r.is_complete) == (n, r.source_rows - n, r.source_rows == n)


def test_headers_are_compared_by_name_and_place(spark):
    headers = {"u/item/1/a.csv": "No_|Name|Blocked", "u/item/1/b.CSV": "Name|No_|Blocked", "u/item/1/c.csv": "No_|Name",
               "u/item/1/d.csv": "No_|Name|blocked", "u/item/1/e.csv": 'No_|"Name"|Blocked', "u/item/1/f.txt": "No_"}
    rows = [(k, 1, h) for k, h in headers.items()] + [(k, 2, "1|x|0") for k in headers] + [("u/item/1/g.csv", 2, "1|x|0")]
    found = load_checks.header_status(spark.createDataFrame(rows, "key string, line_no long, line string"), ["No_", "Name", "Blocked"])
    assert {r.key[9:]: (r.n_columns, r.status, r.first_difference) for r in found.collect()} == {
        "a.csv": (3, "same", None), "b.CSV": (3, "reordered", 1), "c.csv": (2, "differs", 3), "d.csv": (3, "differs", 3),
        "e.csv": (3, "same", None), "g.csv": (0, "differs", 1)}


def test_widths_are_measured_in_bytes_as_loaded(spark, folder):
    specs = {s.target_column: s for s in item_columns(spark, folder)}
    expected = set()
    for r in spark.read.parquet(f"{folder}/item_source.parquet").collect():
        for name, s in specs.items():
            if not s.target_type.startswith("varchar(") or r[name] is None:
                continue
            value = r[name]
            size = (19 if s.conversion == "to_text" else 2 * len(value) if isinstance(value, (bytes, bytearray))
                    else len((load_rule(value) or "").encode()))
            if size > int(s.target_type[8:-1]):
                expected.add((r.item_no, name, int(s.target_type[8:-1]), size))
    assert {tuple(r) for r in load_checks.target_width_check(spark, folder).collect()} == expected and expected


def test_a_second_sync_finds_every_row_unchanged(spark, folder, scratch):
    source = spark.read.parquet(f"{folder}/item_source.parquet")
    old = Counter(r.item_no for r in spark.read.parquet(f"{folder}/target_items.parquet").select("item_no").collect())
    synced = target_sync.item_target_sync(spark, folder)
    change = {r.item_no: r.change for r in synced.collect()}
    assert synced.count() == source.count() == len(change)
    assert all((c == "inserted") == (old[k] == 0) and (c != "unchanged" or old[k] == 1) for k, c in change.items())
    assert set(change.values()) == {"inserted", "updated", "unchanged"}
    target_sync.sync_target(source, synced.drop("change"), item_columns(spark, folder), f"{scratch}/again")
    again = target_sync.synced_rows(synced.drop("change"), f"{scratch}/again")
    assert again.where(F.col("change") != "unchanged").count() == 0 and again.count() == len(change)
