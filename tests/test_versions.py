"""Item versions and their neighbours, for ordinary items and for one with very many versions."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.operators.versions import capture_versions, is_busy_item, with_neighbor
from landfall.plans import change_reports as C
from landfall.tables import read_table
from tests.compare import assert_same, duck

# Made up for the test: 12,000 versions of one item and 200 of ten others, with null prices and
# descriptions, pairs modified at the same time, rows delivered twice and later captures with other values.
CHANGES_SQL = """
WITH versions AS (
  SELECT n AS entry_no, CASE WHEN n % 61 = 0 THEN 'item ' || n % 10 ELSE 'busy' END AS item_no,
         encode(printf('%08d', n)) AS row_version, CASE WHEN n % 7 > 0 THEN 'text ' || n % 3 END AS description,
         CASE WHEN n % 5 > 0 THEN n // 4 END::DECIMAL(38, 20) AS unit_price,
         TIMESTAMP '2026-01-01' + to_minutes(CAST(n // 2 * 14 AS INTEGER)) AS last_datetime_modified
  FROM range(12200) t(n)),
captures AS (
  SELECT * FROM versions
  UNION ALL SELECT * FROM versions WHERE entry_no % 10 = 0
  UNION ALL SELECT * REPLACE (entry_no + 100000 AS entry_no, 'later' AS description, -1 AS unit_price)
            FROM versions WHERE entry_no % 4 = 0)
SELECT entry_no, '202607010130' AS run_stamp, TIMESTAMP '2026-07-01' + to_seconds(entry_no) AS captured_at, item_no,
       row_version, description, unit_price, unit_price AS unit_price_including_vat, unit_price AS unit_cost,
       0::SMALLINT AS blocked, 'c' AS item_category_code, 'v' AS vendor_no, NULL::SMALLINT AS veg,
       last_datetime_modified, last_datetime_modified AS last_date_modified,
       CASE WHEN entry_no % 3 > 0 THEN 'user ' || entry_no % 3 END AS last_modified_by_user
FROM captures
"""


@pytest.fixture()
def changes_folder(scratch) -> str:
    duckdb.sql(f"COPY ({CHANGES_SQL}) TO '{scratch}/item_changes.parquet' (FORMAT parquet)")
    return scratch


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_only_items_with_very_many_rows_are_busy(spark, changes_folder):
    changes = read_table(spark, changes_folder, "item_changes")
    assert [r.item_no for r in changes.where(is_busy_item(changes)).select("item_no").distinct().collect()] == ["busy"]
    assert changes.where(is_busy_item(changes, least=10**6)).isEmpty()
    assert changes.where(is_busy_item(changes.limit(0))).isEmpty()


@pytest.mark.parametrize("cut", [None, lambda k: k == "a", lambda k: F.lit(False)], ids=["all", "one", "none"])
def test_neighbors_do_not_depend_on_which_keys_are_cut(spark, cut):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    rows = [("a", at(1, 1), 1), ("a", at(1, 2), None), ("a", at(5, 1), 3), ("b", at(1, 1), 4), ("b", at(9, 1), 5),
            ("c", at(1, 1), 6), (None, at(1, 1), 7), ("a", None, 8)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    for direction, want in (("previous", {1: None, None: (1,), 3: (None,), 4: None, 5: (4,), 6: None}),
                            ("next", {1: (None,), None: (3,), 3: None, 4: (5,), 5: None, 6: None})):
        got = with_neighbor(df, ["k"], ["t"], ["v"], F.to_date("t"), direction, "n", cut and cut(F.col("k"))).collect()
        assert {r.v: r.n and tuple(r.n) for r in got} == want and len(got) == len(want)


def test_versions_of_repeated_rows_and_rows_without_keys(spark, changes_folder):
    # Made up for the test: a row delivered twice, a later capture, and rows without entry number, item or row version.
    rows = [(1, "a", b"1", None), (1, "a", b"1", None), (2, "a", b"1", "later"), (None, "a", b"2", "x"), (3, "a", b"2", "y"),
            (4, None, b"1", "z"), (5, "a", None, None)]
    keys = spark.createDataFrame(rows, "entry_no long, item_no string, row_version binary, description string")
    rest = read_table(spark, changes_folder, "item_changes").limit(1).drop(*keys.columns)
    got = capture_versions(keys.crossJoin(rest)).select("item_no", "row_version", "entry_no", "description", "captures", "entries").collect()
    assert {(r.item_no, r.row_version and bytes(r.row_version)): tuple(r)[2:] for r in got} == {
        ("a", b"1"): (1, None, 3, 2), ("a", b"2"): (None, "x", 2, 2), (None, b"1"): (4, "z", 1, 1), ("a", None): (5, None, 1, 1)}
    assert capture_versions(keys.crossJoin(rest).limit(0)).isEmpty()


@pytest.mark.parametrize("query,unused", [(C.item_scd2_history, "vendor_no"), (C.price_change_history, "description"),
                                          (C.daily_price_changes, "last_modified_by_user")])
def test_reports_read_only_the_columns_they_use(spark, sf_tiny, query, unused):
    assert unused not in query(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query,sql", [(C.change_capture_dedup, C.CAPTURE_DEDUP_SQL), (C.item_scd2_history, C.SCD2_HISTORY_SQL),
                                       (C.price_change_history, C.PRICE_CHANGES_SQL), (C.daily_price_changes, C.DAILY_PRICE_CHANGES_SQL)])
def test_reports_with_a_busy_item(spark, changes_folder, query, sql):
    assert_same(query(spark, changes_folder), duck(changes_folder), sql)


@pytest.mark.parametrize("query,most", [(C.item_scd2_history, 2), (C.price_change_history, 2), (C.daily_price_changes, 4)])
def test_ordinary_items_are_shuffled_by_version_and_by_item_only(spark, sf_tiny, query, most):
    assert exchanges(query(spark, sf_tiny)) <= most
