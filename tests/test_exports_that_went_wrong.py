"""Repair of unquoted records and matching of renamed columns; all records are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from landfall.operators.matching import assign, match_columns
from landfall.plans.record_repair import repair_records

SPECS = [Row(position=k + 1, source_type=t, conversion=c, target_column=n) for k, (n, t, c) in enumerate(
    [("no", "nvarchar", "none"), ("name", "nvarchar", "none"), ("search", "nvarchar", "none"), ("price", "decimal(38,20)", "none"),
     ("unit", "nvarchar", "none"), ("day", "datetime", "to_date")])]


def made_up(rng: random.Random, k: int, bars: int) -> list[str]:
    words = [rng.choice(["Fries", "Wrap", "Cola", "Hot Wings", "Dip"]) + str(rng.randint(1, 99)) for _ in range(bars + 1)]
    name = words[0] + "".join(rng.choice(["|", " | ", "| "]) + w for w in words[1:])
    return [f"{k:06d}", name, name.upper(), f"{rng.random():.4f}", rng.choice(["PCS", "KG", ""]), rng.choice(["2026-01-02", ""])]


def test_damaged_records_are_restored(spark, scratch):
    rng = random.Random(6)
    rows = {f"{k:06d}": made_up(rng, k, k % 4 if k % 5 == 0 else 0) for k in range(600)}
    odd = [("null", None), ("short", "a|b"), ("unclear", "|".join("x" * 11)), ("bad", "|".join("1" * 9) + "|x")]
    records = spark.createDataFrame([*((k, "|".join(v)) for k, v in rows.items()), *odd], "item_no string, record string")
    found = {r.item_no: r for r in repair_records(records, SPECS, f"{scratch}/quarantine").collect()}
    damaged = {k: v for k, v in rows.items() if "|".join(v).count("|") > 5}
    assert set(found) == {*damaged, "unclear", "bad"}
    assert all("|".join(r.fields) == r.record for r in found.values() if r.fields)
    assert sum(found[k].fields == v for k, v in damaged.items()) >= 0.95 * len(damaged)
    left = {k for k, r in found.items() if r.fields is None}
    assert {"unclear", "bad"} <= left == {r.item_no for r in spark.read.parquet(f"{scratch}/quarantine").collect()}


def test_no_damaged_records(spark, scratch):
    assert repair_records(spark.createDataFrame([], "item_no string, record string"), SPECS, f"{scratch}/q").count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_columns_are_matched_by_their_values(spark, seed):
    rng = random.Random(seed)
    known = [(f"i{k}", k % 7, rng.choice(["a", "b", None]), rng.random() < 0.03, "same", "same", None) for k in range(900)]
    names = ["id", "kind", "code", "flag", "fixed", "fixed_too", "nothing"]
    order = list(range(7))
    rng.shuffle(order)
    changed = [tuple(None if r[c] is None else str(r[c]).lower() for c in order) for r in known[50:] if rng.random() < 0.97]
    rng.shuffle(changed)
    export = spark.createDataFrame(changed, ", ".join(f"x{k} string" for k in range(7)))
    target = spark.createDataFrame(known, "id string, kind int, code string, flag boolean, fixed string, fixed_too string, nothing string")
    found = {r.new_column: r.target_column for r in match_columns(export, target).collect()}
    assert found == {f"x{k}": names[c] if c < 4 else None for k, c in enumerate(order)}


def test_unrelated_tables_have_no_match(spark):
    a = spark.createDataFrame([(f"a{k}", "x") for k in range(50)], "p string, q string")
    b = spark.createDataFrame([(f"b{k}", "x") for k in range(50)], "r string, s string")
    assert {r.target_column for r in match_columns(a, b).collect()} == {None}
    assert match_columns(a.limit(0), b).count() == 2


def test_close_candidates_stay_unmatched():
    assert assign({(0, 0): 0.9, (0, 1): 0.88, (1, 1): 0.5, (2, 2): 0.7, (2, 1): 0.3}) == {2: 2}
    assert assign({(0, 0): 0.9, (0, 1): 0.8, (1, 1): 0.82, (1, 0): 0.5}) == {0: 0, 1: 1}
