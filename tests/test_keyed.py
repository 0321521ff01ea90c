"""Merges by key against a plain dictionary, and which files they write."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from landfall.operators.keyed import create_keyed, keyed_rows, merge_keyed, publish_keyed

SCHEMA = "k string, a int, b string"


def versions(spark, root) -> int:
    """How many part versions were ever listed."""
    return spark.read.parquet(f"{root}/current").count()


def contents(rows) -> list[tuple]:
    return sorted(map(tuple, rows.collect()), key=repr)


def test_merges_equal_a_dictionary(spark, scratch):
    rng, root = random.Random(4), f"{scratch}/t"
    table = {f"k{i}": (i, rng.choice(["x", None])) for i in range(60)}
    create_keyed(spark.createDataFrame([(k, *v) for k, v in table.items()], SCHEMA), "k", root, rows_per_part=6)
    for _ in range(4):
        given = {f"k{rng.randint(0, 80)}": (rng.randint(0, 3), rng.choice(["x", "y", None])) for _ in range(9)}
        gone = {f"k{rng.randint(0, 90)}" for _ in range(5)} - set(given)
        wanted = {k: "inserted" if k not in table else "unchanged" if table[k] == v else "updated" for k, v in given.items()}
        wanted |= {k: "deleted" if k in table else "unchanged" for k in gone}
        found = merge_keyed(spark, root, spark.createDataFrame([(k, *v) for k, v in given.items()], SCHEMA),
                            spark.createDataFrame([(k,) for k in gone] or [("none",)], "k string"))
        assert {r.k: r.change for r in found.collect() if r.k != "none"} == wanted
        table = {k: v for k, v in {**table, **given}.items() if k not in gone}
        assert contents(keyed_rows(spark, root)) == sorted(((k, *v) for k, v in table.items()), key=repr)


def test_one_change_rewrites_one_part_and_a_rerun_none(spark, scratch):
    root = f"{scratch}/t"
    rows = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").cast("int").alias("a"), F.lit("x").alias("b"))
    create_keyed(rows, "k", root, rows_per_part=10)
    publish_keyed(spark, root, "keyed_test")
    assert versions(spark, root) == 10
    change = spark.createDataFrame([("7", 700, "new"), ("8", 8, "x")], SCHEMA)
    for _ in range(2):
        merge_keyed(spark, root, change)
        assert versions(spark, root) == 11
    reader = spark.newSession()
    assert reader.table("keyed_test").where("k = '7'").first().a == 700 and reader.table("keyed_test").count() == 100


def test_odd_keys(spark, scratch):
    root = f"{scratch}/t"
    create_keyed(spark.createDataFrame([(None, 1, "x"), ("a", 1, "x"), ("a", 1, "x"), ("b", None, None)], SCHEMA), "k", root, rows_per_part=1)
    found = merge_keyed(spark, root, spark.createDataFrame([("a", 1, "x"), ("b", None, None)], SCHEMA), spark.createDataFrame([(None,)], "k string"))
    assert contents(found) == [("a", "updated"), ("b", "unchanged"), (None, "deleted")]
    assert contents(keyed_rows(spark, root)) == [("a", 1, "x"), ("b", None, None)]


def test_an_empty_table_can_be_merged_into(spark, scratch):
    root = f"{scratch}/t"
    create_keyed(spark.createDataFrame([], SCHEMA), "k", root)
    merge_keyed(spark, root, spark.createDataFrame([("a", 1, "x")], SCHEMA))
    assert contents(keyed_rows(spark, root)) == [("a", 1, "x")]
