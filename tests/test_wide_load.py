"""A 246-column item table with awkward names through the whole load."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from landfall.operators.columns import conform_by_position
from landfall.plans.item_load import LoadSpec, full_load

TEXT_AT = {50, 52}
DATE_AT = {51, 74, 112, 114, 115, 128, 155, 156}


def _specs():
    specs = []
    for i in range(1, 247):
        if i in TEXT_AT:
            kind, conv, ttype = T.TimestampNTZType(), "to_text", "varchar(19)"
        elif i in DATE_AT:
            kind, conv, ttype = T.TimestampNTZType(), "to_date", "date"
        else:
            kind, conv, ttype = [(T.StringType(), "none", "varchar(256)"), (T.IntegerType(), "none", "integer"),
                                 (T.DecimalType(38, 20), "none", "decimal(38,20)")][i % 3]
        # Names made up for the test, with the awkward characters of real column names.
        name = f"Col {i:03d}" + ["", " (Min_)", "+Crust", "-Level"][i % 4]
        specs.append((Row(position=i, source_column=name, target_column=f"col_{i:03d}", conversion=conv,
                          pattern="yyyy-MM-dd hh:mm:ss" if conv == "to_text" else None, target_type=ttype), kind))
    return specs


def test_wide_table_keeps_order_names_and_values(spark, scratch):
    specs = _specs()
    schema = T.StructType([T.StructField(s.target_column, k) for s, k in specs])
    stamp = dt.datetime(2024, 3, 5, 23, 59, 59, 997000)

    def value(i, kind, r):
        if isinstance(kind, T.StringType):
            return f" v{i}|{r} " if r % 2 else None
        if isinstance(kind, T.IntegerType):
            return i * r
        if isinstance(kind, T.DecimalType):
            return decimal.Decimal(r) / 4
        return stamp

    data = [tuple(value(s.position, k, r) for s, k in specs) for r in range(7)]
    source = spark.createDataFrame(data, schema)
    spec = LoadSpec(job_name="wide", source_database="db", source_table="Wide", source_schema="bu001",
                    target_table="wide_test", landing_root=f"{scratch}/landing", target_root=f"{scratch}/t",
                    ledger_path=f"{scratch}/ledger")
    row = full_load(spark, source, [s for s, _ in specs], spec, dt.datetime(2024, 1, 1, 9, 30)).first()
    assert (row.status, row.source_rows, row.target_rows) == ("Success", 7, 7)
    target = spark.table("wide_test")
    assert target.columns == [s.target_column for s, _ in specs]
    got = sorted((tuple(r) for r in target.collect()), key=lambda r: r[0])  # col_001 holds r
    for r, loaded in zip(range(7), got):
        for (s, k), v in zip(specs, loaded):
            if s.position in TEXT_AT:
                assert v == "2024-03-05 23:59:59"
            elif s.position in DATE_AT:
                assert v == dt.date(2024, 3, 5)
            elif isinstance(k, T.StringType):
                assert v == (f"v{s.position}|{r}" if r % 2 else None)
            else:
                assert v == value(s.position, k, r)


def test_conform_by_position_rejects_bad_values_and_widths(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())])
    good = spark.createDataFrame([("1", "a")], "x string, y string")
    assert conform_by_position(good, schema).collect() == [Row(n=1, s="a")]
    with pytest.raises(Exception):
        conform_by_position(spark.createDataFrame([("x", "a")], "x string, y string"), schema).collect()
    with pytest.raises(ValueError):
        conform_by_position(spark.createDataFrame([("1",)], "x string"), schema)
