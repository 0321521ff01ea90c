"""Export-shaped queries against plain-Python renderings of the snapshot dialect."""

from __future__ import annotations

import decimal
import math
import os
from pathlib import Path

import pandas as pd
import pytest

from landfall.plans import item_load
from landfall.tables import item_columns

CTL = "".join(chr(i) for i in range(33))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _null(v):
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _value_text(v, spec):
    """Unquoted text of one value, as the dialect writes it."""
    if _null(v):
        return None
    if spec["conversion"] == "to_text":
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if spec["conversion"] == "to_date":
        return pd.Timestamp(v).strftime("%Y-%m-%d")
    if isinstance(v, bytes):
        return "[" + " ".join(f"{b:02X}" for b in v) + "]"
    if isinstance(v, decimal.Decimal):
        return "0E-20" if v == 0 else format(v, "f")
    if isinstance(v, str):
        return v.strip(" \t")
    if isinstance(v, float):
        return str(int(v)) if v == int(v) else str(v)
    return str(v)


def _field(text):
    if text is None:
        return ""
    if text == "":
        return '""'
    if any(c in text for c in '|"\n\r'):
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return text


def test_delimited_export_records(spark, folder):
    src = pd.read_parquet(os.path.join(folder, "item_source.parquet"))
    specs = pd.read_parquet(os.path.join(folder, "column_specs.parquet")).drop_duplicates("position")
    specs = specs.sort_values("position").to_dict("records")
    want = sorted((rec["item_no"].strip(" \t") if isinstance(rec["item_no"], str) else rec["item_no"],
                   "|".join(_field(_value_text(rec[s["target_column"]], s)) for s in specs))
                  for rec in src.to_dict("records"))
    got = sorted(tuple(r) for r in item_load.delimited_export_query(spark, folder).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


def test_returned_records_stand_word_for_word_in_the_files(spark, folder, scratch):
    source = spark.read.parquet(f"{folder}/item_source.parquet")
    records = item_load.export_items(source, item_columns(spark, folder), f"{scratch}/export").collect()
    files = [p.read_bytes().decode() for p in Path(f"{scratch}/export").glob("part-*.csv")]
    header = files[0].split("\n", 1)[0] + "\n"
    assert all(f.startswith(header) for f in files)
    assert "".join(sorted("".join(f[len(header):] for f in files))) == "".join(sorted("".join(r.record + "\n" for r in records)))
    text = "\n" + "".join(f[len(header):] for f in files)
    assert all(f"\n{r.record}\n" in text for r in records)
    assert any("\\" in r.record.replace('\\"', "") for r in records)  # backslashes that escape nothing


def test_item_snapshot_extract_values(spark, folder):
    src = pd.read_parquet(os.path.join(folder, "item_source.parquet"))
    specs = pd.read_parquet(os.path.join(folder, "column_specs.parquet")).drop_duplicates("position")
    specs = specs.sort_values("position").to_dict("records")
    got = item_load.item_snapshot_extract(spark, folder)
    assert got.columns == [s["target_column"] for s in specs] + ["run_stamp"]
    by_item = {r.item_no: r for r in got.collect()}
    assert len(by_item) == len(src)
    for rec in src.to_dict("records"):
        row = by_item[rec["item_no"].strip(CTL)]
        assert row.run_stamp == "20260701_0130"
        for s in specs:
            v, out = rec[s["target_column"]], row[s["target_column"]]
            if _null(v):
                assert out is None, s["target_column"]
            elif s["conversion"] == "to_text":
                assert out == pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
            elif s["conversion"] == "to_date":
                assert out == pd.Timestamp(v).date()
            elif isinstance(v, str):
                t = v.strip(CTL)
                assert out == (None if t in ("", "NULL") else t), s["target_column"]
            elif isinstance(v, bytes):
                assert bytes(out) == v
            elif isinstance(v, float):
                assert out == int(v)
            else:
                assert out == v, s["target_column"]


def test_roundtrip_law_holds(spark, folder):
    assert {r.mismatches for r in item_load.snapshot_roundtrip_check(spark, folder).collect()} == {0}
