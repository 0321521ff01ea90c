"""The landed-snapshot parser and the reports on it, against a plain-Python reading."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions.dialect import split_fields, unquote
from landfall.plans import landing_reports as LR
from landfall.sources.landed import landed_records, record_fields
from tests import landed_reference as ref
from tests.compare import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _inputs(folder):
    lines = pd.read_parquet(os.path.join(folder, "landed_lines.parquet"))
    specs = pd.read_parquet(os.path.join(folder, "column_specs.parquet")).sort_values("position")
    specs = specs.drop_duplicates("position").to_dict("records")
    return list(lines.itertuples(index=False, name=None)), specs


def test_records_split_across_chunks(spark):
    # Made up for the test: quoted fields holding line breaks, pipes and escaped quotes,
    # with files cut into chunks of three lines so records cross chunk borders.
    lines = [("u/item/s1/part-0.csv", 1, "a|b"),
             ("u/item/s1/part-0.csv", 2, '1|"x'),
             ("u/item/s1/part-0.csv", 3, "y"),
             ("u/item/s1/part-0.csv", 4, 'z"'),
             ("u/item/s1/part-0.csv", 5, '2|"q\\"|'),
             ("u/item/s1/part-0.csv", 6, '"'),
             ("u/item/s1/part-0.csv", 7, "3|plain"),
             ("u/item/s1/part-0.csv", 8, '4|"'),
             ("u/item/s1/part-0.csv", 9, ""),
             ("u/item/s1/part-0.csv", 10, '"'),
             ("u/item/s1/part-0.csv", 10, '"'),
             ("u/item/s1/notes.txt", 1, "not data")]
    df = spark.createDataFrame(lines, "key string, line_no long, line string")
    got = sorted((r.line_no, r.record) for r in landed_records(df, chunk_lines=3).collect())
    want = ref.records_of_file([(n, t) for k, n, t in dict(((k, n), (k, n, t)) for k, n, t in lines
                                                              if k.endswith(".csv")).values()])
    assert got == want
    fields = {r.line_no: r.fields for r in record_fields(landed_records(df, chunk_lines=3)).collect()}
    assert fields[5] == ["2", 'q"|\n']


def test_parse_matches_reference(spark, folder):
    lines, specs = _inputs(folder)
    want = ref.parse(lines, specs)
    got = LR.parsed_records(spark, folder).select("key", "line_no", "record", "n_fields", "reason", "bad_column")
    assert rows(tuple(r) for r in got.collect()) == rows(
        (w["key"], w["line_no"], w["record"], w["n_fields"], w["reason"], w["bad_column"]) for w in want)


def test_target_refresh_matches_reference(spark, folder):
    lines, specs = _inputs(folder)
    parsed = ref.parse(lines, specs)
    bad_runs = {(p["source_schema"], p["run_stamp"]) for p in parsed if p["reason"]}
    names = [s["target_column"] for s in specs]
    want = [(p["source_schema"], p["run_stamp"], *[p["values"][n] for n in names]) for p in parsed
            if (p["source_schema"], p["run_stamp"]) not in bad_runs]
    got = LR.item_target_refresh(spark, folder)
    assert got.columns == ["source_schema", "run_stamp", *names]
    assert rows(tuple(r) for r in got.collect()) == rows(want)


def test_row_counts_and_quarantine(spark, folder):
    lines, specs = _inputs(folder)
    parsed = ref.parse(lines, specs)
    files = Counter()
    for key in {k for k, _, _ in lines if k.split("/")[-1].lower().endswith("csv")}:
        schema, _t, stamp = key.split("/")[:3]
        files[(schema, stamp)] += 1
    recs, bad = Counter(), Counter()
    for p in parsed:
        recs[(p["source_schema"], p["run_stamp"])] += 1
        bad[(p["source_schema"], p["run_stamp"])] += p["reason"] is not None
    want = [(s, r, files[(s, r)], recs[(s, r)], bad[(s, r)], recs[(s, r)] - bad[(s, r)]) for s, r in files]
    assert rows(tuple(r) for r in LR.snapshot_row_counts(spark, folder).collect()) == rows(want)
    quarantine = [(p["key"], p["line_no"], p["record"], p["n_fields"], p["reason"], p["bad_column"])
                  for p in parsed if p["reason"]]
    assert rows(tuple(r) for r in LR.snapshot_load_quarantine(spark, folder).collect()) == rows(quarantine)


def test_snapshot_diff_matches_reference(spark, folder):
    lines, specs = _inputs(folder)
    parsed = [p for p in ref.parse(lines, specs) if p["reason"] is None]
    headers = {k: t.split("|") for k, n, t in lines if n == 1}
    runs: dict[str, set] = {}
    for k, _, _ in lines:
        if k.split("/")[-1].lower().endswith("csv"):
            runs.setdefault(k.split("/")[0], set()).add(k.split("/")[2])
    want = []
    for schema, stamps in runs.items():
        if len(stamps) < 2:
            continue
        new_s, old_s = sorted(stamps)[-1], sorted(stamps)[-2]
        side = {}
        for p in parsed:
            if p["source_schema"] == schema and p["run_stamp"] in (new_s, old_s):
                cur = side.setdefault(p["run_stamp"], {})
                item = p["fields"][1]
                cur[item] = min(cur.get(item, p["fields"]), p["fields"])
        header = next(h for k, h in sorted(headers.items()) if k.split("/")[0] == schema and k.split("/")[2] == new_s)
        old, new = side.get(old_s, {}), side.get(new_s, {})
        for item in set(old) | set(new):
            if item not in old:
                want.append((schema, item, "added", ()))
            elif item not in new:
                want.append((schema, item, "removed", ()))
            else:
                changed = tuple(h for h, a, b in zip(header, old[item], new[item]) if a != b)
                if changed:
                    want.append((schema, item, "changed", changed))
    assert rows(tuple(r) for r in LR.snapshot_diff(spark, folder).collect()) == rows(want)


def _render(field: str) -> str:
    if field == "" or any(c in field for c in '|"\n'):
        return '"' + field.replace('"', '\\"') + '"'
    return field


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(alphabet=list('ab|"\\\n x'), max_size=6)
                         # A backslash just before a closing quote reads as an escaped quote in this
                         # dialect (backslashes themselves are not escaped), so no field ends with one.
                         .map(lambda f: f + "x" if f.endswith("\\") else f), min_size=1, max_size=4),
                min_size=0, max_size=25),
       st.integers(min_value=1, max_value=7))
def test_records_match_reference_for_any_text(spark, records, chunk):
    # Records made up for the test: any mix of pipes, quotes, backslashes and line breaks.
    text = "h1|h2\n" + "".join("|".join(_render(f) for f in rec) + "\n" for rec in records)
    lines = [("u/item/s/part-0.csv", i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]
    want = ref.records_of_file([(n, t) for _, n, t in lines])
    df = spark.createDataFrame(lines, "key string, line_no long, line string")
    got = sorted((r.line_no, r.record) for r in landed_records(df, chunk_lines=chunk).collect())
    assert got == want
    fields = sorted((r.line_no, tuple(r.fields)) for r in record_fields(landed_records(df, chunk_lines=chunk))
                    .collect())
    assert fields == sorted((n, tuple(ref.split_fields(r))) for n, r in want)


def test_a_malformed_run_leaves_the_published_rows(spark, scratch):
    schema = "source_schema string, run_stamp string, item_no string, reason string"
    first = [("north", "20240101_0100", "a", None), ("north", "20240101_0100", "b", None), ("south", "20240101_0100", "c", None)]
    second = [("north", "20240102_0100", "d", None), ("north", "20240102_0100", None, "field_count"),
              ("south", "20240102_0100", "e", None)]
    for runs in (first, second):
        LR.refresh_targets(spark.createDataFrame(runs, schema), ["item_no"], scratch)
    assert sorted(tuple(r) for r in LR.published_rows(spark, scratch).collect()) == [
        ("north", "20240101_0100", "a"), ("north", "20240101_0100", "b"), ("south", "20240102_0100", "e")]
    assert sorted(r.target_rows for r in LR.published_runs(spark, scratch).collect()) == [1, 1, 2]


@pytest.mark.parametrize("record", ["|a|b", "||", "|", "", "a||", '"x|y"|', '|"x|y"|""', "a|b"])
def test_empty_first_fields_count(spark, record):
    found = spark.createDataFrame([(record,)], "record string").select(F.transform(split_fields("record"), unquote).alias("fields")).first().fields
    assert found == ref.split_fields(record)
