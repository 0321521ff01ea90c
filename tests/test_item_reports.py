"""Item, reconciliation and approximate reports against brute-force pandas versions."""

from __future__ import annotations

import math
import os
import re
import unicodedata

import pandas as pd
import pytest

from landfall.plans import change_reports as C
from landfall.plans import item_reports as I
from landfall.plans import reconcile_reports as R
from landfall.plans import upsert as U
from tests.compare import rows

CTL = "".join(chr(i) for i in range(33))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _t(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _py(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _load_rule(v):
    if v is None:
        return None
    t = v.strip(CTL)
    return None if t in ("", "NULL") else t


def _stored(v, spec, is_binary, is_text):
    v = _py(v)
    if v is None:
        return None
    if spec["conversion"] == "to_text":
        return v.strftime("%Y-%m-%d %I:%M:%S")
    if spec["conversion"] == "to_date":
        return v.date()
    if is_binary:
        return bytes(v).hex()
    if is_text:
        return _load_rule(v)
    return v


def test_row_diff_and_column_drift(spark, folder):
    src, tgt = _t(folder, "item_source"), _t(folder, "target_items")
    specs = _t(folder, "column_specs").drop_duplicates("position").sort_values("position").to_dict("records")
    cols = [s["target_column"] for s in specs if s["target_column"] != "item_no"]
    binary = {c for c in src.columns if src[c].map(lambda x: isinstance(x, bytes)).any()}
    text = {c for c in src.columns if src[c].map(lambda x: isinstance(x, str)).any()}
    by = {s["target_column"]: s for s in specs}
    targets: dict = {}
    for rec in tgt.to_dict("records"):
        targets.setdefault(_py(rec["item_no"]), []).append(rec)
    want, drift = [], {c: 0 for c in cols}
    compared = 0
    for rec in src.to_dict("records"):
        trows = targets.get(rec["item_no"], [])
        if not trows:
            want.append((rec["item_no"], "missing_in_target", (), 0))
            continue
        compared += 1
        diff = [c for c in cols if any(_stored(rec[c], by[c], c in binary, c in text) != _py(t[c]) for t in trows)]
        for c in diff:
            drift[c] += 1
        want.append((rec["item_no"], "differs" if diff else "same", tuple(diff), len(trows)))
    for key, trows in targets.items():
        if key not in set(src.item_no):
            want.append((key, "extra_in_target", (), len(trows)))
    assert rows(tuple(r) for r in R.source_target_row_diff(spark, folder).collect()) == rows(want)
    assert rows(tuple(r) for r in R.source_target_column_drift(spark, folder).collect()) == rows(
        [(c, compared, drift[c]) for c in cols])


def test_item_change_upsert(spark, folder):
    tgt, ch = _t(folder, "target_items"), _t(folder, "item_changes")
    cols = U.MERGED_COLUMNS
    current = {}
    for rec in tgt.to_dict("records"):
        vals = tuple(_py(rec[c]) for c in cols)
        key = _py(rec["item_no"])
        current[key] = max(current.get(key, vals), vals, key=repr) if key in current else vals
    ch = ch.sort_values(["last_datetime_modified", "row_version", "entry_no"])
    latest = ch.groupby("item_no").tail(1)
    want = {}
    for rec in latest.to_dict("records"):
        vals = []
        for c in cols:
            v = _py(rec[c])
            if c in ("description", "item_category_code"):
                v = _load_rule(v)
            if c == "last_date_modified" and v is not None:
                v = v.date()
            if c in ("veg", "blocked") and v is not None:
                v = int(v)
            vals.append(v)
        want[rec["item_no"]] = (*vals, "updated" if rec["item_no"] in current else "inserted")
    for key, vals in current.items():
        if key not in want:
            want[key] = (*vals, "unchanged")
    got = {r.item_no: tuple(r)[1:] for r in U.item_change_upsert(spark, folder).collect()}
    assert set(got) == set(want)
    for key in want:
        if want[key][-1] != "unchanged":
            assert rows([got[key]]) == rows([want[key]]), key
        else:
            assert got[key][-1] == "unchanged"


def test_quality_profile(spark, folder):
    src = _t(folder, "item_source")
    got = {r.column: tuple(r)[1:] for r in I.item_quality_profile(spark, folder).collect()}
    assert set(got) == set(src.columns)
    for c in src.columns:
        vals = [_py(v) for v in src[c]]
        nn = [v for v in vals if v is not None]
        text = [v for v in nn if isinstance(v, str)]
        is_text = bool(text) or src[c].dtype == object and not any(isinstance(v, bytes) for v in nn)
        blank_date = sum(1 for v in nn if hasattr(v, "year") and str(v) == "1753-01-01 00:00:00")
        want = (len(vals), len(vals) - len(nn),
                sum(1 for v in text if v.strip(CTL) == "") if is_text else 0,
                sum(1 for v in text if v.strip(CTL) == "NULL") if is_text else 0,
                sum(1 for v in text if v.strip(CTL) != v) if is_text else 0,
                blank_date)
        assert got[c] == want, c


def test_duplicate_descriptions(spark, folder):
    src = _t(folder, "item_source")
    groups: dict = {}
    for no, d in zip(src.item_no, src.description):
        if d is None:
            continue
        key = re.sub(r"\s+", " ", unicodedata.normalize("NFC", d).lower()).strip(" ")
        if key in ("", "null"):
            continue
        groups.setdefault(key, set()).add(no)
    want = [(k, len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2]
    assert rows(tuple(r) for r in I.duplicate_item_descriptions(spark, folder).collect()) == rows(want)


def test_approximate_counts_within_bounds(spark, folder):
    ch, src = _t(folder, "item_changes"), _t(folder, "item_source")
    exact = ch.groupby("run_stamp").item_no.nunique().to_dict()
    got = {r.run_stamp: r.approx_items for r in C.approx_distinct_items_per_run(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    card = {r.column: r.approx_distinct for r in I.approx_column_cardinality(spark, folder).collect()}
    for c in src.columns:
        n = len({bytes(v) if isinstance(v, bytes) else v for v in src[c] if _py(v) is not None})
        assert abs(card[c] - n) <= 0.05 * n, c


def test_price_quantiles_are_prices_of_the_right_rank(spark, folder):
    src = _t(folder, "item_source")
    cat = src.item_category_code.map(lambda v: None if v is None else v.strip(CTL).upper())
    cat = cat.map(lambda v: None if v in ("", "NULL") else v)
    got = {r.category: (r.p50, r.p90, r.p99) for r in I.approx_price_quantiles(spark, folder).collect()}
    groups: dict = {}
    for c, p in zip(cat, src.unit_price):
        if p is not None and not (isinstance(p, float) and math.isnan(p)):
            groups.setdefault(c if isinstance(c, str) else None, []).append(p)
    assert set(got) == set(groups)
    for k, prices in groups.items():
        prices = sorted(prices)
        n = len(prices)
        for q, v in zip((0.5, 0.9, 0.99), got[k]):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def test_top_changed_items(spark, folder):
    ch = _t(folder, "item_changes")
    per_item = ch.drop_duplicates(["item_no", "row_version"]).groupby("item_no").size()
    got = [(r.item_no, r.approx_versions) for r in C.approx_top_changed_items(spark, folder).collect()]
    total = per_item.sum()
    assert len(got) == min(10, len(per_item))
    assert [v for _, v in got] == sorted((v for _, v in got), reverse=True)
    for item, n in per_item.items():
        if n > total / 100:
            assert item in dict(got)
    for item, v in got:
        assert abs(v - per_item[item]) <= total / 1000


def test_sampled_share_close_to_exact(spark, folder):
    exact = R.source_target_row_diff(spark, folder).where("status in ('differs', 'same')").toPandas()
    share = (exact.status == "differs").mean()
    got = R.sampled_value_reconcile(spark, folder).first()
    assert got.sampled_items >= min(10_000, len(exact))
    assert abs(got.differing_share - share) <= 0.25 * share
    few = R.sampled_value_reconcile(spark, folder, sample_size=len(exact) // 4).first()
    assert len(exact) // 4 <= few.sampled_items <= len(exact)
    assert abs(few.differing_share - share) <= 0.15
