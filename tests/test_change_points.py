"""Lasting changes of row counts, planted in made-up series of daily runs."""

from __future__ import annotations

import datetime as dt
import os
import random

from landfall.plans.change_points import change_points, row_count_change_points

FIRST = dt.datetime(2026, 1, 5, 1, 30)
SCHEMA = "job_name string, source_schema string, run_id string, opened_at timestamp_ntz, source_rows long"


def series(name: str, level, days: int = 120, noise: float = 0.01, weekend: float = 0.4):
    rng = random.Random(name)
    return [(name, "u", f"{name}{d}", FIRST + dt.timedelta(days=d), int(level(d) * (weekend if d % 7 > 4 else 1) * rng.gauss(1, noise)))
            for d in range(days)]


def test_planted_changes_are_found_and_weekly_patterns_are_not(spark):
    rows = [*series("steady", lambda d: 10_000), *series("drop", lambda d: 10_000 if d < 61 else 7_000),
            *series("twice", lambda d: 5_000 if d < 40 else 8_000 if d < 80 else 5_000), *series("short", lambda d: 100 if d < 5 else 900, days=10),
            *series("one_day", lambda d: 0 if d == 50 else 10_000), *series("noisy", lambda d: 10_000, noise=0.2)]
    found = {}
    for r in change_points(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.job_name, []).append(((r.changed_on - FIRST.date()).days, r.ratio))
    assert found.keys() == {"drop", "twice"}
    for name, planted in {"drop": [(61, 0.7)], "twice": [(40, 1.6), (80, 0.625)]}.items():
        assert len(found[name]) == len(planted)
        for (day, ratio), (right_day, right_ratio) in zip(sorted(found[name]), planted):
            assert abs(day - right_day) <= 1 and abs(ratio / right_ratio - 1) < 0.05
    assert change_points(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changes_in_the_ledger(spark, data_root):
    for size in ("sf0.01", "odd"):
        rows = row_count_change_points(spark, os.path.join(data_root, size)).collect()
        assert len({(r.job_name, r.source_schema, r.changed_on) for r in rows}) == len(rows)
        assert all(abs(r.ratio - 1) > 0.01 and r.days_since >= 7 for r in rows)
