"""Recovered halves of the day against a trial of every choice."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from landfall.functions.temporal import TWELVE_HOUR, timestamp_text
from landfall.operators.versions import capture_versions
from landfall.plans.half_days import recover_half_days

DAY = dt.datetime(2026, 3, 1)


def by_trial(group: list[tuple[str, bytes, dt.datetime]]) -> dict:
    """Every allowed choice of one reading for each version of a group."""
    readings = [(t.replace(hour=t.hour % 12), t.replace(hour=t.hour % 12 + 12)) for _, _, t in group]
    allowed = [c for c in itertools.product(*readings)
               if all(b >= a for (_, v, _), a in zip(group, c) for (_, w, _), b in zip(group, c) if v < w)]
    found = {}
    for k, (item, version, _) in enumerate(group):
        times = {c[k] for c in allowed}
        found[item, version] = ("recovered", times.pop()) if len(times) == 1 else ("undecided" if times else "contradictory", None)
    return found


def test_halves_equal_a_trial_of_every_choice(spark):
    rng, rows, wanted = random.Random(2), [], {}
    for k in range(300):
        day, size = DAY + dt.timedelta(days=k // 3), rng.randint(1, 6)
        times = [day + dt.timedelta(hours=rng.randint(0, 23), minutes=rng.choice([0, 30])) for _ in range(size)]
        times = sorted(times) if k % 3 else times
        order = sorted(rng.randint(0, 6) if k % 2 else n for n in range(size))
        group = [(f"i{k}-{n}", bytes([0, 0, k % 3, 0, 0, rng.choice([0]) + v // 3, 0, v]), t) for n, (v, t) in enumerate(zip(order, times))]
        rows += [(item, bytearray(v), t.strftime("%Y-%m-%d %I:%M:%S")) for item, v, t in group]
        wanted |= by_trial(group)
    found = recover_half_days(spark.createDataFrame(rows, "item_no string, row_version binary, modified_12h string")).collect()
    assert {(r.item_no, bytes(r.row_version)): (r.status, r.recovered_at) for r in found} == wanted
    assert {s for s, _ in wanted.values()} == {"recovered", "undecided", "contradictory"}


def test_recovered_times_are_those_of_the_source(spark, sf_small):
    versions = capture_versions(spark.read.parquet(f"{sf_small}/item_changes.parquet"))
    true = {(r.item_no, bytes(r.row_version)): r.last_datetime_modified.replace(microsecond=0)
            for r in versions.select("item_no", "row_version", "last_datetime_modified").collect()}
    text = timestamp_text("last_datetime_modified", TWELVE_HOUR).alias("modified_12h")
    found = recover_half_days(versions.select("item_no", "row_version", text)).collect()
    assert len(found) == len(true)
    recovered = [r for r in found if r.status == "recovered"]
    right = sum(r.recovered_at == true[r.item_no, bytes(r.row_version)] for r in recovered)
    assert len(recovered) > len(found) / 2 and right > 0.99 * len(recovered)
