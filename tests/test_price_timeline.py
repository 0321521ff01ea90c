"""The price timeline against a day-by-day search in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from landfall.plans.price_timeline import price_list_timeline, price_timeline
from landfall.tables import read_table

OPEN, DAY = dt.date(1753, 1, 1), dt.timedelta(days=1)


def plain_timeline(rows) -> set[tuple]:
    groups = defaultdict(list)
    for r in rows:
        end = r.ending_date.date() if isinstance(r.ending_date, dt.datetime) else r.ending_date
        groups[r.item_no, r.price_group].append((r.starting_date, None if end in (None, OPEN) else end, r.unit_price, r.unit_price_including_vat))
    found = set()
    for key, periods in groups.items():
        days = sorted({p[0].date() for p in periods} | {p[1] + DAY for p in periods if p[1]})
        at = [max((p for p in periods if p[0].date() <= day and (p[1] is None or p[1] >= day)), key=lambda p: p[0], default=None) for day in days]
        changes = [(day, p) for k, (day, p) in enumerate(zip(days, at)) if not k or at[k - 1] != p]
        for (day, p), (after, _) in zip(changes, [*changes[1:], (None, None)]):
            if p:
                found.add((*key, day, after and after - DAY, p[0].date(), *p[2:]))
    return found


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_timeline_of_the_price_list(spark, data_root, size):
    folder = os.path.join(data_root, size)
    found = [tuple(r) for r in price_list_timeline(spark, folder).collect()]
    assert found and len(set(found)) == len(found)
    assert set(found) == plain_timeline(set(read_table(spark, folder, "price_list_source").collect()))


def test_one_item_with_many_overlapping_periods(spark):
    # Made-up periods: some start on the same day, end before they start, or never end.
    rng, rows = random.Random(5), {}
    for k in range(600):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(500), hours=rng.randrange(24), seconds=k)
        end = rng.choice([None, dt.datetime(1753, 1, 1)]) if k % 97 == 0 else start + dt.timedelta(days=rng.randrange(-3, 60))
        rows[start] = ("A", "x " if k % 5 else "x", start, end, float(k), None)
    prices = spark.createDataFrame(list(rows.values()), "item_no string, price_group string, starting_date timestamp_ntz, "
                                   "ending_date timestamp_ntz, unit_price double, unit_price_including_vat double")
    found = [tuple(r) for r in price_timeline(prices).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_timeline(prices.collect())
    assert price_timeline(prices.limit(0)).count() == 0


def test_blocks_of_a_price_list_are_not_broadcast(spark, sf_small):
    plan = price_list_timeline(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
