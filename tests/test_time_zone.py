"""Results do not depend on the session time zone: every timestamp is zoneless."""

from __future__ import annotations

import pytest

from landfall.plans import change_reports as C
from landfall.plans import item_reports as I
from landfall.plans import ledger_reports as L
from tests.compare import rows

QUERIES = [L.job_freshness, L.stalled_run_recovery, L.ledger_run_durations, L.job_daily_outcomes,
           C.item_seven_day_extract, C.late_captures, C.capture_run_gaps, I.timestamp_text_12h,
           I.item_quality_profile, I.lifecycle_active_items,
            C.daily_price_changes, C.changes_by_user_daily,
           C.item_scd2_history, L.row_count_trend, L.failure_reason_groups]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_session_zone(spark, sf_small, query):
    utc = rows(tuple(r) for r in query(spark, sf_small).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows(tuple(r) for r in query(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
