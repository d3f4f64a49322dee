"""Jobs on zone-less timestamps give the same rows whatever the session time zone."""

from __future__ import annotations

import os

import pytest

from quarry.plans import analytics, retrieval


@pytest.mark.parametrize("job", [retrieval.order_calendar, retrieval.urgent_orders_2024,
                                 retrieval.late_ingestion_report, analytics.account_spend,
                                 analytics.order_gaps, analytics.order_sessions,
                                 retrieval.dormant_accounts])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(job(spark, folder).collect(), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        shifted = sorted(job(spark, folder).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
