"""Jobs on naive report times give the same rows whatever the session time zone."""

from __future__ import annotations

import os

import pytest

from pumpwatch.plans import dashboard, dashboard_sql, feed, feed_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (dashboard.dashboard_base, dashboard_sql.DASHBOARD_BASE_SQL),
    (dashboard.kpi_today, dashboard_sql.KPI_TODAY_SQL),
    (dashboard.price_markers, dashboard_sql.PRICE_MARKERS_SQL),
    (dashboard.dashboard_daily_pivot, dashboard_sql.DASHBOARD_DAILY_PIVOT_SQL),
    (feed.clean_price_messages, feed_sql.CLEAN_PRICE_MESSAGES_SQL),
    (feed.gate_stale_prices, feed_sql.GATE_STALE_PRICES_SQL),
    (feed.publish_snapshot_messages, feed_sql.PUBLISH_SNAPSHOT_MESSAGES_SQL),
]


@pytest.fixture()
def sydney(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_another_zone(sydney, job, sql):
    root = os.path.join(data_root(), "sf0.01")
    assert_same(job(sydney, root), duck(root), sql)
