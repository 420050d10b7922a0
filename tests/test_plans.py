"""Physical plans: no Python in the hot path, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from pumpwatch.plans import dashboard, feed, historical


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    historical.avg_price_by_company, historical.describe_fact, historical.price_density,
    dashboard.kpi_month, dashboard.fuel_trend, feed.gate_stale_prices, feed.enrich_price_messages,
    feed.upsert_price_store, feed.rejected_messages,
])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_window_filter_and_pruning_reach_the_scan(spark, sf0001):
    text = plan_text(dashboard.kpi_month(spark, sf0001))
    assert "PushedFilters: [IsNotNull(lastupdated), GreaterThan(lastupdated" in text
    assert "ReadSchema: struct<code:string>" in text
    assert "HashAggregate" in text


def test_historical_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(historical.avg_price_by_fuel(spark, sf0001))
    assert "ReadSchema: struct<FuelCode:string,Price:double>" in text


def _jobs():
    import inspect
    skip = {"write_price_fact", "write_snapshot_messages", "append_raw_snapshot_tables",
            "window_rows", "price_fact"}
    for mod in (historical, dashboard, feed):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in skip:
                yield name, fn


JOBS = list(_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_cross_join_and_no_python(spark, sf0001, name, job):
    text = plan_text(job(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in text, (name, node)
