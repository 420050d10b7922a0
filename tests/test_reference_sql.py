"""Every job equals its reference SQL (DuckDB) on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from pumpwatch.plans import dashboard, dashboard_sql, feed, feed_sql, historical, historical_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

# Job name -> SQL constant name, where the names differ.
RENAMED = {"build_price_fact": "PRICE_FACT_SQL"}

CASES = []
for plan, sql in ((historical, historical_sql), (dashboard, dashboard_sql), (feed, feed_sql)):
    for const in dir(sql):
        if const.endswith("_SQL"):
            name = const[:-4].lower()
            if name == "price_fact":
                name = "build_price_fact"
            CASES.append((name, getattr(plan, name), getattr(sql, const)))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(data_root(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    root, con = tables
    assert_same(job(spark, root), con, sql)
