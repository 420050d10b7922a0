"""Reports over the stored fact table equal reports built from the raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from pumpwatch.plans import historical
from tests.test_streaming import same_rows

REPORTS = [historical.avg_price_by_company, historical.cheapest_suburbs,
           historical.suburb_markers, historical.describe_fact, historical.pivot_gap_counts,
           historical.hourly_price_pivot, historical.component_indicator_correlation]


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    return historical.build_price_fact(spark, sf0001,
                                       os.path.join(tempfile.mkdtemp(prefix="run-fact-"), "f"))


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_on_stored_fact(spark, sf0001, stored, report):
    same_rows(report(spark, sf0001, fact=stored), report(spark, sf0001))
