"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from pumpwatch.__main__ import jobs, main


def test_runner_writes_result(spark, sf0001):
    assert {"kpi_today", "build_price_fact", "gate_stale_prices"} <= set(jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "kpi")
    assert main(["kpi_today", "--root", sf0001, "--as-of", "2024-05-15T18:00:00",
                 "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["day"].isoformat() == "2024-05-15"
    assert spark.range(1).count() == 1
