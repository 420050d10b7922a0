"""Run one job by name and write or show its result.

    python -m pumpwatch kpi_month --root /data/fuel --out /data/out/kpi_month
    python -m pumpwatch fuel_trend --root /data/fuel --as-of 2024-05-15T18:00:00 --show 20
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from pumpwatch.plans import dashboard, feed, historical, live
from pumpwatch.session import build_session

# Helpers of the plan modules that are not jobs.
NOT_JOBS = {"price_fact", "window_rows", "write_price_fact", "write_snapshot_messages",
            "append_raw_snapshot_tables"}


def jobs() -> dict:
    """Every job of the plan modules, by name."""
    found = {}
    for module in (historical, dashboard, feed, live):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            is_job = (fn.__module__ == module.__name__ and not name.startswith("_")
                      and name not in NOT_JOBS)
            if is_job:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="pumpwatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", required=True, help="folder holding the tables")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--as-of", help="dashboard clock, ISO date-time")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    job = available[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = dt.datetime.fromisoformat(args.as_of)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    result = job(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
