"""Dashboard refresh: recompute the dashboard tables when combined records arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpwatch.operators import dashboard as D
from pumpwatch.operators.figures import day_figures
from pumpwatch.plans.historical import FUEL_CODES
from pumpwatch.sources import schemas, sinks
from pumpwatch.streaming.layout import FeedLayout

# Least time between two refreshes.
REFRESH_INTERVAL = "60 seconds"


def refresh_tables(rows: DataFrame, day: dt.date) -> dict[str, DataFrame]:
    """The dashboard's tables over the window's rows; the same-day ones are those of ``day``."""
    daily = (rows.where(F.col("fueltype").isin(FUEL_CODES) & F.col("price").isNotNull())
             .groupBy(F.to_date("lastupdated").alias("day")).pivot("fueltype", FUEL_CODES)
             .agg(F.avg("price")))
    today = D.on_day(rows, day)
    return {"kpi_month": D.headline(rows), "month_avg_by_fuel": D.fuel_means(rows), "daily_pivot": daily,
            "kpi_today": D.headline(today).select(F.lit(day).alias("day"), "*"),
            "today_avg_by_fuel": D.fuel_means(today).select(F.lit(day).alias("day"), "*")}


def renew_days(spark: SparkSession, layout: FeedLayout, version: int) -> None:
    """Renew the stored figures of the days whose prices ``version`` of the price table holds anew; reads no others."""
    prices = layout.prices(spark)
    touched = prices.read(before=version + 1, parts=prices.written(version))
    layout.figures(spark).commit(day_figures(touched), version)


def start_dashboard_refresh(spark: SparkSession, layout: FeedLayout, out: str, checkpoint: str,
                            as_of: dt.datetime | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Recompute the dashboard when new combined records arrive, at most once a minute.

    The records are in the keyed tables by then, so each refresh reads only those
    and writes its tables under ``out``, keyed by batch id. The window ends at the
    newest stored report and moves along with it, unless ``as_of`` fixes it.
    """
    live_stream = spark.readStream.schema(schemas.COMBINED).parquet(sinks.topic_glob(layout.combined_topic))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        prices = layout.prices(spark).read()
        now = as_of or prices.agg(F.max("lastupdated")).first()[0]
        rows = D.dashboard_rows(prices, layout.stations(spark).read(), now)
        for name, table in refresh_tables(rows, now.date()).items():
            sinks.write_once(table, sinks.batch_path(f"{out.rstrip('/')}/{name}", batch_id))

    writer = (live_stream.writeStream.queryName("dashboard_refresh")
              .option("checkpointLocation", checkpoint).foreachBatch(refresh)
              .trigger(**(trigger or {"processingTime": REFRESH_INTERVAL})))
    return writer.start()
