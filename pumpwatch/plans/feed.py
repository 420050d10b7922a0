"""Jobs over the live feed: validation, the stale gate, enrichment and the stores.

Each job reads the raw message table (and the keyed tables where needed) and
returns the batch result of the corresponding stage of the streaming
pipeline in ``pumpwatch.streaming``; both share the operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions import json_member, json_object, ntz, number_or_zero
from pumpwatch.operators import cleaning, dashboard as D, gate, snapshots, store
from pumpwatch.operators.enrich import enrich_prices
from pumpwatch.operators.history import daily_figures
from pumpwatch.operators.numbering import number_within
from pumpwatch.sources import sinks
from pumpwatch.plans.dashboard import DEFAULT_AS_OF, window_rows
from pumpwatch.session import cut_lineage, keep
from pumpwatch.sources.schemas import STATION_COLUMNS
from pumpwatch.sources.tables import read_messages, read_table

# Day matched by the report-time text filter unless another is asked for.
DEFAULT_TEXT_DAY = dt.date(2024, 6, 1)


def clean_price_messages(spark: SparkSession, root: str) -> DataFrame:
    """Price messages that pass validation, with a numeric price and parsed time."""
    return cleaning.clean_prices(read_messages(spark, root))


def clean_station_messages(spark: SparkSession, root: str) -> DataFrame:
    """Station messages that pass validation, with numeric coordinates."""
    return cleaning.clean_stations(read_messages(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Failing price and station messages with the first rule each broke."""
    return cleaning.rejected(read_messages(spark, root))


def latest_update_mark(spark: SparkSession, root: str) -> DataFrame:
    """The mark that seeds the gate: newest stored price time or the default."""
    return gate.latest_mark(read_table(spark, root, "live_prices"))


def gate_stale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean prices not older than the newest earlier report or the stored mark.

    The gate reads the clean prices twice, so they are stored once instead of decoding all messages again.
    """
    seed = gate.mark_value(read_table(spark, root, "live_prices"))
    return gate.gate(keep(clean_price_messages(spark, root), "clean-prices"), seed)


def orphan_price_messages(spark: SparkSession, root: str) -> DataFrame:
    """Gated prices whose station is unknown when they arrive."""
    return store.known_prices(gate_stale_prices(spark, root),
                              read_table(spark, root, "live_stations"),
                              clean_station_messages(spark, root), known=False)


def enrich_price_messages(spark: SparkSession, root: str) -> DataFrame:
    """Gated prices with the station details current at their arrival."""
    return enrich_prices(keep(gate_stale_prices(spark, root), "gated-prices"), clean_station_messages(spark, root),
                         read_table(spark, root, "live_stations"))


def upsert_station_store(spark: SparkSession, root: str) -> DataFrame:
    """The station table after applying every clean station message."""
    return store.upsert_stations(read_table(spark, root, "live_stations"),
                                 clean_station_messages(spark, root))


def upsert_price_store(spark: SparkSession, root: str) -> DataFrame:
    """The price table after applying gated prices of known stations."""
    stored = read_table(spark, root, "live_prices")
    known = store.known_prices(gate_stale_prices(spark, root),
                               read_table(spark, root, "live_stations"),
                               clean_station_messages(spark, root))
    id_base = F.coalesce(stored.agg(F.max("price_id")).scalar(), F.lit(0))
    return store.upsert_prices(stored, known, id_base)


def price_series(spark: SparkSession, root: str) -> DataFrame:
    """One series of (seq, lastupdated, price) points per station and fuel, in arrival order.

    The series is collected per key with partial aggregation and sorted once;
    for storage at scale prefer the long form of ``clean_price_messages``
    clustered by (stationcode, fueltype, seq).
    """
    clean = clean_price_messages(spark, root)
    point = F.struct("seq", "lastupdated", "price")
    return clean.groupBy("stationcode", "fueltype").agg(
        F.array_sort(F.collect_list(point)).alias("points"),
        F.count(F.lit(1)).alias("n"))


def price_series_points(spark: SparkSession, root: str) -> DataFrame:
    """The price series in long form: one row per point with its 0-based position.

    The position counts the pair's earlier messages in arrival order; a busy
    station's series is numbered block by block rather than in one task.
    """
    clean = clean_price_messages(spark, root)
    return number_within(clean, ["stationcode", "fueltype"], "seq").select(
        "stationcode", "fueltype", "pos", "seq", "lastupdated", "price")


def price_value_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Raw price-topic values numbered from 0 in arrival order; unreadable ones are 0."""
    raw = read_messages(spark, root).where(F.col("topic") == cleaning.PRICE_TOPIC)
    values = raw.select("seq", number_or_zero(
        F.try_element_at(json_object("payload"), F.lit("price"))).alias("value"))
    # Arrival numbers are unique, so block-wise numbering is exact without a global sort.
    return number_within(values, [], "seq", "idx").select("idx", "seq", "value")


def today_price_messages(spark: SparkSession, root: str,
                         day: dt.date = DEFAULT_TEXT_DAY) -> DataFrame:
    """Raw price messages whose report-time text contains ``day`` as dd/MM/yyyy."""
    raw = read_messages(spark, root).where(F.col("topic") == cleaning.PRICE_TOPIC)
    text = F.try_element_at(json_object("payload"), F.lit("lastupdated"))
    nested = F.coalesce(json_member("payload", "lastupdated").isNotNull()
                        | json_member("payload", "lastupdated", "array<string>").isNotNull(), F.lit(False))
    return raw.where(text.contains(day.strftime("%d/%m/%Y")) & ~nested).select("seq", "payload")


def history_plus_live(spark: SparkSession, root: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored window rows plus enriched live records; the latest live record wins a key."""
    cols = ["fueltype", "price", "lastupdated", *STATION_COLUMNS]
    history = window_rows(spark, root, as_of).select(
        F.lit(store.STORED_SEQ).cast("long").alias("seq"), *cols)
    live = enrich_price_messages(spark, root).where(
        F.col("lastupdated") > ntz(D.window_start(as_of))).select("seq", *cols)
    others = [c for c in cols if c not in ("code", "fueltype", "lastupdated")]
    last = F.max(F.struct("seq", *others)).alias("_w")
    return (history.unionByName(live).groupBy("code", "fueltype", "lastupdated").agg(last)
            .select("fueltype", *[F.col(f"_w.{c}").alias(c) for c in others[:1]],
                    "lastupdated", "code", *[F.col(f"_w.{c}").alias(c) for c in others[1:]]))


def stream_daily_fuel_avg(spark: SparkSession, root: str) -> DataFrame:
    """Reports and mean price per day and fuel of the gated prices (final result)."""
    kept = gate_stale_prices(spark, root)
    return kept.groupBy(F.to_date("lastupdated").alias("day"), "fueltype").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("price").alias("avg_price"))


def dashboard_history(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's same-day and monthly figures for every day of stored and live prices."""
    codes = upsert_station_store(spark, root).select(F.col("code").alias("stationcode"))
    return daily_figures(upsert_price_store(spark, root).join(codes, "stationcode", "left_semi"))


def dashboard_stream_refresh(spark: SparkSession, root: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The headline metrics one refresh computes over history plus live records."""
    combined = cut_lineage(history_plus_live(spark, root, as_of)).withColumn(
        "price_id", F.lit(None).cast("long"))
    return D.headline(combined)


def publish_snapshot_messages(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing station and price messages of the landed snapshots, numbered in send order."""
    return snapshots.publish_messages(read_table(spark, root, "snapshots"))


def raw_snapshot_stations(spark: SparkSession, root: str) -> DataFrame:
    """Every station element of the snapshots as received."""
    return snapshots.raw_stations(read_table(spark, root, "snapshots"))


def raw_snapshot_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every price element of the snapshots as received."""
    return snapshots.raw_prices(read_table(spark, root, "snapshots"))


def write_snapshot_messages(spark: SparkSession, root: str, topic_root: str,
                            batch_id: int) -> bool:
    """Publish the snapshots' messages, one sub-folder per topic, once per batch id."""
    return sinks.write_messages(publish_snapshot_messages(spark, root), topic_root, batch_id)


def append_raw_snapshot_tables(spark: SparkSession, root: str, raw_root: str,
                               batch_id: int) -> None:
    """Append the snapshots' station and price elements to the raw tables, once per batch id."""
    sinks.append_table(raw_snapshot_stations(spark, root), f"{raw_root}/stations", batch_id)
    sinks.append_table(raw_snapshot_prices(spark, root), f"{raw_root}/prices", batch_id)
