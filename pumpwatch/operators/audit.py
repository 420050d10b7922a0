"""Account of what the joins of the price fact lose, leave unmatched or double."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.session import keep


def left_join_account(rows: DataFrame, joined: DataFrame, key: str) -> DataFrame:
    """What a left join on ``key`` does, as one row of totals; ``rows`` has the key and ``n``, its number of rows.

    Both sides are counted by key first, so a key that very many rows share is joined
    once. Null keys find no partner.
    """
    left = rows.groupBy(key).agg(F.sum("n").alias("_left"))
    both = left.join(joined.groupBy(key).agg(F.count(F.lit(1)).alias("_right")), key, "full")
    before, partners = F.coalesce("_left", F.lit(0)), F.coalesce("_right", F.lit(0))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return both.agg(
        total(before).alias("rows_before"), total(before * F.greatest(partners, F.lit(1))).alias("rows_after"),
        total(F.when(partners == 0, before)).alias("unmatched"), total(F.when(before == 0, partners)).alias("unused"),
        total(F.when(F.col(key).isNotNull() & (partners > 1), 1)).alias("repeated_keys"))


def audit_fact_joins(observations: DataFrame, prices: DataFrame, fuels: DataFrame, stations: DataFrame,
                     companies: DataFrame) -> DataFrame:
    """One row of totals for each join of the price fact, in its order.

    Between joins, only the keys of the later ones are kept, with the number of rows that have them.
    """
    tables = [("prices", prices.select(F.col("Observation").alias("ObservationNo"), "FuelCode"), "ObservationNo"),
              ("fuels", fuels.select(F.col("Fuel").alias("FuelCode")), "FuelCode"),
              ("stations", stations.select("ServiceStationNo", F.col("Brand").alias("Company")), "ServiceStationNo"),
              ("companies", companies.select("Company"), "Company")]
    rows = observations.select("ObservationNo", "ServiceStationNo", F.lit(1).alias("n"))
    found = []
    for step, (name, table, key) in enumerate(tables, 1):
        found.append(left_join_account(rows, table, key).select(F.lit(step).alias("step"), F.lit(name).alias("joined"), "*"))
        later = [k for _, _, k in tables[step:]]
        after = rows.join(table, key, "left")
        rows = keep(after.groupBy(*[c for c in after.columns if c in later]).agg(F.sum("n").alias("n")), f"after-{name}")
    return reduce(DataFrame.unionByName, found)
