"""Inventory KPIs: sell-through, turnover, weeks of supply, GMROI and availability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.ratios import percent, ratio
from tallyshelf.operators.frames import scalar_aggregate

DAYS_PER_YEAR = 365.25


def inventory_kpis(totals: DataFrame, group_key: str) -> DataFrame:
    """Compute inventory KPIs from ledger totals per family or store. `totals` is scanned twice.

    Average inventory is the mean of daily totals rather than of individual rows, because annual COGS across
    all stores must be compared with inventory across all stores.
    """
    years = F.col("span_days") / DAYS_PER_YEAR
    weeks = F.col("span_days") / 7
    avg_units = ratio("stock_units", "trading_days")
    avg_value = ratio("stock_value", "trading_days")
    return totals.withColumn(
        "span_days",
        scalar_aggregate(totals, F.datediff(F.max("last_date"), F.min("first_date"))),
    ).select(
        group_key,
        "observed_units",
        "fulfilled_units",
        "unfulfilled_units",
        "receipts",
        "fulfilled_cogs",
        "fulfilled_margin",
        avg_units.alias("avg_inventory_units"),
        avg_value.alias("avg_inventory_value"),
        "opening_stock_start",
        percent(
            "fulfilled_units", F.col("opening_stock_start") + F.col("receipts")
        ).alias("sell_through_pct_sim"),
        percent("fulfilled_units", "observed_units").alias(
            "simulated_demand_fulfillment_rate_pct"
        ),
        ratio(ratio("fulfilled_cogs", years), avg_value).alias("stock_turnover_pa_sim"),
        ratio(avg_units, ratio("fulfilled_units", weeks)).alias("weeks_of_supply_sim"),
        ratio(ratio("fulfilled_margin", years), avg_value).alias("gmroi_pa_sim"),
        percent("stockout_days", "rows").alias("simulated_oos_day_rate_pct"),
        percent("zero_stock_days", "rows").alias("zero_stock_day_rate_pct_sim"),
    )
