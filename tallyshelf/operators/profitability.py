"""Revenue, markdown and margin KPIs, and the margin bridge. Revenue is recognized on fulfilled units only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.quantities import exact_sum, exact_sum_columns, sum_columns
from tallyshelf.functions.ratios import percent, percent_change, ratio
from tallyshelf.operators.frames import explode_range, scalar_aggregate
from tallyshelf.operators.ledger_totals import totals_by
from tallyshelf.sources.scratch import materialize

BRIDGE_EFFECTS = ["volume_effect_sim", "price_effect_sim", "cost_effect_sim"]


def _pricing_measures() -> list[Column]:
    markdown = F.col("list_revenue") - F.col("revenue")
    margin = F.col("revenue") - F.col("cogs")
    return [
        F.col("observed_units"),
        F.col("fulfilled_units").alias("fulfilled_units_sim"),
        F.col("demand_revenue").alias("demand_revenue_sim"),
        F.col("revenue").alias("revenue_sim"),
        F.col("unfulfilled_revenue").alias("unfulfilled_revenue_sim"),
        F.col("list_revenue").alias("list_revenue_sim"),
        markdown.alias("markdown_value_sim"),
        F.col("cogs").alias("cogs_sim"),
        margin.alias("gross_margin_sim"),
        ratio("stock_value", "rows").alias("avg_inventory_value_sim"),
        percent(margin, "revenue").alias("gross_margin_pct_sim"),
        percent(markdown, "list_revenue").alias("markdown_pct_sim"),
        percent("revenue", "list_revenue").alias("price_realisation_pct_sim"),
        percent("unfulfilled_revenue", "demand_revenue").alias(
            "revenue_shortfall_pct_sim"
        ),
        ratio("list_revenue", "fulfilled_units").alias("avg_list_price_sim"),
        ratio("revenue", "fulfilled_units").alias("avg_net_price_sim"),
        ratio("cogs", "fulfilled_units").alias("avg_unit_cost_sim"),
    ]


def pricing_kpis(family_totals: DataFrame) -> DataFrame:
    """Compute demand and fulfilled revenue, markdown, margin and average prices per family."""
    return family_totals.select("family", *_pricing_measures())


def compute_store_pricing_kpis(monthly_ledger: DataFrame) -> DataFrame:
    """Compute pricing KPIs and price position per store. Scans `monthly_ledger` twice.

    Price position compares a store's revenue with the same units valued at chain-wide average prices,
    which controls for product mix.
    """
    chain_price = F.sum("revenue") / F.greatest(
        exact_sum("fulfilled_units"), F.lit(1.0)
    )
    chain_prices = materialize(
        monthly_ledger.groupBy("family").agg(chain_price.alias("chain_price"))
    )
    benchmark_revenue = F.col("fulfilled_units") * F.col("chain_price")
    benchmarked = monthly_ledger.join(chain_prices, "family").withColumn(
        "at_chain_prices", benchmark_revenue
    )
    price_position = percent_change("revenue", "at_chain_prices").alias(
        "price_position_vs_chain_pct_sim"
    )
    return totals_by(benchmarked, "store_nbr").select(
        "store_nbr", *_pricing_measures(), price_position
    )


def compute_margin_bridge(monthly_ledger: DataFrame) -> DataFrame:
    """Decompose each family's year-over-year margin change into volume, price and cost effects.

    Prices are only comparable if both years have sales. Otherwise the change is classified as an assortment
    change and attributed entirely to volume.
    """
    yearly = monthly_ledger.groupBy("family", F.year("month_start").alias("year"))
    yearly = materialize(
        yearly.agg(
            *exact_sum_columns("fulfilled_units"), *sum_columns("revenue", "cogs")
        )
    )
    year_bounds = {
        "first_year": scalar_aggregate(yearly, F.min("year")),
        "last_year": scalar_aggregate(yearly, F.max("year")),
    }
    all_years = explode_range(F.col("first_year"), F.col("last_year")).alias("year")

    metrics = F.struct(
        F.col("fulfilled_units").alias("units"),
        ratio("revenue", "fulfilled_units").alias("price"),
        ratio("cogs", "fulfilled_units").alias("cost"),
        (F.col("revenue") - F.col("cogs")).alias("margin"),
    )
    curr, prev = F.col("now"), F.col("before")
    is_comparable = (curr.units > 0) & (prev.units > 0)
    margin_change = curr.margin - prev.margin
    volume_effect = (curr.units - prev.units) * (prev.price - prev.cost)
    return (
        yearly.select("family")
        .distinct()
        .withColumns(year_bounds)
        .select("family", all_years)
        .join(yearly, ["family", "year"], "left")
        .fillna(0.0)
        .withColumn("now", metrics)
        .withColumn(
            "before", F.lag("now").over(Window.partitionBy("family").orderBy("year"))
        )
        .filter(prev.isNotNull())
        .select(
            "family",
            "year",
            F.when(is_comparable, "normal")
            .otherwise("assortment_change")
            .alias("bridge_case"),
            margin_change.alias("margin_change_sim"),
            F.when(is_comparable, volume_effect)
            .otherwise(margin_change)
            .alias("volume_effect_sim"),
            F.when(is_comparable, (curr.price - prev.price) * curr.units)
            .otherwise(0.0)
            .alias("price_effect_sim"),
            F.when(is_comparable, (prev.cost - curr.cost) * curr.units)
            .otherwise(0.0)
            .alias("cost_effect_sim"),
        )
    )


def aggregate_margin_bridge(bridge: DataFrame) -> DataFrame:
    """Sum the margin change and its volume, price and cost effects across the chain by year."""
    return bridge.groupBy("year").agg(
        *sum_columns("margin_change_sim", *BRIDGE_EFFECTS)
    )
