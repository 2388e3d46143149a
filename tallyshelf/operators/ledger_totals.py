"""Additive ledger totals, from which all stock, pricing and mart metrics are computed as ratios.

The ledger is pre-aggregated by series and month. It is already partitioned by series, so this needs no
shuffle, and families or stores of any size can then be rolled up from small partial aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.bitsets import sum_bit_counts
from tallyshelf.functions.calendar import month_start
from tallyshelf.functions.quantities import exact_sum, exact_sum_columns, sum_columns
from tallyshelf.keys import SERIES_KEY
from tallyshelf.operators.prices import PriceRules
from tallyshelf.operators.series import collect_days_of_month

# Maps each exact total to the ledger column it sums.
_QUANTITY_COLUMNS = {
    "observed_units": "observed_units",
    "fulfilled_units": "fulfilled_units_sim",
    "unfulfilled_units": "unfulfilled_units_sim",
    "receipts": "receipts",
}
# Maps each revenue measure to the quantity it values at net price.
_REVENUE_VIEWS = {
    "demand_revenue": "observed_units",
    "revenue": "fulfilled_units",
    "unfulfilled_revenue": "unfulfilled_units",
}
_NON_SUM_COLUMNS = {
    *SERIES_KEY,
    *_QUANTITY_COLUMNS,
    "month_start",
    "dates",
    "first_date",
    "last_date",
}


def _aggregate_monthly(ledger: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Aggregate ledger quantities, day counts and any `extra_aggregates` per series and month."""
    aggregates = {
        **{name: exact_sum(column) for name, column in _QUANTITY_COLUMNS.items()},
        "rows": F.count("*"),
        "stockout_days": F.count_if("stockout_day_sim"),
        "zero_stock_days": F.count_if("zero_stock_day_sim"),
        "stock_units": F.sum("closing_stock"),
        "opening_stock_start": F.min_by("opening_stock", "sale_date"),
        "dates": collect_days_of_month(),
        "first_date": F.min("sale_date"),
        "last_date": F.max("sale_date"),
        **extra_aggregates,
    }
    grouped = ledger.groupBy(*SERIES_KEY, month_start("sale_date").alias("month_start"))
    is_first_month = F.col("month_start") == F.min("month_start").over(
        Window.partitionBy(*SERIES_KEY)
    )
    return grouped.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).withColumn(
        "opening_stock_start",
        F.when(is_first_month, F.col("opening_stock_start")).otherwise(0.0),
    )


def _monetary_aggregates() -> dict[str, Column]:
    return {
        "stock_value": F.sum("inventory_value_at_cost_sim"),
        "fulfilled_revenue": F.sum("fulfilled_revenue_sim"),
        "fulfilled_cogs": F.sum("fulfilled_cogs_sim"),
        "fulfilled_margin": F.sum("fulfilled_margin_sim"),
    }


def _count_promo_days() -> Column:
    return F.count_if(F.col("onpromotion") > 0)


def monthly_series_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger's quantity and monetary columns per series and month."""
    return _aggregate_monthly(ledger, **_monetary_aggregates())


def monthly_totals_at_row_prices(
    ledger: DataFrame, price_fact: DataFrame | None = None
) -> DataFrame:
    """Compute `monthly_series_totals` plus revenue measures, using row-level prices from the ledger or `price_fact`.

    With `price_fact`, `rows` and `dates` cover matched rows only. Neither side is shuffled in full: ledger totals are
    aggregated within existing partitions, and a series' days with equal prices in a month collapse to one row before the join.
    """
    fulfilled = F.col("fulfilled_units_sim")
    net_price = F.col("net_price_sim")
    aggregates = {
        "rows": F.count("*"),
        "dates": collect_days_of_month(),
        "promo_days": _count_promo_days(),
        "demand_revenue": F.sum(F.col("observed_units") * net_price),
        "revenue": F.sum(fulfilled * net_price),
        "unfulfilled_revenue": F.sum(F.col("unfulfilled_units_sim") * net_price),
        "list_revenue": F.sum(fulfilled * F.col("list_price_sim")),
        "cogs": F.sum(fulfilled * F.col("unit_cost_sim")),
    }
    if price_fact is None:
        return _aggregate_monthly(ledger, **_monetary_aggregates(), **aggregates)
    series_month_key = [*SERIES_KEY, "month_start"]
    month_start_column = month_start("sale_date").alias("month_start")
    price_columns = ["onpromotion", "list_price_sim", "net_price_sim", "unit_cost_sim"]
    grouped_prices = price_fact.dropna(subset="net_price_sim").groupBy(
        *SERIES_KEY, month_start_column, *price_columns
    )
    revenue_totals = (
        ledger.select("*", month_start_column)
        .join(
            grouped_prices.agg(collect_days_of_month().alias("priced_days")),
            series_month_key,
        )
        .filter(F.bit_get("priced_days", F.dayofmonth("sale_date")) == 1)
        .groupBy(*series_month_key)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        monthly_series_totals(ledger)
        .drop(*aggregates)
        .join(revenue_totals, series_month_key)
    )


def monthly_totals_at_rule_prices(
    unpriced_ledger: DataFrame, rules: PriceRules
) -> DataFrame:
    """Compute the same totals as `monthly_totals_at_row_prices` from a ledger without monetary columns.

    List price and cost are constant within a month, so units are aggregated first and then priced. The store
    price level table grows with the chain, and joining it to every row would shuffle the ledger again.
    """
    discount = F.col("discount_pct_sim")
    discount_aggregates = {
        f"free_{units}": F.sum(F.col(_QUANTITY_COLUMNS[units]) * discount)
        for units in _REVENUE_VIEWS.values()
    }
    monthly_totals = _aggregate_monthly(
        rules.with_discount(unpriced_ledger),
        promo_days=_count_promo_days(),
        **discount_aggregates,
    )

    list_price = F.col("list_price_sim")
    unit_cost = F.col("unit_cost_sim")
    revenues = {
        measure: (F.col(units) - F.col(f"free_{units}")) * list_price
        for measure, units in _REVENUE_VIEWS.items()
    }
    cogs = F.col("fulfilled_units") * unit_cost
    monetary_columns = {
        "stock_value": F.col("stock_units") * unit_cost,
        "fulfilled_revenue": revenues["revenue"],
        "fulfilled_cogs": cogs,
        "fulfilled_margin": revenues["revenue"] - cogs,
        **revenues,
        "list_revenue": F.col("fulfilled_units") * list_price,
        "cogs": cogs,
    }
    return (
        rules.with_monthly_prices(monthly_totals)
        .withColumns(monetary_columns)
        .drop("list_price_sim", "unit_cost_sim", *discount_aggregates)
    )


def totals_by(monthly_totals: DataFrame, group_key: str) -> DataFrame:
    """Roll up monthly totals by family or store, counting distinct dates as `trading_days`."""
    aggregates = [
        *exact_sum_columns(*_QUANTITY_COLUMNS),
        *sum_columns(
            *(name for name in monthly_totals.columns if name not in _NON_SUM_COLUMNS)
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    monthly_rollup = monthly_totals.groupBy(group_key, "month_start").agg(
        *aggregates, F.bit_or("dates").alias("dates")
    )
    return monthly_rollup.groupBy(group_key).agg(
        *aggregates, sum_bit_counts("dates").alias("trading_days")
    )
