"""Daily stock ledger: balances, receipts, and fulfilled and unfulfilled demand per series.

Stock follows the recurrence closing = max(opening + receipts - demand, 0), which has a closed form that avoids
iterating over days: with `flow` as the cumulative sum of receipts minus demand, closing = flow + max(initial
opening, -running minimum of flow). This takes two running windows, and integer thousandths keep it exact.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.calendar import month_start
from tallyshelf.functions.quantities import (
    QUANTITY_SCALE,
    exact_sum,
    exact_sum_columns,
    from_thousandths,
    sum_columns,
    to_thousandths,
)
from tallyshelf.keys import SERIES_KEY, SERIES_DAY_KEY
from tallyshelf.operators.frames import scalar_aggregate, union_all
from tallyshelf.operators.series import left_join_by_series_day
from tallyshelf.sources.scratch import cached, materialize

# A series' initial stock covers this many days of demand, averaged over its first 90 days.
OPENING_COVER_DAYS = 14
OPENING_DEMAND_DAYS = 90

# All other daily quantities and flags are derived from these three columns.
INPUT_COLUMNS = ["observed_units", "receipts", "opening_stock"]
DERIVED_COLUMNS = [
    "available",
    "fulfilled_units_sim",
    "unfulfilled_units_sim",
    "closing_stock",
]
QUANTITY_COLUMNS = [*INPUT_COLUMNS, *DERIVED_COLUMNS]
FLAG_COLUMNS = ["stockout_day_sim", "zero_stock_day_sim"]


def daily_receipts(orders: DataFrame) -> DataFrame:
    """Aggregate `receipts` and `po_lines` per series-day, skipping lines with a null receipt date or quantity."""
    received_lines = orders.dropna(subset=["receipt_date", "received_qty"])
    return received_lines.groupBy(
        F.col("receipt_date").alias("sale_date"), *SERIES_KEY
    ).agg(exact_sum("received_qty").alias("receipts"), F.count("*").alias("po_lines"))


def carry_stock(
    sales: DataFrame, receipts: DataFrame, balances: DataFrame | None = None
) -> DataFrame:
    """Compute ledger quantities and flags for every sales row. Columns other than units pass through.

    Args:
        sales: Units sold, with at most one row per series and day.
        receipts: Output of `daily_receipts`. Receipts on days without a sales row are not booked.
        balances: The closing_stock to carry forward per series. Other series get the default initial stock.
    """
    return _compute_running_balances(
        left_join_by_series_day(sales, receipts.select(*SERIES_DAY_KEY, "receipts")),
        balances,
    )


def _compute_running_balances(
    movements: DataFrame, balances: DataFrame | None = None
) -> DataFrame:
    """Compute the ledger columns from daily units and receipts. Days with null units do not affect the running balance."""
    passthrough_columns = movements.drop("units", "receipts").columns
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("sale_date")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    demand = F.col("demand")
    received = F.col("received")
    opening = F.col("opening")

    initial_demand = F.when(
        F.datediff("sale_date", "first_date") < OPENING_DEMAND_DAYS, demand
    )
    initial_stock = (
        OPENING_COVER_DAYS
        * F.sum(initial_demand).over(unbounded_window)
        / (F.count(initial_demand).over(unbounded_window) * QUANTITY_SCALE)
    )
    series_days = (
        movements.select(
            *passthrough_columns,
            to_thousandths("units").alias("demand"),
            to_thousandths("receipts").alias("received"),
        )
        .fillna({"received": 0})
        .withColumns(
            {
                "first_date": F.min(
                    F.when(demand.isNotNull(), F.col("sale_date"))
                ).over(unbounded_window),
                "flow_before": F.coalesce(
                    F.sum(received - demand).over(preceding_window), F.lit(0)
                ),
            }
        )
        .withColumns(
            {
                "first_opening": F.greatest(
                    to_thousandths(F.rint(initial_stock)), F.lit(0)
                ),
                "lowest_flow": F.min("flow_before").over(running_window),
            }
        )
    )
    if balances is not None:
        prior_balances = balances.select(
            *SERIES_KEY, to_thousandths("closing_stock").alias("saved")
        )
        series_days = series_days.join(prior_balances, SERIES_KEY, "left").withColumn(
            "first_opening", F.coalesce("saved", "first_opening")
        )

    series_days = series_days.withColumn(
        "opening",
        F.col("flow_before") + F.greatest("first_opening", -F.col("lowest_flow")),
    )
    return series_days.select(
        *passthrough_columns, *_daily_ledger_columns(demand, received, opening)
    )


def _daily_ledger_columns(
    demand: Column, received: Column, opening: Column
) -> list[Column]:
    """Build a day's QUANTITY_COLUMNS and FLAG_COLUMNS from its INPUT_COLUMNS, given in thousandths."""
    available = opening + received
    fulfilled = F.least(demand, available)
    quantities = [
        demand,
        received,
        opening,
        available,
        fulfilled,
        demand - fulfilled,
        available - fulfilled,
    ]
    return [
        *(
            from_thousandths(quantity).alias(name)
            for name, quantity in zip(QUANTITY_COLUMNS, quantities, strict=True)
        ),
        *(
            flag.alias(name)
            for name, flag in zip(
                FLAG_COLUMNS, [demand > available, demand >= available], strict=True
            )
        ),
    ]


def drop_derived_columns(ledger: DataFrame) -> DataFrame:
    """Drop the `carry_stock` columns that can be recomputed from INPUT_COLUMNS, halving the storage size."""
    return ledger.drop(*DERIVED_COLUMNS, *FLAG_COLUMNS)


def with_derived_columns(kept: DataFrame) -> DataFrame:
    """Rebuild the full ledger from the output of `drop_derived_columns`."""
    scaled = kept.withColumns({name: to_thousandths(name) for name in INPUT_COLUMNS})
    return scaled.select(
        *kept.drop(*INPUT_COLUMNS).columns,
        *_daily_ledger_columns(*map(F.col, INPUT_COLUMNS)),
    )


@contextmanager
def cached_ledger(ledger: DataFrame) -> Iterator[DataFrame]:
    """Apply `cached` to `carry_stock` output. Derived columns are recomputed, which is cheaper than caching them."""
    with cached(drop_derived_columns(ledger)) as compact_ledger:
        yield with_derived_columns(compact_ledger)


def with_monetary_values(priced_ledger: DataFrame) -> DataFrame:
    """Add the closing stock value and the revenue, COGS and margin of fulfilled units."""
    revenue = F.col("fulfilled_units_sim") * F.col("net_price_sim")
    cogs = F.col("fulfilled_units_sim") * F.col("unit_cost_sim")
    return priced_ledger.withColumns(
        {
            "inventory_value_at_cost_sim": F.col("closing_stock")
            * F.col("unit_cost_sim"),
            "fulfilled_revenue_sim": revenue,
            "fulfilled_cogs_sim": cogs,
            "fulfilled_margin_sim": revenue - cogs,
        }
    )


def reconcile_receipts(receipts: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate each series' receipts by booking status: booked in the ledger, or the reason they were not.

    `months` has the `collect_series_dates_by_month` columns for the ledger's rows, and is scanned twice.
    """
    booking_status = (
        F.when(F.bit_get("dates", F.dayofmonth("sale_date")) == 1, "booked")
        .when(
            F.col("sale_date") > scalar_aggregate(months, F.max("last_date")),
            "past_window",
        )
        .otherwise("no_sales_row")
    )
    return (
        receipts.withColumn("month_start", month_start("sale_date"))
        .join(
            months.select(*SERIES_KEY, "month_start", "dates"),
            [*SERIES_KEY, "month_start"],
            "left",
        )
        .withColumn("booking", booking_status)
        .groupBy(*SERIES_KEY, "booking")
        .agg(
            *sum_columns("po_lines"),
            F.count("*").alias("receipt_days"),
            exact_sum("receipts").alias("received_qty"),
        )
    )


def close_year(
    sales: DataFrame, receipts: DataFrame, year: int, balances: DataFrame
) -> DataFrame:
    """Compute each series' stock movements and balances for a year, starting from the prior year's `balances`.

    Earlier years are not read. The start of the next year is, because the demand window used for
    initial stock extends into it for series that start late in the year.
    """
    year_start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    year_end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    in_year = F.col("sale_date").between(year_start, year_end)
    in_scan_range = F.col("sale_date").between(
        year_start, F.date_add(year_end, OPENING_DEMAND_DAYS - 1)
    )
    yearly_totals = (
        carry_stock(
            sales.select(*SERIES_DAY_KEY, "units").filter(in_scan_range),
            receipts.filter(in_year),
            balances,
        )
        .filter(in_year)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min_by("opening_stock", "sale_date").alias("opening_stock"),
            *exact_sum_columns("receipts"),
            exact_sum("fulfilled_units_sim").alias("fulfilled_units"),
            exact_sum("unfulfilled_units_sim").alias("unfulfilled_units"),
            F.max_by("closing_stock", "sale_date").alias("closing_stock"),
            F.count_if("stockout_day_sim").alias("stockout_days"),
        )
    )
    return (
        yearly_totals.join(
            balances.select(*SERIES_KEY, F.col("closing_stock").alias("carried")),
            SERIES_KEY,
            "full",
        )
        .withColumns(
            {
                name: F.coalesce(name, "carried")
                for name in ("opening_stock", "closing_stock")
            }
        )
        .drop("carried")
        .fillna(0)
        .withColumn("year", F.lit(year))
    )


def compute_restatement(
    sales: DataFrame, changes: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the ledger rows that differ after upserting `changes`, which update a day's units or insert it if is_new.

    Only affected series are recomputed. Their old and new balances share a single shuffle.
    """
    changed_series = materialize(changes.select(*SERIES_KEY).distinct())
    existing_days = sales.select(*SERIES_DAY_KEY, "units").join(
        changed_series, SERIES_KEY, "left_semi"
    )
    inserted_days = changes.filter("is_new").select(*SERIES_DAY_KEY)
    affected_receipts = receipts.select(*SERIES_DAY_KEY, "receipts").join(
        changed_series, SERIES_KEY, "left_semi"
    )
    new_units = changes.select(*SERIES_DAY_KEY, F.col("units").alias("new_units"))
    movements = left_join_by_series_day(
        union_all([existing_days, inserted_days]),
        affected_receipts.join(new_units, SERIES_DAY_KEY, "full"),
    )

    measures = F.struct(
        "observed_units",
        F.col("unfulfilled_units_sim").alias("unfulfilled_units"),
        "closing_stock",
    )
    old_ledger = _compute_running_balances(
        movements.withColumn(
            "corrected",
            F.struct(F.coalesce("new_units", "units").alias("units"), "receipts"),
        )
    )
    new_ledger = _compute_running_balances(
        old_ledger.select(
            *SERIES_DAY_KEY,
            F.when(F.isnotnull("observed_units"), measures).alias("old"),
            "corrected.*",
        )
    )
    comparison = new_ledger.withColumn("new", measures)
    comparison_columns = [
        F.col(version)[name].alias(f"{version}_{name}")
        for name in comparison.select("new.*").columns
        for version in ("old", "new")
    ]
    restated = comparison.filter(~F.col("new").eqNullSafe(F.col("old")))
    return restated.select(
        *SERIES_DAY_KEY, F.isnull("old").alias("is_new"), *comparison_columns
    )
