"""Sales KPIs at chain, store, product family and month level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions import calendar
from tallyshelf.functions.bitsets import bitset_agg
from tallyshelf.functions.quantities import (
    exact_sum,
    from_thousandths,
    sum_or_zero,
    sum_columns,
    to_thousandths,
)
from tallyshelf.functions.ratios import (
    percent,
    percent_change,
    percent_true,
    ratio,
    weighted_mean,
)
from tallyshelf.keys import STORE_ATTRIBUTES, STORE_DAY_KEY
from tallyshelf.operators.frames import explode_range, scalar_aggregate, union_all
from tallyshelf.operators.insights import (
    calendar_effects,
    daily_totals,
    mean_units,
    uplift_pct,
)
from tallyshelf.operators.merge import join_store_attributes
from tallyshelf.operators.ordering import rank_descending
from tallyshelf.sources.scratch import materialize

GROWTH_PREFIX = "yoy_growth_pct_"
KPIS_FROM_INSIGHTS = [
    "weekend_uplift_pct",
    "holiday_uplift_pct",
    "payday_uplift_pct",
    "oil_sales_correlation",
]
TOP_STORES = 10


def _unpivot_kpis(metrics: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into (kpi, kpi_value) rows."""
    return metrics.unpivot([], metrics.columns, "kpi", "kpi_value")


def _zero_rows_pct() -> Column:
    return percent_true(F.col("units") == 0).alias("zero_rows_pct")


def _yearly_growth(daily_sales: DataFrame) -> DataFrame:
    """Return a year-over-year growth KPI for each complete year that follows a complete year."""
    year_range = daily_sales.agg(
        calendar.first_complete_year(F.min("sale_date")).alias("first_year"),
        calendar.last_complete_year(F.max("sale_date")).alias("last_year"),
    )
    yearly_sales = daily_sales.groupBy(F.year("sale_date").alias("year")).agg(
        *sum_columns("total_units")
    )
    prior_year_sales = yearly_sales.select(
        (F.col("year") + 1).alias("year"), F.col("total_units").alias("units_before")
    )
    return (
        year_range.select(
            explode_range(F.col("first_year") + 1, F.col("last_year")).alias("year")
        )
        .join(yearly_sales, "year", "left")
        .join(prior_year_sales, "year", "left")
        .select(
            F.format_string(f"{GROWTH_PREFIX}%04d", "year").alias("kpi"),
            percent_change("total_units", "units_before").alias("kpi_value"),
        )
    )


def store_day_totals(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate units, rows and zero_rows per store-day, keeping the store-day attributes in `extra_keys`."""
    return sales.groupBy(*STORE_DAY_KEY, *extra_keys).agg(
        F.sum("units").alias("total_units"),
        exact_sum("units").alias("exact_units"),
        F.count("*").alias("rows"),
        F.count_if(F.col("units") == 0).alias("zero_rows"),
    )


def _basket_size() -> Column:
    """Return a store-day's units per transaction, or null if it has no transactions."""
    return F.when(
        F.col("transaction_count") > 0, ratio("total_units", "transaction_count")
    )


def basket_sizes(store_days: DataFrame) -> DataFrame:
    """Compute pooled and mean daily units per transaction for each store, and count days missing transaction data.

    Cleaning fills a missing transaction count with 0. That is only safe where `uncounted_units` shows
    that the store had negligible sales on those days.
    """
    has_transactions = F.col("transaction_count") > 0
    is_missing = F.col("transactions_missing")
    units = F.col("total_units")
    transactions = sum_or_zero(F.when(has_transactions, F.col("transaction_count")))
    return store_days.groupBy("store_nbr").agg(
        F.count("*").alias("store_days"),
        transactions.alias("transactions"),
        ratio(F.sum(F.when(has_transactions, units)), transactions).alias(
            "units_per_transaction"
        ),
        F.avg(_basket_size()).alias("avg_daily_units_per_transaction"),
        F.count_if(is_missing).alias("uncounted_days"),
        F.count_if(is_missing & (F.col("zero_rows") == F.col("rows"))).alias(
            "uncounted_idle_days"
        ),
        sum_or_zero(F.when(is_missing, units)).alias("uncounted_units"),
    )


def headline_kpis(store_days: DataFrame, insights: DataFrame) -> DataFrame:
    """Return the headline KPIs as (kpi, kpi_value) rows, including four copied from `insights`.

    `store_days` is the output of `store_day_totals` with transaction_count and transactions_missing.
    """
    daily_sales = materialize(
        store_days.groupBy("sale_date").agg(
            *sum_columns("total_units", "rows", "zero_rows"),
            sum_or_zero(F.when(F.col("transactions_missing"), F.col("rows"))).alias(
                "uncounted_rows"
            ),
            F.avg(_basket_size()).alias("basket"),
            F.count(_basket_size()).alias("baskets"),
        )
    )
    metrics = daily_sales.agg(
        *sum_columns("total_units"),
        F.avg("total_units").alias("avg_daily_units"),
        weighted_mean("basket", "baskets").alias("units_per_transaction"),
        percent(F.sum("zero_rows"), F.sum("rows")).alias("zero_rows_pct"),
        percent(F.sum("uncounted_rows"), F.sum("rows")).alias(
            "missing_transactions_pct"
        ),
    )
    return union_all(
        [
            _unpivot_kpis(metrics),
            _yearly_growth(daily_sales),
            _unpivot_kpis(insights.select(*KPIS_FROM_INSIGHTS)),
        ]
    )


def rated_kpis(sales: DataFrame) -> DataFrame:
    """Compute only the headline KPIs that have target bands. `sales` must include is_holiday."""
    daily_sales = materialize(daily_totals(sales, "is_holiday"))
    effects = calendar_effects()
    uplifts = daily_sales.agg(
        *(
            uplift_pct(effects[name]).alias(f"{name}_uplift_pct")
            for name in ("weekend", "holiday")
        )
    )
    return union_all(
        [
            _yearly_growth(daily_sales),
            _unpivot_kpis(uplifts),
            _unpivot_kpis(sales.agg(_zero_rows_pct())),
        ]
    )


def with_status(kpis: DataFrame) -> DataFrame:
    """Add a red/amber/green status, or 'unrated' if the KPI is null, has no target bands or falls outside them."""
    kpi, value = F.col("kpi"), F.col("kpi_value")
    growth_status = (
        F.when(value > 15, "green").when(value >= 5, "amber").when(value < 5, "red")
    )
    weekend_status = (
        F.when(value.between(35, 45), "green")
        .when(value >= 25, "amber")
        .when(value < 25, "red")
    )
    holiday_status = (
        F.when(value < 10, "red").when(value < 15, "amber").when(value <= 25, "green")
    )
    zero_rows_status = (
        F.when(value < 25, "green").when(value <= 35, "amber").when(value > 35, "red")
    )
    status = (
        F.when(kpi.startswith(GROWTH_PREFIX), growth_status)
        .when(kpi == "weekend_uplift_pct", weekend_status)
        .when(kpi == "holiday_uplift_pct", holiday_status)
        .when(kpi == "zero_rows_pct", zero_rows_status)
    )
    return kpis.withColumn("status", F.coalesce(status, F.lit("unrated")))


def store_totals_from_days(store_days: DataFrame) -> DataFrame:
    """Compute `store_totals` from the output of `store_day_totals`."""
    return store_days.groupBy("store_nbr").agg(
        exact_sum("exact_units").alias("total_units"), *sum_columns("rows")
    )


def store_totals(sales: DataFrame) -> DataFrame:
    """Aggregate total units and row count per store."""
    return sales.groupBy("store_nbr").agg(
        exact_sum("units").alias("total_units"), F.count("*").alias("rows")
    )


def store_kpis(
    totals: DataFrame, sale_dates: DataFrame, stores: DataFrame
) -> DataFrame:
    """Rank `store_totals` and add average units per distinct date in `sale_dates` and per sales row."""
    ranked = rank_descending(totals, "total_units", "store_nbr")
    return join_store_attributes(ranked, stores).select(
        "store_nbr",
        *STORE_ATTRIBUTES,
        "total_units",
        ratio(
            "total_units", scalar_aggregate(sale_dates, F.count_distinct("sale_date"))
        ).alias("avg_daily_units"),
        ratio("total_units", "rows").alias("avg_units_per_row"),
        F.col("rank").alias("sales_rank"),
        "mid_rank",
    )


def category_kpis(totals: DataFrame) -> DataFrame:
    """Compute each family's total units, share, rank and unadjusted promotion uplift from `family_totals`."""
    is_promoted = F.col("is_promoted")
    families = totals.groupBy("family").agg(
        exact_sum("exact_units").alias("total_units"),
        mean_units(F.lit(True)).alias("avg_units_per_row"),
        mean_units(~is_promoted).alias("avg_units_no_promo"),
        mean_units(is_promoted).alias("avg_units_with_promo"),
    )
    rank_window = Window.orderBy(F.desc("total_units"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grand_total = from_thousandths(
        F.sum(to_thousandths("total_units").cast("double")).over(unbounded_window)
    )
    return families.select(
        "family",
        "total_units",
        "avg_units_per_row",
        percent("total_units", grand_total).alias("share_pct"),
        F.rank().over(rank_window).cast("long").alias("category_rank"),
        "avg_units_no_promo",
        "avg_units_with_promo",
        percent_change("avg_units_with_promo", "avg_units_no_promo").alias(
            "promo_uplift_pct"
        ),
    )


def monthly_kpis(daily_sales: DataFrame) -> DataFrame:
    """Compute monthly units, oil price, holiday counts and YoY growth from daily totals by is_holiday and oil_price."""
    monthly_sales = daily_sales.groupBy(
        calendar.month_start("sale_date").alias("month_start")
    ).agg(
        *sum_columns("total_units"),
        weighted_mean("oil_price", "row_count").alias("avg_oil_price"),
        F.sum(F.when(F.col("is_holiday"), F.col("row_count"))).alias("holiday_rows"),
        F.bit_count(bitset_agg(F.when(F.col("is_holiday"), F.dayofmonth("sale_date"))))
        .cast("long")
        .alias("holiday_days"),
    )
    monthly_sales = materialize(monthly_sales)
    # Fill in missing months so that a 12-row lag is always the same month of the prior year.
    month_spine = F.sequence(
        F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH")
    )
    prior_year_units = F.lag("total_units", 12).over(
        calendar.calendar_window("month_start")
    )
    return (
        monthly_sales.agg(F.explode(month_spine).alias("month_start"))
        .join(monthly_sales, "month_start", "left")
        .fillna(0, subset=["total_units", "holiday_rows", "holiday_days"])
        .withColumn("yoy_growth_pct", percent_change("total_units", prior_year_units))
    )


def store_tenure_fairness(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each store's units per day since its first sale with the other stores of its type.

    Peer totals are the store type's totals minus the store's own, which avoids a pairwise self-join.
    """
    first_active_date = F.min(F.when(F.col("sold"), F.col("sale_date"))).over(
        Window.partitionBy("store_nbr")
    )
    tenures = (
        sales.groupBy(*STORE_DAY_KEY)
        .agg(
            F.sum("units").alias("total_units"),
            F.bool_or(F.col("units") > 0).alias("sold"),
        )
        .withColumn("first_active_date", first_active_date)
        .filter(F.col("sale_date") >= F.col("first_active_date"))
        .groupBy("store_nbr", "first_active_date")
        .agg(F.count("*").alias("active_days"), *sum_columns("total_units"))
    )
    tenures = materialize(
        join_store_attributes(tenures, stores.select("store_nbr", "store_type"))
    )
    type_totals = tenures.groupBy("store_type").agg(
        F.count("*").alias("type_stores"),
        F.sum("total_units").alias("type_units"),
        F.sum("active_days").alias("type_days"),
    )
    store_rate = ratio("total_units", "active_days")
    peer_rate = ratio(
        F.col("type_units") - F.col("total_units"),
        F.col("type_days") - F.col("active_days"),
    )
    return tenures.join(type_totals, "store_type", "left").select(
        "store_nbr",
        "store_type",
        "first_active_date",
        "active_days",
        "total_units",
        store_rate.alias("units_per_day"),
        F.coalesce(F.col("type_stores") - 1, F.lit(0)).alias("peer_stores"),
        peer_rate.alias("peer_units_per_day"),
        percent_change(store_rate, peer_rate).alias("vs_peers_pct"),
    )


def top_n_stores(
    sales: DataFrame, stores: DataFrame, length: int = TOP_STORES, best: bool = True
) -> DataFrame:
    """Return the top stores by units sold (bottom if `best` is false), chain-wide and per store type.

    Spark applies the per-group limit of `length` stores within each task, before the shuffle.
    """
    store_filters = F.array_compact(
        F.array(F.lit("all"), F.concat(F.lit("type:"), "store_type"))
    )
    sort_order = F.desc("total_units") if best else F.asc("total_units")
    rank_window = Window.partitionBy("store_filter").orderBy(sort_order, "store_nbr")
    return (
        join_store_attributes(store_totals(sales), stores)
        .withColumn("store_filter", F.explode(store_filters))
        .withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= length)
        .select("store_filter", "list_position", "store_nbr", "city", "total_units")
    )
