"""Enrich sales with store attributes, oil prices, transaction counts and holidays.

Each lookup table is reduced to one row per join key before joining, so the row count is preserved.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.calendar import calendar_window
from tallyshelf.keys import STORE_DAY_KEY
from tallyshelf.operators.frames import explode_range, scalar_aggregate


def join_store_attributes(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join a table with one row per store. Unmatched stores get null attributes.

    By default, Spark only splits a skewed partition if no downstream step can reuse the join's output
    partitioning. Recomputing the join key with a no-op hides that partitioning from downstream steps.
    """
    return df.join(stores, "store_nbr", "left").withColumn(
        "store_nbr", F.col("store_nbr").bitwiseOR(0)
    )


def _join_oil_price_asof(df: DataFrame, oil: DataFrame, date_col: str) -> DataFrame:
    """Add price_date and oil_price from the latest quote on or before `date_col`, or else the earliest quote.

    Each quote is forward-filled until the next one, which turns the as-of join into an equi-join
    with at most one lookup row per calendar day.
    """
    quotes = oil.dropna(subset="oil_price")
    day_before_next = F.date_sub(
        F.lead("price_date").over(calendar_window("price_date")), 1
    )
    daily_prices = quotes.withColumn(
        "valid_until", F.coalesce(day_before_next, "price_date")
    ).select(
        explode_range(F.col("price_date"), F.col("valid_until")).alias("quoted_day"),
        "price_date",
        "oil_price",
    )
    min_date = scalar_aggregate(quotes, F.min("price_date"))
    max_date = scalar_aggregate(quotes, F.max("price_date"))
    clamped_date = F.greatest(min_date, F.least(F.col(date_col), max_date))
    return (
        df.withColumn("quoted_day", clamped_date)
        .join(daily_prices, "quoted_day", "left")
        .drop("quoted_day")
    )


def with_oil_price(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Add oil_price for each sale_date, forward-filling gaps and backfilling dates before the first quote."""
    return _join_oil_price_asof(df, oil, "sale_date").drop("price_date")


def fill_daily_oil_prices(calendar: DataFrame, oil: DataFrame) -> DataFrame:
    """Return the oil price for each calendar_date, with its source date and fill direction."""
    price_date = F.col("price_date")
    day = F.col("calendar_date")
    fill_kind = (
        F.when(price_date == day, "observed")
        .when(price_date < day, "forward")
        .when(price_date > day, "backward")
    )
    return _join_oil_price_asof(calendar, oil, "calendar_date").select(
        "calendar_date",
        "oil_price",
        "price_date",
        fill_kind.otherwise("none").alias("fill_kind"),
    )


def with_transactions(
    df: DataFrame,
    transactions: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the deduplicated transaction_count for each store-day, or null if there is no match.

    `repartition_fn` optionally repartitions both sides of the join. If it partitions by columns derived from
    store and date, the two sides are co-partitioned and the join needs no additional shuffle.
    """
    counts = transactions.groupBy(*STORE_DAY_KEY).agg(
        F.max("transaction_count").alias("transaction_count")
    )
    if repartition_fn is None:
        return df.join(counts, STORE_DAY_KEY, "left")
    partitioned = repartition_fn(df)
    partition_cols = [name for name in partitioned.columns if name not in df.columns]
    return partitioned.join(
        repartition_fn(counts).hint("shuffle_hash"),
        [*STORE_DAY_KEY, *partition_cols],
        "left",
    ).drop(*partition_cols)


def is_national_holiday() -> Column:
    """Return a predicate matching national events that were not transferred to another date."""
    return (F.col("locale") == "National") & ~F.col("transferred")


def get_national_holidays(events: DataFrame) -> DataFrame:
    """Deduplicate national holidays by event_date, keeping the first by description, then type (nulls last)."""
    sort_key = F.struct(
        F.isnull("description"), "description", F.isnull("holiday_type"), "holiday_type"
    )
    return (
        events.filter(is_national_holiday())
        .groupBy("event_date")
        .agg(F.min(sort_key).alias("first"))
        .select(
            "event_date",
            "first.holiday_type",
            F.col("first.description").alias("holiday_description"),
        )
    )


def with_holidays(
    df: DataFrame, events: DataFrame, date_col: str = "sale_date"
) -> DataFrame:
    """Add holiday_type, holiday_description and is_holiday by joining national holidays on `date_col`."""
    joined = df.join(
        get_national_holidays(events), F.col(date_col) == F.col("event_date"), "left"
    )
    return joined.withColumn("is_holiday", F.isnotnull("event_date")).drop("event_date")


def with_store_day_context(
    df: DataFrame, stores: DataFrame, oil: DataFrame, events: DataFrame
) -> DataFrame:
    """Add the store, oil and holiday attributes known in advance. Used for both historical and forecast rows."""
    return with_holidays(with_oil_price(join_store_attributes(df, stores), oil), events)


def merge_sales(
    sales: DataFrame,
    stores: DataFrame,
    oil: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Enrich each sales row with its store attributes, oil price, holiday and transaction count.

    `repartition_fn` optionally repartitions the rows before the small lookup joins widen them.
    """
    # Join transactions first, while the rows are still narrow: it is the only lookup too large to broadcast.
    return with_store_day_context(
        with_transactions(sales, transactions, repartition_fn), stores, oil, events
    )
