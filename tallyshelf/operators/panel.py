"""Detect and fill gaps in the series-by-date panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.errors import AuditError
from tallyshelf.keys import SERIES_KEY, SERIES_DAY_KEY
from tallyshelf.operators.frames import scalar_aggregate
from tallyshelf.sources.scratch import materialize


def compute_series_coverage(sales: DataFrame) -> DataFrame:
    """Compute each series' date range, gap statistics and whether it covers every date in `sales`."""
    previous_date = F.lag("sale_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("sale_date")
    )
    days_since_previous = F.col("step")
    gap_days = F.greatest(days_since_previous - 1, F.lit(0)).cast("long")
    coverage = (
        sales.withColumn(
            "step", F.coalesce(F.datediff("sale_date", previous_date), F.lit(1))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count("*").alias("row_count"),
            F.sum(gap_days).alias("missing_days"),
            F.count_if(gap_days > 0).alias("gaps"),
            F.max(gap_days).alias("longest_gap_days"),
            F.count_if(days_since_previous > 0).alias("dates"),
        )
    )
    return coverage.withColumn(
        "is_full",
        F.col("dates") == scalar_aggregate(sales, F.count_distinct("sale_date")),
    ).drop("dates")


def build_dense_grid(sales: DataFrame) -> DataFrame:
    """Zero-fill each series to cover every date in `sales`, flagging the added rows with is_filled.

    Existing rows pass through without a join. Missing dates are computed per series from arrays whose size is
    bounded by the calendar. Raises `AuditError` unless the result has exactly one row per series and date.
    """
    dates = materialize(sales.select("sale_date").distinct())
    series = sales.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("rows"), F.collect_set("sale_date").alias("present")
    )
    missing_dates = F.array_except(
        scalar_aggregate(dates, F.sort_array(F.collect_list("sale_date"))), "present"
    )
    gaps = materialize(
        series.select(*SERIES_KEY, "rows", missing_dates.alias("absent"))
    )

    invalid_series_count = gaps.filter(
        F.col("rows") + F.size("absent") != scalar_aggregate(dates, F.count("*"))
    ).count()
    if invalid_series_count:
        raise AuditError(
            f"the grid is not series times dates: {invalid_series_count} series have a date twice"
        )

    existing_rows = sales.select(
        *SERIES_DAY_KEY, "units", "onpromotion", F.lit(False).alias("is_filled")
    )
    missing_rows = gaps.select(F.explode("absent").alias("sale_date"), *SERIES_KEY)
    fill_values = {
        "units": F.lit(0.0),
        "onpromotion": F.lit(0),
        "is_filled": F.lit(True),
    }
    return existing_rows.unionByName(missing_rows.withColumns(fill_values))
