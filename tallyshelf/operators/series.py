"""Per-series operations that shuffle once and preserve the partitioning for all downstream steps."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.bitsets import bitset_agg
from tallyshelf.functions.calendar import month_start
from tallyshelf.keys import SERIES_KEY, SERIES_DAY_KEY
from tallyshelf.operators.frames import union_all

# A task can sort this many rows mostly within the CPU cache.
TARGET_ROWS_PER_TASK = 200_000
# Two sorts of this many rows use a few hundred megabytes, which fits in task memory without spilling.
MAX_ROWS_PER_TASK = 1_000_000


def presort_by_series(rows: DataFrame) -> DataFrame:
    """Cluster rows by series within each partition and move the key columns last, ahead of a shuffle by series.

    Consecutive identical keys compress well, which reduces shuffle size at the cost of some run time.
    """
    return rows.select(
        *rows.drop(*SERIES_KEY).columns, *SERIES_KEY
    ).sortWithinPartitions(F.hash(*SERIES_KEY))


def by_series(rows: DataFrame, count: int) -> DataFrame:
    """Repartition by series, using the approximate row `count` to keep partitions small enough to sort in memory.

    Spark sizes partitions by compressed bytes, but sales rows take many times that much memory during a sort.
    """
    if count <= TARGET_ROWS_PER_TASK:
        return rows.repartition(*SERIES_KEY)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(shuffle_partitions, count / TARGET_ROWS_PER_TASK), count / MAX_ROWS_PER_TASK
    )
    return rows.repartition(math.ceil(num_partitions), *SERIES_KEY)


def left_join_by_series_day(rows: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on series and day, keeping the result partitioned by series. The join key must be unique on each side.

    A regular join would also partition by day, forcing the next step to shuffle by series again. Instead, both
    sides are unioned and sorted within each series, so each right row directly precedes its matching left row.
    """
    value_columns = [name for name in right.columns if name not in SERIES_DAY_KEY]
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("sale_date", "_is_row")
    same_day = F.lag("sale_date").over(series_window) == F.col("sale_date")
    return (
        union_all(
            [
                rows.withColumn("_is_row", F.lit(True)),
                right.withColumn("_is_row", F.lit(False)),
            ]
        )
        .withColumns(
            {
                name: F.when(same_day, F.lag(name).over(series_window))
                for name in value_columns
            }
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def collect_days_of_month() -> Column:
    """Aggregate the sale dates of a single month into a bitset of days."""
    return bitset_agg(F.dayofmonth("sale_date"))


def collect_series_dates_by_month(sales: DataFrame) -> DataFrame:
    """Return the bitset of days present (`dates`), row count (`rows`) and `last_date` per series and month."""
    grouped = sales.groupBy(*SERIES_KEY, month_start("sale_date").alias("month_start"))
    return grouped.agg(
        collect_days_of_month().alias("dates"),
        F.count("*").alias("rows"),
        F.max("sale_date").alias("last_date"),
    )
