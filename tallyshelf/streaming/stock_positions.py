"""Streaming job that maintains stock on hand per series from daily sales that may arrive out of order.

A series is updated incrementally from its closing balance if all new dates follow its last date. It is fully
recomputed only for late data, or for a date within the first 90 days, which determine its opening stock.
The log, receipts and positions are bucketed by series, and each batch reads only the affected buckets.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.functions.quantities import exact_sum_columns, sum_columns
from tallyshelf.keys import SERIES_KEY, SERIES_DAY_KEY
from tallyshelf.operators.frames import union_all
from tallyshelf.operators.ledger import OPENING_DEMAND_DAYS, carry_stock, daily_receipts
from tallyshelf.operators.prices import filter_priced_families
from tallyshelf.operators.purchasing import clean_order_lines
from tallyshelf.session import run_concurrently
from tallyshelf.sources.warehouse import Warehouse, collect_partition_values
from tallyshelf.streaming.batches import CompactedLog, start_stream

POSITIONS_TABLE = "stock_positions"
DEFAULT_BUCKETS = 16


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64(*SERIES_KEY), F.lit(buckets)).cast("int")
    )


def _as_positions(ledger: DataFrame) -> DataFrame:
    """Convert each ledger row to a single-day stock position."""
    is_stockout = F.col("stockout_day_sim")
    return ledger.select(
        *SERIES_KEY,
        F.col("sale_date").alias("first_date"),
        F.col("sale_date").alias("last_date"),
        "closing_stock",
        F.col("unfulfilled_units_sim").alias("unfulfilled_units"),
        is_stockout.cast("long").alias("stockout_days"),
        F.when(is_stockout, F.col("sale_date")).alias("last_stockout_date"),
    )


def _merge_positions(partial_positions: DataFrame) -> DataFrame:
    """Aggregate positions for consecutive date ranges into one position per series."""
    return partial_positions.groupBy(*SERIES_KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max_by("closing_stock", "last_date").alias("closing_stock"),
        *exact_sum_columns("unfulfilled_units"),
        *sum_columns("stockout_days"),
        F.max("last_stockout_date").alias("last_stockout_date"),
    )


def _find_updated_series(positions: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return each series with new sales, its existing position if any, and a `continues` flag for incremental updates."""
    earliest_dates = new_sales.groupBy(*SERIES_KEY, "bucket").agg(
        F.min("sale_date").alias("earliest_added")
    )
    recompute_cutoff = F.greatest(
        "last_date", F.date_add("first_date", OPENING_DEMAND_DAYS - 1)
    )
    is_incremental = F.coalesce(
        F.col("earliest_added") > recompute_cutoff, F.lit(False)
    )
    return earliest_dates.join(positions.drop("bucket"), SERIES_KEY, "left").withColumn(
        "continues", is_incremental
    )


def _get_scan_start_dates(affected_series: DataFrame) -> tuple[date, date]:
    """Return the earliest dates needed for incremental updates and for recomputes, used to skip files with only older data."""
    is_incremental = F.col("continues")
    incremental_start, recompute_start = affected_series.agg(
        F.min(F.when(is_incremental, F.col("earliest_added"))),
        F.min(F.when(~is_incremental, F.least("earliest_added", "first_date"))),
    ).first()
    return incremental_start or date.max, recompute_start or date.max


def apply_sales(
    warehouse: Warehouse,
    families: DataFrame,
    receipts: DataFrame,
    buckets: int,
    sales: DataFrame,
    batch_id: int,
) -> None:
    """Log a batch's sales and update the affected series. Replayed rows are treated as late data, giving the same result."""
    sales_log = CompactedLog(warehouse, "sales_log", batch_id)
    batch_sales = sales_log.add(
        _with_bucket(
            filter_priced_families(sales, families).select(*SERIES_DAY_KEY, "units"),
            buckets,
        )
    )

    def update_positions(positions: DataFrame, new_sales: DataFrame) -> DataFrame:
        affected_series = warehouse.stage(
            "touched_series", _find_updated_series(positions, new_sales)
        )
        incremental_series = affected_series.filter("continues")
        recompute_series, (incremental_start, recompute_start), affected_buckets = (
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.stage(
                    "restarted_series",
                    affected_series.filter(~F.col("continues")).select(*SERIES_KEY),
                ),
                lambda: _get_scan_start_dates(affected_series),
                lambda: collect_partition_values(affected_series, "bucket"),
            )
        )

        def filter_series(
            df: DataFrame, series: DataFrame, start_date: date
        ) -> DataFrame:
            pruned_df = df.filter(
                F.col("bucket").isin(affected_buckets)
                & (F.col("sale_date") >= start_date)
            )
            return pruned_df.join(series, SERIES_KEY, "left_semi")

        ledger = carry_stock(
            union_all(
                [
                    new_sales,
                    filter_series(
                        sales_log.earlier(), recompute_series, recompute_start
                    ),
                ]
            ).drop("bucket"),
            union_all(
                [
                    filter_series(receipts, incremental_series, incremental_start),
                    filter_series(receipts, recompute_series, recompute_start),
                ]
            ),
            balances=incremental_series,
        )
        updated = _merge_positions(
            union_all(
                [
                    _merge_positions(_as_positions(ledger)),
                    incremental_series.select(*positions.columns),
                ]
            )
        )
        return positions.join(affected_series, SERIES_KEY, "left_anti").unionByName(
            _with_bucket(updated, buckets)
        )

    warehouse.merge(POSITIONS_TABLE, batch_sales, update_positions)


def start(
    sales: DataFrame,
    warehouse: Warehouse,
    families: DataFrame,
    purchase_lines: DataFrame,
    interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a query that updates stock_positions from a daily_sales stream. `families` and `purchase_lines` are static.

    The number of `buckets` is fixed permanently on the first run. Aim for a few gigabytes of sales per bucket.
    """
    buckets = warehouse.read_report(POSITIONS_TABLE).get("buckets", buckets)
    warehouse.write_report(POSITIONS_TABLE, {"buckets": buckets})
    receipts = _with_bucket(
        daily_receipts(clean_order_lines(purchase_lines)), buckets
    ).orderBy("bucket", "sale_date")
    process_batch = partial(
        apply_sales, warehouse, families, warehouse.stage("receipts", receipts), buckets
    )
    return start_stream(POSITIONS_TABLE, sales, warehouse, process_batch, interval)


def read_current(warehouse: Warehouse) -> DataFrame:
    """Return the stock positions as of the last completed batch."""
    return warehouse.read_or_empty(POSITIONS_TABLE).drop("first_date", "bucket")
