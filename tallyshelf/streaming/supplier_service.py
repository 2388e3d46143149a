"""Streaming job that maintains weekly on-time and in-full delivery metrics per supplier from purchase lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.functions.calendar import week_start
from tallyshelf.functions.quantities import sum_columns
from tallyshelf.functions.ratios import percent
from tallyshelf.operators.purchasing import has_quantity, with_line_metrics
from tallyshelf.sources.warehouse import Warehouse
from tallyshelf.streaming.batches import CompactedLog, deduplicate_stream, start_stream

SERVICE_TABLE = "supplier_service"
SUPPLIER_WEEK_KEYS = ["supplier_id", "week_start"]


def extract_deliveries(purchase_lines: DataFrame) -> DataFrame:
    """Return a deduplicated stream of received purchase lines with their receipt week, delivery flags and value."""
    deliveries = with_line_metrics(
        purchase_lines.filter(has_quantity()).dropna(subset="receipt_date")
    )
    deliveries_with_week = deliveries.withColumn(
        "week_start", week_start("receipt_date")
    )
    key_cols = ["po_line_id", *SUPPLIER_WEEK_KEYS]
    return deduplicate_stream(
        deliveries_with_week.select(
            *key_cols, "on_time_flag", "in_full_flag", "po_value"
        ),
        key_cols,
    )


def aggregate_weekly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compute spend and the total, on-time and in-full line counts per supplier and week."""
    return deliveries.groupBy(*SUPPLIER_WEEK_KEYS).agg(
        F.count("*").alias("po_lines"),
        F.count_if("on_time_flag").alias("on_time_lines"),
        F.count_if("in_full_flag").alias("in_full_lines"),
        F.sum("po_value").alias("spend"),
    )


def apply_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, batch_id: int
) -> None:
    """Log a batch's partial weekly aggregates and sum them across all batches, so purchase lines are never reread."""
    service_log = CompactedLog(warehouse, "service_log", batch_id)
    service_log.add(aggregate_weekly_deliveries(deliveries))
    totals = (
        service_log.so_far()
        .groupBy(*SUPPLIER_WEEK_KEYS)
        .agg(*sum_columns("po_lines", "on_time_lines", "in_full_lines", "spend"))
    )
    warehouse.replace_partitions(
        SERVICE_TABLE,
        totals.withColumn("on_time_pct", percent("on_time_lines", "po_lines")),
    )


def start(
    purchase_lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates supplier_service from a purchase_lines stream."""
    return start_stream(
        SERVICE_TABLE,
        extract_deliveries(purchase_lines),
        warehouse,
        partial(apply_deliveries, warehouse),
        interval,
    )


def read_current(warehouse: Warehouse) -> DataFrame:
    """Return the weekly supplier metrics as of the last completed batch."""
    return warehouse.read_or_empty(SERVICE_TABLE)
