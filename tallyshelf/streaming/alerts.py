"""Streaming alerts for uploaded sales records that exceed their product family's historical outlier threshold."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.operators import feed
from tallyshelf.operators.features import outlier_thresholds, find_outliers
from tallyshelf.sources.warehouse import Warehouse
from tallyshelf.streaming.batches import BatchLog, deduplicate_stream, start_stream

ALERTS_TABLE = "outlier_alerts"


def append_alerts(warehouse: Warehouse, alerts: DataFrame, batch_id: int) -> None:
    """Write a micro-batch's new alerts to the alerts table."""
    BatchLog(warehouse, ALERTS_TABLE, batch_id).add(alerts)


def start(
    uploads: DataFrame,
    warehouse: Warehouse,
    sales: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends to outlier_alerts from a sales_feed stream. Thresholds are computed from `sales` only.

    Each outlier raises one alert, no matter how many duplicates arrive or how late. Only outliers are kept in state.
    """
    outliers = find_outliers(
        feed.accepted(feed.judge_lines(uploads)).drop("onpromotion"),
        outlier_thresholds(sales),
    )
    alerts = deduplicate_stream(outliers, ["feed_id"])
    return start_stream(
        ALERTS_TABLE, alerts, warehouse, partial(append_alerts, warehouse), interval
    )


def read_current(warehouse: Warehouse) -> DataFrame:
    """Return all alerts raised so far."""
    return warehouse.read_or_empty(ALERTS_TABLE).drop("batch_id")
