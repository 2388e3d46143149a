"""Streaming job that maintains daily sales totals per store, handling duplicate uploads and corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.functions.quantities import exact_sum
from tallyshelf.keys import STORE_DAY_KEY
from tallyshelf.operators import feed
from tallyshelf.operators.frames import scalar_aggregate
from tallyshelf.session import run_concurrently
from tallyshelf.sources.warehouse import Warehouse
from tallyshelf.streaming.batches import BatchLog, CompactedLog, start_stream

TOTALS_TABLE = "store_day_totals"


def store_day_totals(valid_records: DataFrame) -> DataFrame:
    """Aggregate each family's latest record by store and day. Corrections replace earlier records instead of adding to them."""
    return (
        feed.latest_versions(valid_records)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.count("*").alias("families"),
            exact_sum("units").alias("total_units"),
            F.count_if(F.col("onpromotion") > 0).alias("promoted_families"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def apply_uploads(warehouse: Warehouse, uploads: DataFrame, batch_id: int) -> None:
    """Quarantine a batch's invalid records, log the valid ones, and recompute totals for the affected store-days."""
    upload_log = CompactedLog(warehouse, "upload_log", batch_id)
    quarantine = BatchLog(warehouse, "upload_quarantine", batch_id)
    validation_results = warehouse.stage(
        "judged_uploads", feed.judge_lines(feed.distinct_uploads(uploads))
    )

    def update_totals() -> None:
        new_records = upload_log.add(
            feed.latest_versions(feed.accepted(validation_results))
        )
        pruned_df = upload_log.so_far().filter(
            F.col("sale_date") >= scalar_aggregate(new_records, F.min("sale_date"))
        )
        totals = store_day_totals(
            pruned_df.join(
                new_records.select(*STORE_DAY_KEY).distinct(),
                STORE_DAY_KEY,
                "left_semi",
            )
        )
        warehouse.upsert(
            TOTALS_TABLE,
            warehouse.stage("changed_totals", feed.with_sale_month(totals)),
            STORE_DAY_KEY,
        )

    def update_quarantine() -> None:
        quarantine.add(feed.newly_rejected(validation_results, quarantine.earlier()))

    run_concurrently(warehouse.spark, update_totals, update_quarantine)


def start(
    uploads: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates store_day_totals from a sales_feed stream."""
    return start_stream(
        TOTALS_TABLE, uploads, warehouse, partial(apply_uploads, warehouse), interval
    )


def read_current(warehouse: Warehouse) -> DataFrame:
    """Return the store-day totals as of the last completed batch."""
    return warehouse.read_or_empty(TOTALS_TABLE).drop("sale_month")
