"""The streaming jobs converge to the batch result regardless of arrival order, duplicates and failures."""

import random
import uuid

import pyarrow.parquet as pq
import pytest
from tallyshelf.sources.catalog import get_table_spec
from tallyshelf.streaming.batches import CompactedLog
from tests.chains import make_edge_case_chain, day, make_df
from tests.failures import list_data_files

CHAIN = make_edge_case_chain()
DEFINITIONS = {
    "store_day_totals": "stream_store_day_totals",
    "outlier_alerts": "stream_outlier_alerts",
    "supplier_service": "stream_supplier_service",
    "stock_positions": "stream_stock_position",
}


def split_into_random_thirds(rows: list[tuple]) -> list[list[tuple]]:
    shuffled = random.Random(3).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def test_log_compaction_limits_file_count_with_replays_and_empty_batches(
    spark, warehouse
):
    schema = get_table_spec("service_log").columns.removesuffix(
        ", batch_id int, level int"
    )
    logged_rows = []
    for batch_id in range(11):
        rows = [] if batch_id in (2, 4, 5) else [(f"S{batch_id}", day(0), 1, 1, 1, 1.0)]
        log = CompactedLog(warehouse, "service_log", batch_id)
        for _ in range(1 + batch_id % 4 // 3):
            assert log.add(make_df(spark, schema, rows)).collect() == rows
        assert sorted(log.earlier().collect()) == sorted(logged_rows)
        logged_rows += rows
    assert len(list_data_files(warehouse, "service_log")) == 4
