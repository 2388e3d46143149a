"""Test that daily fact tables are written to monthly partitions without sorting or modifying the caller's session."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyshelf import Warehouse
from tallyshelf.sources.parquet_files import (
    MAX_CONCURRENT_WRITERS,
    with_concurrent_writers,
)
from tests.comparing import assert_same_rows
from tests.failures import list_data_files


def make_interleaved_months_df(spark, months: int):
    """Build a sales DataFrame in which consecutive rows fall in different months."""
    date_expr = f"add_months(DATE'2015-01-09', int(id % {months})) AS sale_date"
    columns = (
        "id",
        date_expr,
        "id % 7 AS store_nbr",
        "'RICE' AS family",
        "id / 8 AS units",
        "0 AS onpromotion",
    )
    return spark.range(0, 400, numPartitions=1).selectExpr(*columns)


def get_write_plan(warehouse: Warehouse, table_name: str) -> str:
    warehouse.spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        warehouse.spark._jsparkSession.sharedState().statusStore().executionsList()
    )
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(
        plan
        for plan in plans
        if "WriteFiles" in plan and warehouse.location(table_name).uri in plan
    )


def test_daily_fact_write_uses_zstd_and_avoids_sort(spark, warehouse):
    warehouse.write("sales_history", make_interleaved_months_df(spark, 3))
    assert "Sort" not in get_write_plan(warehouse, "sales_history")
    files = list_data_files(warehouse, "sales_history")
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == ["ZSTD"] * 3


@pytest.mark.parametrize("months", [3, MAX_CONCURRENT_WRITERS + 5])
def test_writes_and_counts_all_rows_regardless_of_partition_count(
    spark, warehouse, months
):
    df = make_interleaved_months_df(spark, months)
    assert warehouse.write_measured(
        "sales_history", df, F.count("*").alias("rows")
    ) == {"rows": 400}
    assert_same_rows(warehouse.read("sales_history"), df)


def test_concurrent_writers_inherit_config_and_preserve_caller_session_and_cache(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    df = make_interleaved_months_df(session, 2).cache()
    original_conf = session.conf.getAll
    assert (
        with_concurrent_writers(df).sparkSession.conf.get("spark.sql.session.timeZone")
        == "America/Santiago"
    )
    assert session.conf.getAll == original_conf and df.storageLevel.useMemory
    df.unpersist()
