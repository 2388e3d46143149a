"""Computing unpromoted store-day totals keeps each store-month in a single partition."""

from pyspark.sql import functions as F

from tallyshelf.operators.uplift import with_unpromoted_totals


def test_store_month_is_colocated_and_large_store_spans_partitions(spark_at_scale):
    panel_df = spark_at_scale.range(3 * 365).selectExpr(
        "id DIV 10000 AS store_nbr",
        "date_add(DATE'2019-01-01', int(id DIV 3)) AS sale_date",
        "id % 3 = 0 AS is_promoted",
        "double(id DIV 3) AS units",
        "1D AS expected_units",
    )
    rows = (
        with_unpromoted_totals(panel_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all(
        (row.unpromoted_units, row.unpromoted_expected_units) == (2 * row.units, 2)
        for row in rows
    )
    assert (
        len({(row.sale_date.month, row.task) for row in rows}) == 12
        and len({row.task for row in rows}) > 3
    )
