"""Skew tests: a store with a third of all sales is split across tasks, even when store tables cannot be broadcast."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.keys import SERIES_KEY
from tallyshelf.operators.merge import join_store_attributes
from tallyshelf.plans.layers import Layers
from tests.chains import make_edge_case_chain, day, with_row_ids, write_chain

SMALL_STORE_COUNT = 60_000
FAMILIES = [f"F{number}" for number in range(30)]

# Lower Spark's size thresholds so that it plans this dataset like a multi-terabyte one.
REDUCED_LIMITS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory) -> Layers:
    stores = range(SMALL_STORE_COUNT + 1)
    # Spark detects skewed partitions by compressed size, so the units need realistic variation.
    rng = random.Random(5)
    large_store_sales = [
        (day(offset), 0, family, round(rng.uniform(0, 99), 3), 1)
        for offset in range(1000)
        for family in FAMILIES
    ]
    small_store_sales = [
        (day(store % 1000), store, FAMILIES[0], round(rng.uniform(0, 99), 3), 0)
        for store in stores[1:]
    ]
    tables = make_edge_case_chain() | {
        "daily_sales": with_row_ids(sorted(large_store_sales + small_store_sales)),
        "store_master": [(store, "Alder", "North", "A", 1) for store in stores],
        "store_price_index": [(store, 1 + store / 1e7) for store in stores],
        "product_families": [(family, None, "DRY", 2.0, 0.7) for family in FAMILIES],
    }
    session = spark.newSession()
    for key, value in REDUCED_LIMITS_CONF.items():
        session.conf.set(key, value)
    return Layers(
        session,
        write_chain(
            tmp_path_factory.mktemp("large_store"), tables, row_group_size=4000
        ),
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("layer", ["model_history"])
def test_skewed_store_is_split_across_tasks(layers, layer):
    assert largest_task_share(getattr(layers, layer)) < 0.1


def test_downstream_window_and_join_do_not_reintroduce_skew(layers):
    series_row_count = F.count("*").over(Window.partitionBy(*SERIES_KEY))
    assert (
        largest_task_share(layers.priced_sales.withColumn("days", series_row_count))
        < 0.1
    )
    assert (
        largest_task_share(
            join_store_attributes(layers.priced_sales, layers["store_master"])
        )
        < 0.1
    )


def test_two_naive_joins_on_store_key_remain_skewed(layers):
    joined = layers.sales.join(layers["store_master"], "store_nbr").join(
        layers["store_price_index"], "store_nbr"
    )
    assert largest_task_share(joined) > 1 / 3
