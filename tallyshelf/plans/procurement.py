"""Queries on sourcing, planned orders and purchase lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.jobs import procurement
from tallyshelf.operators import purchasing, replenishment, suppliers
from tallyshelf.plans.layers import Layers
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.scratch import frees_scratch
from tallyshelf.sources.warehouse import Warehouse


@frees_scratch
def family_sourcing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish and return each family's primary and secondary supplier."""
    warehouse = Warehouse(spark, output_dir)
    procurement.publish_sourcing(warehouse, Inputs(spark, data_dir), strict)
    return warehouse.read("family_sourcing")


def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension, showing trade-offs between price and on-time delivery."""
    layers = Layers(spark, data_dir)
    return suppliers.build_supplier_dimension(
        layers["supplier_master"], layers.sourcing
    )


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units by series and week, and add the following week's units."""
    inputs = Inputs(spark, data_dir)
    return replenishment.weekly_demand(
        inputs["daily_sales"], inputs["product_families"]
    )


@frees_scratch
def replenishment_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return weekly orders in whole lots, carrying the remainder forward."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    procurement.publish_order_plan(warehouse, layers, layers.sourcing)
    return warehouse.read("replenishment_orders")


def supplier_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate planned orders roughly 70:30 between primary and secondary suppliers."""
    layers = Layers(spark, data_dir)
    demand = replenishment.weekly_demand(layers.sales, layers["product_families"])
    orders = replenishment.lot_sized_orders(
        demand, layers.sourcing, layers["supplier_master"]
    )
    return replenishment.allocate_orders(
        orders, layers.sourcing, layers["supplier_master"]
    )


@frees_scratch
def purchase_order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return purchase lines with amounts, price variance, lead times, delivery flags and any issue."""
    warehouse = Warehouse(spark, output_dir)
    procurement.publish_purchase_orders(warehouse, Inputs(spark, data_dir))
    return warehouse.read("purchase_order_fact")


@frees_scratch
def purchase_order_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return counts of purchase lines with inconsistent dates, quantities, amounts or flags."""
    warehouse = Warehouse(spark, output_dir)
    procurement.publish_purchase_audit(warehouse, Inputs(spark, data_dir))
    return warehouse.read("purchase_order_audit")


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, price variance, on-time and in-full performance, and lead time per supplier."""
    layers = Layers(spark, data_dir)
    return purchasing.build_supplier_scorecard(layers.orders, layers["supplier_master"])


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase price variance against standard cost per supplier and family."""
    layers = Layers(spark, data_dir)
    return purchasing.compute_price_variance(layers.orders, layers.sourcing)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of orders and stores served per supplier and month, with rollups."""
    return purchasing.approx_distinct_orders(Inputs(spark, data_dir)["purchase_lines"])
