"""Queries that validate, merge and clean the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.jobs import preparation
from tallyshelf.jobs.ingest import RAW_SOURCES
from tallyshelf.operators import features, merge, panel, profiling, quantiles
from tallyshelf.operators.frames import calendar_days, union_all
from tallyshelf.plans.layers import Layers
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.scratch import frees_scratch
from tallyshelf.sources.warehouse import Warehouse


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the six raw sources for nulls, distinct values and date range."""
    inputs = Inputs(spark, data_dir)
    return union_all(profiling.profile(name, inputs[name]) for name in RAW_SOURCES)


@frees_scratch
def source_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nine pre-merge data quality checks and report their violations."""
    warehouse = Warehouse(spark, output_dir)
    preparation.check_sources(warehouse, Inputs(spark, data_dir))
    return warehouse.read("source_quality_checks")


def oil_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in daily oil prices across the sales history and forecast horizon."""
    inputs = Inputs(spark, data_dir)
    return merge.fill_daily_oil_prices(
        calendar_days(inputs["daily_sales"], inputs["forecast_horizon"]),
        inputs["oil_prices"],
    )


@frees_scratch
def merged_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return sales enriched with store attributes, oil prices, transaction counts and national holidays."""
    warehouse = Warehouse(spark, output_dir)
    preparation.publish_merged_sales(warehouse, Inputs(spark, data_dir))
    return warehouse.read("merged_sales")


@frees_scratch
def cleaned_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the merged sales with calendar, store age and outlier features."""
    warehouse = Warehouse(spark, output_dir)
    preparation.publish_merged_sales(warehouse, Inputs(spark, data_dir))
    preparation.publish_cleaned_sales(warehouse)
    return warehouse.read("cleaned_sales")


@frees_scratch
def forecast_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the forecast horizon with the same features as the sales history."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    preparation.publish_forecast_frame(warehouse, layers, layers.store_profiles)
    return warehouse.read("forecast_frame")


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows above their family's exact 99.9th percentile."""
    sales = Inputs(spark, data_dir)["daily_sales"]
    return features.find_outliers(
        sales.drop("onpromotion"), features.outlier_thresholds(sales)
    )


def approx_family_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentiles used for outlier flags and discount depth in a single pass."""
    return quantiles.approx_family_quantiles(Inputs(spark, data_dir)["daily_sales"])


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date gaps per store and family."""
    return panel.compute_series_coverage(Inputs(spark, data_dir)["daily_sales"])


def dense_sales_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify sales to one row per series and date."""
    return panel.build_dense_grid(Inputs(spark, data_dir)["daily_sales"])
