"""Queries on unit sales: insights, KPIs, and star schema dimensions and rollups."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.jobs import reporting, sql_edition
from tallyshelf.operators import insights, kpis, star
from tallyshelf.plans.layers import Layers
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.scratch import frees_scratch
from tallyshelf.sources.warehouse import Warehouse


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide daily units with a 30-day rolling mean."""
    return insights.daily_trend(Inputs(spark, data_dir)["daily_sales"])


def seasonality_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, by month of year and by day of week."""
    return insights.seasonality_profiles(Inputs(spark, data_dir)["daily_sales"])


def top_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top families, cities and store types, aggregating the remainder into one row."""
    inputs = Inputs(spark, data_dir)
    return insights.top_dimensions(inputs["daily_sales"], inputs["store_master"])


def calendar_effects_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekend, holiday and payday effects per family."""
    return insights.calendar_effects_by_family(Layers(spark, data_dir).holiday_sales)


@frees_scratch
def sales_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return growth, calendar and promotion effects, family concentration and oil price correlation."""
    warehouse = Warehouse(spark, output_dir)
    reporting.publish_insights(
        warehouse, insights.family_days(Layers(spark, data_dir).dated_sales)
    )
    return warehouse.read("sales_insights")


@frees_scratch
def kpi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the headline KPIs after publishing them with the store, category and monthly KPI files."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    daily_family_sales = insights.family_days(layers.dated_sales)
    reporting.publish_insights(warehouse, daily_family_sales)
    reporting.publish_kpis(
        warehouse, daily_family_sales, layers.store_days, layers["store_master"]
    )
    return warehouse.read("kpi_report")


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs that have target ranges, each with its traffic-light status."""
    return kpis.with_status(kpis.rated_kpis(Layers(spark, data_dir).holiday_sales))


def kpi_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales, average daily sales and sales rank per store."""
    inputs = Inputs(spark, data_dir)
    return kpis.store_kpis(
        kpis.store_totals(inputs["daily_sales"]),
        inputs["daily_sales"],
        inputs["store_master"],
    )


def kpi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales, share, rank and unadjusted promotion uplift per family."""
    return kpis.category_kpis(
        insights.family_totals(Inputs(spark, data_dir)["daily_sales"])
    )


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly units, oil price, holidays and year-over-year growth."""
    return kpis.monthly_kpis(
        insights.daily_totals(
            Layers(spark, data_dir).dated_sales, "is_holiday", "oil_price"
        )
    )


def store_tenure_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily sales since opening with other stores of the same type."""
    inputs = Inputs(spark, data_dir)
    return kpis.store_tenure_fairness(inputs["daily_sales"], inputs["store_master"])


def store_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's units per transaction and its sales on days with a missing transaction count."""
    return kpis.basket_sizes(Layers(spark, data_dir).store_days)


def top_stores_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by sales, overall and per store type."""
    inputs = Inputs(spark, data_dir)
    return kpis.top_n_stores(inputs["daily_sales"], inputs["store_master"])


def weakest_stores_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five stores by sales, overall and per store type."""
    inputs = Inputs(spark, data_dir)
    return kpis.top_n_stores(
        inputs["daily_sales"], inputs["store_master"], length=5, best=False
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension shared by actual and forecast sales."""
    inputs = Inputs(spark, data_dir)
    return star.calendar_dimension(
        inputs["daily_sales"], inputs["forecast_horizon"], inputs["holiday_events"]
    )


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, including each store's first trading date."""
    inputs = Inputs(spark, data_dir)
    return star.store_dimension(
        inputs["daily_sales"], inputs["forecast_horizon"], inputs["store_master"]
    )


def family_group_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales star schema's family dimension, mapping each sold or forecast family to its reporting group."""
    inputs = Inputs(spark, data_dir)
    return star.family_groups(
        inputs["daily_sales"], inputs["forecast_horizon"], inputs["product_families"]
    )


def star_sales_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard sales rollups by year, family group, city, store type and day of week."""
    inputs = Inputs(spark, data_dir)
    return star.sales_rollups(
        inputs["daily_sales"], inputs["store_master"], inputs["product_families"]
    )


@frees_scratch
def warehouse_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-period KPIs from the SQL scripts after publishing them with the store ranking and family shares."""
    warehouse = Warehouse(spark, output_dir)
    sql_edition.publish_warehouse_kpis(warehouse, Inputs(spark, data_dir))
    return warehouse.read("warehouse_kpis")


def warehouse_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store ranking SQL script."""
    sql_edition.register_views(Inputs(spark, data_dir))
    return spark.sql(sql_edition.load_sql_script("warehouse_store_ranking"))


def warehouse_family_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the family shares SQL script."""
    sql_edition.register_views(Inputs(spark, data_dir))
    return spark.sql(sql_edition.load_sql_script("warehouse_family_shares"))
