"""Spark SQL implementation of the sales merge and main KPIs, run over temporary views for SQL users."""

from importlib import resources

from tallyshelf.sources.catalog import get_job_outputs
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.warehouse import Warehouse

SOURCE_VIEWS = (
    "daily_sales",
    "store_master",
    "oil_prices",
    "holiday_events",
    "store_transactions",
)
MERGED_VIEW = "warehouse_sales"


def load_sql_script(name: str) -> str:
    """Load the SQL script for the merged view or a KPI table."""
    return (resources.files(__package__) / "scripts" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def register_views(inputs: Inputs) -> None:
    """Register the five sources and the merged sales as temporary views for use with `spark.sql`."""
    for name in SOURCE_VIEWS:
        inputs[name].createOrReplaceTempView(name)
    inputs.spark.sql(load_sql_script(MERGED_VIEW)).createOrReplaceTempView(MERGED_VIEW)


def publish_warehouse_kpis(warehouse: Warehouse, inputs: Inputs) -> None:
    """Run the period KPI, store ranking and family share scripts, and write their results."""
    register_views(inputs)
    warehouse.write_all(
        **{
            name: warehouse.spark.sql(load_sql_script(name))
            for name in get_job_outputs("warehouse_kpis")
        }
    )
