"""The retail chain's source tables, each validated against its schema on first access."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.errors import MissingTableError
from tallyshelf.sources.filesystem import Location
from tallyshelf.sources.schema import TableSpec

_SOURCE_SCHEMAS = {
    "daily_sales": "id bigint, sale_date date, store_nbr bigint, family string, units double, onpromotion int",
    "forecast_horizon": "id bigint, sale_date date, store_nbr bigint, family string, onpromotion int",
    "store_master": "store_nbr bigint, city string, province string, store_type string, store_cluster int",
    "store_price_index": "store_nbr bigint, price_index double",
    "store_transactions": "sale_date date, store_nbr bigint, transaction_count int",
    "oil_prices": "price_date date, oil_price double",
    "holiday_events": """event_date date, holiday_type string, locale string, locale_name string,
        description string, transferred boolean""",
    "product_families": """family string, family_group string, sourcing_group string, base_price double,
        cost_ratio double""",
    "supplier_master": """supplier_id string, supplier_name string, sourcing_group string,
        planned_lead_time_days int, late_rate double, in_full_rate double, price_factor double,
        order_multiple int""",
    "purchase_lines": """po_line_id bigint, order_date date, requested_delivery_date date, receipt_date date,
        store_nbr bigint, family string, supplier_id string, ordered_qty double, received_qty double,
        standard_cost double, po_unit_price double, remark string""",
    "sales_feed": "feed_id bigint, received_at timestamp, store_nbr bigint, csv_line string",
}

SOURCES = {name: TableSpec(name, columns) for name, columns in _SOURCE_SCHEMAS.items()}


class Inputs:
    """Reads source tables by name, e.g. `inputs["daily_sales"]`, from a directory of `<name>.parquet` files or datasets."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = Location(spark, input_dir)
        self._frames: dict[str, DataFrame] = {}

    def location(self, name: str) -> Location:
        """Return the location of a source table."""
        return self.folder / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = SOURCES[name].validate(
                self.spark.read.parquet(self._existing(name).uri)
            )
        return self._frames[name]

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the current state of the given source tables, using file metadata only."""
        locations = [self._existing(name) for name in names]
        state = "|".join(
            f"{location.uri}@{location.version()}" for location in locations
        )
        return hashlib.sha256(state.encode()).hexdigest()

    def changed_since(self, versions: dict[str, str]) -> bool:
        """Return whether any table differs from its recorded version. Deleted tables do not count as changed."""
        locations = {name: self.location(name) for name in versions}
        return any(
            location.exists() and location.version() != versions[name]
            for name, location in locations.items()
        )

    def _existing(self, name: str) -> Location:
        location = self.location(name)
        if not location.exists():
            raise MissingTableError(
                f"source {name} is missing: there is nothing at {location.uri}"
            )
        return location


class TrackedInputs(Inputs):
    """Inputs that record each source table's version in `versions` on first access."""

    def __init__(self, spark: SparkSession, input_dir: str):
        super().__init__(spark, input_dir)
        self.versions: dict[str, str] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.versions:
            self.versions[name] = self._existing(name).version()
        return super().__getitem__(name)


def read_stream(
    spark: SparkSession, name: str, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `landing_dir` using the schema of source table `name`."""
    reader = spark.readStream.schema(SOURCES[name].columns)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
