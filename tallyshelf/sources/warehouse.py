"""Output table storage with schema validation against the catalog on read and write."""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tallyshelf.errors import MissingTableError
from tallyshelf.functions.calendar import month_start
from tallyshelf.session import run_concurrently
from tallyshelf.sources.catalog import PRODUCERS, get_table_spec
from tallyshelf.sources.csv_files import CSV_OPTIONS, read_csv
from tallyshelf.sources.filesystem import Location
from tallyshelf.sources.parquet_files import (
    DAILY_FACT_OPTIONS,
    parquet_writer,
    with_concurrent_writers,
    write_and_reread,
)
from tallyshelf.sources.schema import TableSpec
from tallyshelf.sources.scratch import materialize, new_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# Spark's marker file for a committed write. A directory without it is never treated as a table.
SUCCESS_MARKER = "_SUCCESS"
# Partition column for daily fact tables.
MONTH_PARTITION_COLUMN = "sale_month"
# Each month is shuffled in ranges of this many store numbers, which bounds group size regardless of the store count.
STORES_PER_PART = 2048

_WRITERS = {
    "parquet": parquet_writer,
    "csv": lambda df: df.write.format("csv").options(**CSV_OPTIONS),
    "json": lambda df: df.write.format("json").option("ignoreNullFields", "false"),
}


def collect_partition_values(rows: DataFrame, partition_col: Column | str) -> list:
    """Collect a partition column's distinct values for partition pruning. The result is bounded by the partition count."""
    return [row[0] for row in rows.select(partition_col).distinct().collect()]


def gathered_by_month(rows: DataFrame) -> DataFrame:
    """Add a `month_part` column to store-day rows and rebalance on it so that each task writes only a few months."""
    shuffle_key = F.hash(
        month_start("sale_date"), F.floor(F.col("store_nbr") / STORES_PER_PART)
    )
    return rows.withColumn("month_part", shuffle_key).hint("rebalance", "month_part")


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH_PARTITION_COLUMN, month_start("sale_date"))


def _prepare_for_write(name: str, df: DataFrame) -> DataFrame:
    return with_concurrent_writers(df) if get_table_spec(name).by_month else df


class Warehouse:
    """Reads and writes catalog tables and run reports under one directory, by default a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = Location(spark, folder or new_scratch_folder(spark))

    def location(self, name: str) -> Location:
        """Return the directory of a catalog table."""
        return self.folder / (get_table_spec(name).stored_as or name)

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return (self.location(name) / SUCCESS_MARKER).exists()

    def require(self, name: str) -> None:
        """Raise `MissingTableError`, naming the upstream job, if the table has no committed write."""
        if not self.has(name):
            raise MissingTableError(
                f"{name} has not been written to {self.folder.uri}: run {PRODUCERS[name]} first"
            )

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table and validate its schema. If `columns` is given, validate and read only those columns."""
        self.require(name)
        spec = get_table_spec(name)
        df = self._load(spec)
        if spec.partition_by and (staged_df := self._unpublished(name)):
            df = (
                df.join(staged_df, list(spec.partition_by), "left_anti")
                .select(df.columns)
                .unionByName(staged_df)
            )
        return spec.validate(
            df.drop(MONTH_PARTITION_COLUMN) if spec.by_month else df, columns
        )

    def read_months(self, name: str, months: Iterable[date]) -> DataFrame:
        """Read the given months (as month start dates) of a daily fact table, pruning all other partitions."""
        self.require(name)
        spec = get_table_spec(name)
        return spec.validate(
            self._load(spec)
            .filter(F.col(MONTH_PARTITION_COLUMN).isin(*months))
            .drop(MONTH_PARTITION_COLUMN)
        )

    def read_last_months(self, name: str, num_months: int) -> DataFrame:
        """Read the latest `num_months` non-empty monthly partitions of a daily fact table."""
        self.require(name)
        months = [
            dirname.partition("=")[2]
            for dirname in self.location(name).names()
            if dirname.startswith(MONTH_PARTITION_COLUMN)
        ]
        return self.read_months(name, map(date.fromisoformat, months[-num_months:]))

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has not been written yet."""
        return self.read(name) if self.has(name) else self._empty(get_table_spec(name))

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, conformed to the declared column order and types.

        An existing table is left intact until all new rows are materialized, so `df` may be derived from it.
        """
        prepared_df = _prepare_for_write(name, get_table_spec(name).conform(df))
        with scratch_scope(self.spark):
            writer = self._writer(
                name, materialize(prepared_df) if self.has(name) else prepared_df
            )
            writer.save(
                self.location(name).uri,
                mode="overwrite",
                partitionOverwriteMode="static",
            )
        self._mark_complete(name)

    def write_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently. Nothing is written if any DataFrame fails schema validation."""
        conformed = {
            name: get_table_spec(name).conform(df) for name, df in tables.items()
        }
        run_concurrently(
            self.spark,
            *(partial(self.write, name, df) for name, df in conformed.items()),
        )

    def write_measured(
        self, name: str, df: DataFrame, *metrics: Column
    ) -> dict[str, int]:
        """Overwrite a table like `write` and return the named count metrics, observed in the same pass."""
        observation = Observation()
        self.write(name, _prepare_for_write(name, df).observe(observation, *metrics))
        return observation.get

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._writer(name, df).save(self.location(name).uri, mode="append")
        self._mark_complete(name)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`. An unpartitioned table is overwritten entirely."""
        writer = self._writer(name, df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.location(name).uri, mode="overwrite")
        self._mark_complete(name)

    def replace_folder(self, name: str, partition_value: int, df: DataFrame) -> None:
        """Overwrite one top-level partition, including its subpartitions. An empty `df` clears it."""
        spec = get_table_spec(name)
        partition_col, *subpartition_cols = spec.partition_by
        partition_df = (
            spec.conform(df.withColumn(partition_col, F.lit(partition_value)))
            .drop(partition_col)
            .hint("rebalance", *subpartition_cols)
        )
        partition_dir = self.location(name) / f"{partition_col}={partition_value}"
        writer = _WRITERS[spec.format](partition_df).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(
            partition_dir.uri, mode="overwrite", partitionBy=subpartition_cols or None
        )
        self._mark_complete(name)

    def stage(self, label: str, df: DataFrame) -> DataFrame:
        """Materialize `df`, overwriting the staging directory for `label` so that recurring steps do not accumulate files."""
        return write_and_reread(df, self._staging(label).uri, mode="overwrite")

    def merge(
        self,
        name: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`.

        Partition overwrites are not atomic, so the merged rows are staged first. If the overwrite is
        interrupted, readers get those partitions from staging, and the next merge finishes publishing them.
        """
        spec = get_table_spec(name)
        self._publish_staged(name)
        existing_df = self.read_or_empty(name)
        for column in spec.partition_by:
            existing_df = existing_df.filter(
                F.col(column).isin(collect_partition_values(changes, column))
            )
        self.stage(name, spec.conform(merge_fn(existing_df, changes)))
        self._staging(f"{name}.json").write_json({"unpublished": True})
        self._publish_staged(name)

    def upsert(self, name: str, rows: DataFrame, key_cols: list[str]) -> None:
        """Insert `rows`, replacing any existing rows that match on `key_cols`."""
        self.merge(
            name,
            rows,
            lambda existing, updates: existing.join(
                updates, key_cols, "left_anti"
            ).unionByName(updates),
        )

    def write_findings(self, name: str, findings: DataFrame) -> int:
        """Write rows that need manual review, log a warning if there are any, and return the row count."""
        count = self.write_measured(name, findings, F.count("*").alias("rows"))["rows"]
        if count:
            log.warning(
                "%s: %d to follow up in %s", name, count, self.location(name).uri
            )
        return count

    def write_report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log a job's summary metrics and save them to `reports/<name>.json`."""
        if metrics:
            log.info("%s: %s", name, metrics)
        (self.folder / f"reports/{name}.json").write_json(metrics)

    def read_report(self, name: str) -> dict[str, Any]:
        """Return the latest metrics reported under `name`, or an empty dict if there are none."""
        return (self.folder / f"reports/{name}.json").read_json()

    def _staging(self, name: str) -> Location:
        return self.folder / f"staging/{name}"

    def _unpublished(self, name: str) -> DataFrame | None:
        """Return the staged partitions of an incomplete merge, or None if no merge is pending."""
        if not self._staging(f"{name}.json").read_json().get("unpublished"):
            return None
        return self.spark.read.schema(get_table_spec(name).columns).parquet(
            self._staging(name).uri
        )

    def _publish_staged(self, name: str) -> None:
        if staged_df := self._unpublished(name):
            partition_cols = get_table_spec(name).partition_by
            self.replace_partitions(
                name,
                (
                    staged_df.hint("rebalance", *partition_cols)
                    if partition_cols
                    else staged_df
                ),
            )
            self._staging(f"{name}.json").write_json({"unpublished": False})

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        spec = get_table_spec(name)
        conformed_df = spec.conform(df)
        partition_cols = spec.partition_by
        if spec.by_month:
            return (
                parquet_writer(_with_month(conformed_df))
                .options(**DAILY_FACT_OPTIONS)
                .partitionBy(MONTH_PARTITION_COLUMN)
            )
        writer = _WRITERS[spec.format](conformed_df)
        return writer.partitionBy(*partition_cols) if partition_cols else writer

    def _mark_complete(self, name: str) -> None:
        """Ensure the success marker exists. Spark omits it after dynamic partition overwrites and on clusters that disable it."""
        if not self.has(name):
            (self.location(name) / SUCCESS_MARKER).write_text("")

    def _load(self, spec: TableSpec) -> DataFrame:
        """Load a table's files with their actual columns, which may differ from the declared schema."""
        location = self.location(spec.name)
        data_glob = "/".join(f"{column}=*" for column in spec.partition_by) or "[^_.]*"
        if not (location / data_glob).matches_anything():
            return (
                _with_month(self._empty(spec)) if spec.by_month else self._empty(spec)
            )
        if spec.format == "csv":
            return read_csv(self.spark, location.uri, spec, keep_empty_text=True)
        if spec.format == "json":
            first_row = self.spark.read.text(location.uri).first()
            column_names = json.loads(first_row.value) if first_row else spec.types
            return self.spark.read.json(
                location.uri, spec.schema_for(column_names), mode="FAILFAST"
            )
        return self.spark.read.parquet(location.uri)

    def _empty(self, spec: TableSpec) -> DataFrame:
        null_cols = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in spec.types.items()
        )
        return self.spark.range(0).select(*null_cols).limit(0)
