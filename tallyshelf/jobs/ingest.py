"""Ingest raw CSV files into the typed tables that all downstream jobs read."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.errors import MissingTableError
from tallyshelf.functions.quantities import sum_or_zero
from tallyshelf.operators.frames import union_all
from tallyshelf.session import run_concurrently
from tallyshelf.sources.csv_files import read_large_csv
from tallyshelf.sources.filesystem import Location
from tallyshelf.sources.inputs import SOURCES, Inputs
from tallyshelf.sources.scratch import frees_scratch, materialize

RAW_SOURCES = (
    "daily_sales",
    "store_master",
    "oil_prices",
    "holiday_events",
    "store_transactions",
    "forecast_horizon",
)


@frees_scratch
def ingest_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    sources: Sequence[str] = RAW_SOURCES,
) -> DataFrame:
    """Read `<name>.csv` (a file or directory) for each source and write it as `<name>.parquet`.

    All rows and string values are preserved, except that empty strings become null. A missing source or
    column fails the job before anything is written; a malformed value fails it when parsed. An existing
    table is overwritten only after all of its new data has been parsed.

    Returns:
        One row per source with the row, null and character counts and the date range of the written table.
    """
    source_dfs = run_concurrently(
        spark, *(partial(_read_source_csv, spark, csv_dir, name) for name in sources)
    )
    typed_tables = Inputs(spark, output_dir)

    def write_source(name: str, df: DataFrame) -> DataFrame:
        location = typed_tables.location(name)
        (materialize(df) if location.exists() else df).write.parquet(
            location.uri, mode="overwrite"
        )
        return _profile_source(name, typed_tables[name])

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(write_source, *source)
                for source in zip(sources, source_dfs, strict=True)
            ),
        )
    )


def _read_source_csv(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    location = Location(spark, csv_dir) / f"{name}.csv"
    if not location.exists():
        raise MissingTableError(
            f"source {name} is missing: there is nothing at {location.uri}"
        )
    return SOURCES[name].conform(read_large_csv(spark, location.uri, SOURCES[name]))


def _profile_source(name: str, df: DataFrame) -> DataFrame:
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    date_column = next(
        (F.col(column) for column, dtype in df.dtypes if dtype == "date"),
        F.lit(None).cast("date"),
    )
    zero = F.lit(0).cast("long")
    return df.agg(
        F.lit(name).alias("source"),
        F.count("*").alias("row_count"),
        sum((F.count_if(F.isnull(column)) for column in df.columns), zero).alias(
            "null_cells"
        ),
        sum((sum_or_zero(F.length(column)) for column in string_columns), zero).alias(
            "text_chars"
        ),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    )
