"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALL = "(all)"
UNKNOWN = "(unknown)"


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery usable from any other DataFrame."""
    return df.agg(agg_expr).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Use this for every union that feeds an aggregation, join or window. Spark 4.1 skips the shuffle after
    a union of co-partitioned DataFrames, but does not always preserve that partitioning at runtime, which
    splits groups and gives wrong results. Passing the last DataFrame through a generator hides its
    partitioning from the planner.
    """
    *other_dfs, last_df = dfs
    union_inputs = [
        *other_dfs,
        last_df.select(F.inline(F.array(F.struct(*last_df.columns)))),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        union_inputs,
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression with one row per record. Values may be literals, columns or aggregates."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def literal_frame(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals. Unlike createDataFrame, this starts no Python workers."""
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in schema.items())
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        f"array<struct<{fields}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(values))


def expand_for_cube(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row with '(all)' for every subset of the string `dimensions`, so grouping by them yields a cube."""
    for name in dimensions:
        df = df.withColumn(name, F.explode(F.array(name, F.lit(ALL))))
    return df


def explode_range(start: Column, end: Column) -> Column:
    """Explode the inclusive date or integer range from `start` to `end`. Produces no rows if `end` < `start`."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def calendar_days(*dfs: DataFrame) -> DataFrame:
    """Build a date spine with every calendar_date from the earliest to the latest sale_date in `dfs`."""
    dates = union_all(df.select("sale_date") for df in dfs)
    date_bounds = dates.agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date")
    )
    return date_bounds.select(
        explode_range(F.col("first_date"), F.col("last_date")).alias("calendar_date")
    )
