"""Parquet write options and helpers for derived tables."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

COMPRESSION_OPTIONS = {"compression": "zstd"}
# A task keeps writers open for up to five years of monthly partitions. Each buffers a row group, so keep those small.
MAX_CONCURRENT_WRITERS = 60
DAILY_FACT_OPTIONS = {**COMPRESSION_OPTIONS, "parquet.block.size": str(4 << 20)}

_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Amounts rarely repeat, and attempting dictionary encoding nearly doubles the write time.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.format("parquet").options(**encoding_options)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return `df` bound to a session whose tasks write to several output partitions concurrently.

    By default, a task first sorts its rows by the partition columns, which spills all of a large table, and a join
    reshuffles rows partitioned by only one of its join keys. Both settings are session-scoped, and changing them
    can break a write in progress, so the DataFrame is moved to a new session.
    """
    spark = df.sparkSession
    max_writers = int(spark.conf.get(_CONCURRENT_WRITERS_CONF))
    if max_writers > 0 and spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF) == "false":
        return df
    write_session = spark.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set(
        _CONCURRENT_WRITERS_CONF,
        max_writers if max_writers > 0 else MAX_CONCURRENT_WRITERS,
    )
    write_session.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    # Add a dummy column so that dropping the view does not also uncache `df`.
    df.withColumn(view_name, F.lit(0)).createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).drop(view_name)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_and_reread(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: str
) -> DataFrame:
    """Write `df` to `path` as Parquet and return a DataFrame that reads it back."""
    parquet_writer(df).save(path, mode=mode, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
