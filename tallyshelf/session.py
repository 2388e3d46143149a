"""Helpers for creating a Spark session and running actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only: these settings do not affect results, and every job also runs in a caller-provided session.
TUNING_CONF = {
    "spark.ui.enabled": "false",
    # Sales data compresses to a few bytes per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Daily fact tables are partitioned by month. Listing a few hundred directories on the driver is faster
    # than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code, since the jobs share most stages. A single job overflows the default codegen cache,
    # and artifact isolation gives each stream and cached DataFrame its own class loader, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Sales may be skewed toward one store. Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tallyshelf").config(
        map={**TUNING_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Computing small outputs sequentially would underutilize the cluster. If any action fails, the
    first exception in input order is raised after all actions finish. `at_once` limits the number
    of concurrent actions; a queued action starts as soon as a running one finishes.
    """
    with ThreadPoolExecutor(max_workers=at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
