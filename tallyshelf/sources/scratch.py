"""Utilities for materializing intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.errors import TallyshelfError
from tallyshelf.sources.filesystem import Location
from tallyshelf.sources.parquet_files import write_and_reread

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise TallyshelfError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> Location:
    """Return this application's directory under the scratch root. It is deleted when the application exits."""
    app_dir = Location(
        spark,
        f"{_get_scratch_root(spark)}/tallyshelf-{spark.sparkContext.applicationId}",
    )
    app_dir.create_until_exit()
    return app_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path that is cleaned up when the application exits."""
    return f"{get_application_folder(spark).uri}/{uuid.uuid4().hex}"


def _current_scope(spark: SparkSession) -> str:
    return _SCOPE.get() or get_application_folder(spark).uri


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to shared storage with the given Parquet `options` and read it back.

    This truncates the lineage in a way that tolerates executor loss. It also replaces Spark's size estimate
    for an aggregate, which is as large as its input, with the actual size. Joins then broadcast the result
    if it is small enough and shuffle otherwise, so no broadcast hints are needed.
    The result is valid until the innermost `scratch_scope` exits or, without one, until the application exits.
    """
    return write_and_reread(
        df, f"{_current_scope(df.sparkSession)}/{uuid.uuid4().hex}", **options
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized inside the block on exit, even if the block raises.

    Yields a function like `materialize` that writes to the parent scope, so its results outlive the block.
    """
    parent_scope = _current_scope(spark)
    with Location(spark, parent_scope).temporary_child() as temp_dir:
        token = _SCOPE.set(temp_dir.uri)
        try:
            yield lambda df: write_and_reread(df, f"{parent_scope}/{uuid.uuid4().hex}")
        finally:
            _SCOPE.reset(token)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in its own `scratch_scope`. The returned DataFrame must depend only on stored tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed from its lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
