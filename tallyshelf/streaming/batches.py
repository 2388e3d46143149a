"""Shared streaming utilities: micro-batch execution, deduplication, and idempotent batch logs.

Corrections can arrive years late, so state must never expire. Previously seen IDs are kept in Spark's state
store, and rows that may need to be reread are kept as Parquet logs in the warehouse. After a restart, Spark
replays the incomplete batch with the same batch ID. A batch never overwrites its own inputs,
so a retry produces exactly the result that the first attempt would have.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.sources.warehouse import Warehouse


def start_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from the job's checkpoint in the warehouse.

    With a trigger `interval`, such as '10 minutes', the query runs indefinitely. Otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = warehouse.folder / f"checkpoints/{name}"
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint.uri)


def deduplicate_stream(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Rows sharing a key must be identical.

    Streaming dropDuplicates shuffles all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. A key is new if its minimum and maximum batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    value_aggs = (
        F.first(name).alias(name) for name in stream.columns if name not in key_cols
    )
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(*value_aggs, (F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .select(*stream.columns)
    )


class BatchLog:
    """A log table with one partition per non-empty micro-batch. Each instance is scoped to one batch."""

    def __init__(self, warehouse: Warehouse, name: str, batch_id: int):
        self._warehouse = warehouse
        self._name = name
        self._batch_id = batch_id

    def add(self, df: DataFrame) -> DataFrame:
        """Write this batch's rows, overwriting any previous attempt, and read them back."""
        self._warehouse.replace_partitions(
            self._name, df.withColumn("batch_id", F.lit(self._batch_id))
        )
        return self._rows(F.col("batch_id") == self._batch_id)

    def earlier(self) -> DataFrame:
        """Return the rows from all previous batches."""
        return self._rows(F.col("batch_id") < self._batch_id)

    def _rows(self, batch_filter: Column) -> DataFrame:
        return (
            self._warehouse.read_or_empty(self._name)
            .filter(batch_filter)
            .drop("batch_id")
        )


class CompactedLog:
    """A log table compacted into a logarithmic number of levels. Each instance is scoped to one batch.

    Levels follow a binary counter: if bit k of the batch count is set, level k holds 2^k batches. A new batch
    is written to the first free level together with all lower levels, so a row is rewritten once each time
    the log doubles in size. A freed level's stale files are ignored and stay on disk until the level is reused.
    """

    def __init__(self, warehouse: Warehouse, name: str, batch_id: int):
        self._warehouse = warehouse
        self._name = name
        self._batch_id = batch_id

    def add(self, df: DataFrame) -> DataFrame:
        """Write this batch's rows, overwriting any previous attempt, and read them back."""
        target_level = (self._batch_id ^ (self._batch_id + 1)).bit_length() - 1
        lower_levels_df = (
            self._live(self._batch_id)
            .filter(F.col("level") < target_level)
            .drop("level")
        )
        compacted_df = lower_levels_df.unionByName(
            df.withColumn("batch_id", F.lit(self._batch_id))
        )
        self._warehouse.replace_folder(self._name, target_level, compacted_df)
        is_current_batch = (F.col("level") == target_level) & (
            F.col("batch_id") == self._batch_id
        )
        return (
            self._live(self._batch_id + 1)
            .filter(is_current_batch)
            .drop("batch_id", "level")
        )

    def earlier(self) -> DataFrame:
        """Return the rows from all previous batches."""
        return self._live(self._batch_id).drop("batch_id", "level")

    def so_far(self) -> DataFrame:
        """Return the rows from all batches up to and including this one. Call `add` first."""
        return self._live(self._batch_id + 1).drop("batch_id", "level")

    def _live(self, num_batches: int) -> DataFrame:
        """Return the rows from the first `num_batches` batches."""
        active_levels = [
            level
            for level in range(num_batches.bit_length())
            if num_batches >> level & 1
        ]
        return self._warehouse.read_or_empty(self._name).filter(
            F.col("level").isin(active_levels)
        )
