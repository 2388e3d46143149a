"""Row numbering and ranking.

Each window partition is processed by a single task. That is fine for fixed-size sets such as families, suppliers
and months, but does not scale to all stores in the chain or a skewed family holding a third of the sales.
Callers must choose the function that suits their group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.sources.scratch import materialize


def number_few_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `position` and the `group_size` for each `within` group. Use only for bounded groups."""
    ordered_window = Window.partitionBy(*within).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(ordered_window).cast("long")
    return df.withColumns(
        {"position": position, "group_size": F.count("*").over(unbounded_window)}
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Number rows like `number_few_rows`, for groups of any size. `order_by` should have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the group's row count in earlier
    partitions. Sampling the range boundaries scans `rows` again, so it should be materialized or freshly aggregated.
    """
    # Range boundaries are resampled in every job, so materialize the partitions before reading them twice.
    partitioned = materialize(
        rows.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_part", F.struct(*within, "_range"))

    group_window = Window.partitionBy(*within)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy("_range")) - F.col(
        "_rows"
    )
    offsets = (
        partitioned.groupBy(*within, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .select(
            F.struct(*within, "_range").alias("_part"),
            (preceding_row_count - F.col("_first_serial") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return partitioned.join(materialize(offsets), "_part").select(
        *rows.columns, position, "group_size"
    )


def rank_descending(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Add `rank` (1 plus the number of rows with a larger `value_col`) and `mid_rank` (the midpoint of tied rows).

    The unique `key_col` distributes large ties, such as all stores with zero sales, across partitions.
    """
    numbered = number_rows(df, [F.desc(value_col), key_col])
    min_pos = F.min("position")
    max_pos = F.max("position")
    ranks = numbered.groupBy(value_col).agg(
        min_pos.alias("rank"), F.floor((min_pos + max_pos) / 2).alias("mid_rank")
    )
    return numbered.select(*df.columns).join(materialize(ranks), value_col)
