"""Running aggregates over ordered groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


_MERGE_FUNCTIONS = {F.sum: _add, F.min: F.least, F.max: F.greatest}


def with_prefix_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    band: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`: the `F.sum`, `F.min` or `F.max` of `value` over all preceding rows in each `within` group.

    Rows are ordered by `band` and then by `order_by`, which must break all ties. A task processes either the rows of
    one band or one total per band, never a whole group. A group's first row gets 0 for a sum and null otherwise.
    `df` is read twice, so it should be materialized.
    """
    banded = df.withColumn("_band", F.struct(*within, band.alias("_number")))
    preceding = (Window.unboundedPreceding, -1)
    window = (
        Window.partitionBy(*(F.col("_band")[key] for key in within))
        .orderBy("_band._number")
        .rowsBetween(*preceding)
    )
    band_prefixes = (
        banded.groupBy("_band")
        .agg(agg_func(value).alias("_total"))
        .select("_band", agg_func("_total").over(window).alias("_carried"))
    )
    local_prefix = agg_func(value).over(
        Window.partitionBy("_band").orderBy(*order_by).rowsBetween(*preceding)
    )
    prefix = _MERGE_FUNCTIONS[agg_func](F.col("_carried"), local_prefix)
    return banded.join(band_prefixes, "_band").select(
        *df.columns, prefix.alias(output_col)
    )
