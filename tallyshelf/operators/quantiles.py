"""Per-group quantiles computed without shuffling all of a group's values to a single task."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.operators.frames import explode_records
from tallyshelf.sources.scratch import materialize

# Bucket width is about 0.1% of the value's magnitude. All finite doubles fit into 1.5 million buckets.
BUCKETS_PER_LOG_UNIT = 1024

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000


def magnitude_bucket(value_col: str) -> Column:
    """Map a value to a log-scale bucket. The mapping is monotonic: a larger value never gets a lower bucket."""
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT
    )


def exact_quantile(
    df: DataFrame, key_col: str, value_col: str, probability: float
) -> DataFrame:
    """Compute the `quantile` of `value_col` per `key_col`, interpolating linearly at position probability * (n - 1).

    The first pass counts values per magnitude bucket to find the one or two buckets containing the position.
    The second pass ranks the distinct values in those buckets only. Both passes partially aggregate before
    the shuffle.
    """
    values = df.select(
        key_col,
        F.col(value_col).alias("value"),
        magnitude_bucket(value_col).alias("bucket"),
    ).dropna(subset="value")
    lower_index = F.floor("position")
    upper_index = F.ceil("position")

    group_window = Window.partitionBy(key_col)
    # Use an integer ratio so that floating-point error cannot shift a position that should be an integer.
    fraction = Fraction(str(probability))
    target_buckets = (
        values.groupBy(key_col, "bucket")
        .count()
        .withColumns(
            {
                "position": (F.sum("count").over(group_window) - 1)
                * fraction.numerator
                / fraction.denominator,
                "bucket_start": F.sum("count").over(group_window.orderBy("bucket"))
                - F.col("count"),
            }
        )
        .filter(
            (F.col("bucket_start") <= upper_index)
            & (F.col("bucket_start") + F.col("count") > lower_index)
        )
        .drop("count")
    )

    bucket_window = Window.partitionBy(key_col, "bucket").orderBy("value")
    bounds = (
        values.join(materialize(target_buckets), [key_col, "bucket"])
        .groupBy(key_col, "position", "bucket", "bucket_start", "value")
        .count()
        .withColumn(
            "start",
            F.col("bucket_start") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .groupBy(key_col, "position")
        .agg(
            F.max(F.when(F.col("start") <= lower_index, F.col("value"))).alias("lower"),
            F.max(F.when(F.col("start") <= upper_index, F.col("value"))).alias("upper"),
        )
    )
    quantile = F.col("lower") + (F.col("upper") - F.col("lower")) * (
        F.col("position") - lower_index
    )
    return bounds.select(key_col, quantile.alias("quantile"))


def histogram_quantile(
    histogram: DataFrame, key_col: str, value_col: str, probability: float
) -> DataFrame:
    """Compute a quantile like `exact_quantile`, from a `frequency` histogram of low-cardinality item counts."""
    return histogram.groupBy(key_col).agg(
        F.percentile(value_col, probability, F.col("frequency")).alias("quantile")
    )


def approx_family_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50 and p99.9 of units and p95 of promotion breadth per family, in a single pass using sketches."""
    breadth = F.when(F.col("onpromotion") > 0, F.col("onpromotion").cast("double"))
    estimates = sales.groupBy("family").agg(
        F.count("units").alias("rows"),
        F.count(breadth).alias("promoted_rows"),
        F.percentile_approx("units", [0.5, 0.999], SKETCH_ACCURACY).alias("units"),
        F.percentile_approx(breadth, 0.95, SKETCH_ACCURACY).alias("breadth"),
    )
    statistics = [
        {
            "statistic": "units_p50",
            "value_count": F.col("rows"),
            "estimate": F.get("units", 0),
        },
        {
            "statistic": "units_p999",
            "value_count": F.col("rows"),
            "estimate": F.get("units", 1),
        },
        {
            "statistic": "breadth_p95",
            "value_count": F.col("promoted_rows"),
            "estimate": F.col("breadth"),
        },
    ]
    return estimates.select("family", explode_records(statistics)).filter(
        F.col("value_count") > 0
    )
