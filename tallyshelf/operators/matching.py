"""Estimate a series' baseline sales without promotion as the median of comparable unpromoted days.

All comparisons are within a series, so the rows are shuffled once, by series. The five match levels,
the placebo sampling and the placebo matching all run as window functions over that partitioning.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyshelf.functions.bitsets import bitset_agg
from tallyshelf.functions.calendar import CALENDAR_FEATURES
from tallyshelf.functions.draws import sampling_digest
from tallyshelf.functions.quantities import exact_sum_columns, sum_or_zero
from tallyshelf.keys import SERIES_KEY, SERIES_DAY_KEY, STORE_DAY_KEY
from tallyshelf.operators.series import by_series
from tallyshelf.sources.scratch import materialize

NO_MATCH_LEVEL = "none"
SALES_COLUMNS = ["id", *SERIES_DAY_KEY, "units", "onpromotion"]


class MatchLevel(NamedTuple):
    """A matching rule: the calendar features to match on and the minimum number of control days."""

    name: str
    shared: tuple[str, ...]
    support: int


# Ordered from strictest to loosest.
MATCH_LEVELS = (
    MatchLevel("L1", ("day_of_week", "quarter", "year", "month"), 3),
    MatchLevel("L2", ("day_of_week", "quarter", "year"), 8),
    MatchLevel("L3", ("day_of_week", "month"), 8),
    MatchLevel("L4", ("day_of_week",), 8),
    MatchLevel("L5", (), 8),
)
PLACEBO_CELL_KEY = ("day_of_week", "month")

# Encode the calendar features as one numeric sort key. Days that match up to and including a feature are within half its
# multiplier of each other; all others are farther apart. Match levels then become range frames of one single-pass window.
_SORT_KEY_MULTIPLIERS = {
    "day_of_week": 10**12,
    "quarter": 10**10,
    "year": 100,
    "month": 1,
}
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def excluded_store_days(sales: DataFrame) -> DataFrame:
    """Return store-days that do not represent normal trading: holidays and closures (no positive net sales)."""
    store_days = sales.groupBy(*STORE_DAY_KEY, "is_holiday").agg(
        *exact_sum_columns("units"), F.count("*").alias("rows")
    )
    return materialize(
        store_days.filter(F.col("is_holiday") | (F.col("units") <= 0)).drop("units")
    )


def count_exclusions(exclusions: DataFrame) -> DataFrame:
    """Return a single row counting the sales rows excluded as holidays and as non-holiday closures."""
    return exclusions.agg(
        sum_or_zero(F.when(F.col("is_holiday"), F.col("rows"))).alias("holiday_rows"),
        sum_or_zero(F.when(~F.col("is_holiday"), F.col("rows"))).alias("closure_rows"),
    )


def _anti_join_store_days(sales: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join on store and day, using a lookup with one row per store and its excluded days as bitsets.

    The lookup stays small enough to broadcast at scales where one row per store-day would force a shuffle of the sales.
    """
    epoch_day = F.unix_date("sale_date")
    word_index = F.shiftright(epoch_day, 6)
    bit_index = epoch_day.bitwiseAND(63)
    store_bitsets = (
        exclusions.dropna(subset=STORE_DAY_KEY)
        .groupBy("store_nbr", word_index.alias("span"))
        .agg(bitset_agg(bit_index).alias("days"))
        .groupBy(F.col("store_nbr").alias("excluded_store"))
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("span", "days")))
            ).alias("excluded_days")
        )
    )
    is_excluded = (
        F.bit_get(F.try_element_at("excluded_days", word_index), bit_index) == 1
    )
    return sales.join(
        materialize(store_bitsets),
        (F.col("store_nbr") == F.col("excluded_store")) & is_excluded,
        "left_anti",
    )


def _calendar_feature(name: str) -> Column:
    return CALENDAR_FEATURES[name]("sale_date").cast("long")


def _with_cell_key(days: DataFrame) -> DataFrame:
    """Add `cell`: the series hash in the high bits and the PLACEBO_CELL_KEY features in the low byte.

    Sorting is faster when the first key resolves most comparisons. Windows still include the series key, as hashes can collide.
    """
    weekday, month = map(_calendar_feature, PLACEBO_CELL_KEY)
    return days.withColumn(
        "cell", F.shiftleft(F.hash(*SERIES_KEY).cast("long"), 8) + weekday * 16 + month
    )


def _calendar_cell_window() -> WindowSpec:
    return Window.partitionBy("cell", *SERIES_KEY)


def _with_placebo_flag(days: DataFrame) -> DataFrame:
    """Flag one unpromoted day as a placebo per promoted day in each calendar cell, up to the number available."""
    is_promoted = F.col("is_promoted")
    sampling_window = _calendar_cell_window().orderBy(is_promoted, "digest", "id")
    ranked = days.withColumn(
        "digest", F.when(~is_promoted, sampling_digest("id"))
    ).withColumns(
        {
            "place": F.row_number().over(sampling_window),
            "needed": F.count_if(is_promoted).over(
                sampling_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            "available": F.count_if(~is_promoted).over(
                sampling_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
        }
    )
    return ranked.withColumn(
        "is_placebo", ~is_promoted & (F.col("place") <= F.col("needed"))
    )


def _comparable_days_window(level: MatchLevel) -> WindowSpec:
    if level.shared == PLACEBO_CELL_KEY:
        return _calendar_cell_window()
    series_window = Window.partitionBy("series_hash", *SERIES_KEY).orderBy("position")
    if not level.shared:
        return series_window.rowsBetween(*_UNBOUNDED_FRAME)
    half_width = _SORT_KEY_MULTIPLIERS[level.shared[-1]] // 2
    return series_window.rangeBetween(-half_width, half_width)


def _baseline_median_columns(levels: list[MatchLevel]) -> dict[str, Column]:
    """Build the medians of the real and placebo control pools at each level, null below the minimum sample size."""
    medians = {}
    for level in levels:
        match_window = _comparable_days_window(level)
        for pool_type in ("real", "placebo"):
            has_min_samples = (
                F.count(f"{pool_type}_pool").over(match_window) >= level.support
            )
            medians[f"{pool_type}_{level.name}"] = F.when(
                has_min_samples,
                F.percentile(f"{pool_type}_pool", 0.5).over(match_window),
            )
    return medians


def build_matched_panel(sales: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the sales rows outside the excluded store-days with their baselines. Spark prunes unused baselines.

    The added columns are:
        is_promoted: whether the row is promoted. Unpromoted rows form the control pool.
        expected_units, baseline_level: the control median at the first level with enough days, and that level.
        is_placebo, needed, available: whether the row is a placebo day, and its cell's promoted and unpromoted counts.
        placebo_expected_units: same as expected_units, with placebo days removed from the control pool.
    """
    panel = (
        _anti_join_store_days(sales.select(*SALES_COLUMNS), exclusions)
        .transform(by_series, sales.count())
        .withColumn("is_promoted", F.col("onpromotion") > 0)
        .transform(_with_cell_key)
        .transform(_with_placebo_flag)
        .withColumn("real_pool", F.when(~F.col("is_promoted"), F.col("units")))
        .withColumn("placebo_pool", F.when(~F.col("is_placebo"), F.col("real_pool")))
        # The level that matches on PLACEBO_CELL_KEY reuses the placebo sampling sort; the other four share a second sort.
        .withColumns(
            _baseline_median_columns(
                [level for level in MATCH_LEVELS if level.shared == PLACEBO_CELL_KEY]
            )
        )
        .withColumn("series_hash", F.shiftright("cell", 8))
        .withColumn(
            "position",
            sum(
                _calendar_feature(name) * multiplier
                for name, multiplier in _SORT_KEY_MULTIPLIERS.items()
            ),
        )
        .withColumns(
            _baseline_median_columns(
                [level for level in MATCH_LEVELS if level.shared != PLACEBO_CELL_KEY]
            )
        )
    )
    level_names = (
        F.when(F.isnotnull(f"real_{level.name}"), level.name) for level in MATCH_LEVELS
    )
    return panel.select(
        *SALES_COLUMNS,
        "is_promoted",
        F.coalesce(*(f"real_{level.name}" for level in MATCH_LEVELS)).alias(
            "expected_units"
        ),
        F.coalesce(*level_names, F.lit(NO_MATCH_LEVEL)).alias("baseline_level"),
        "is_placebo",
        "needed",
        "available",
        F.coalesce(*(f"placebo_{level.name}" for level in MATCH_LEVELS)).alias(
            "placebo_expected_units"
        ),
    )


def filter_promotion_and_placebo_days(panel: DataFrame) -> DataFrame:
    """Filter the panel to promoted and placebo days, the only rows most analyses need."""
    return panel.filter(F.col("is_promoted") | F.col("is_placebo")).drop(
        "id", "needed", "available"
    )


def select_promoted_days(panel: DataFrame) -> DataFrame:
    """Return the promoted rows with their expected units and match level."""
    return panel.filter("is_promoted").select(
        *SALES_COLUMNS, "expected_units", "baseline_level"
    )


def placebo_days(panel: DataFrame) -> DataFrame:
    """Return each placebo day with the promoted and unpromoted day counts of its cell."""
    return panel.filter("is_placebo").select(
        "id", *SERIES_DAY_KEY, "units", "needed", "available"
    )
