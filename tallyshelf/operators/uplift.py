"""Promotion uplift estimates and diagnostics, computed from the matched panel.

The estimates are associations, not causal effects. Each is a ratio of sums, because a mean of daily ratios would
be dominated by the days with the smallest baselines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.calendar import month_start
from tallyshelf.functions.quantities import sum_columns
from tallyshelf.functions.ratios import percent, percent_change, percent_true, ratio
from tallyshelf.keys import SERIES_DAY_KEY, STORE_DAY_KEY
from tallyshelf.operators.frames import (
    ALL,
    scalar_aggregate,
    explode_records,
    union_all,
)
from tallyshelf.operators.matching import MATCH_LEVELS
from tallyshelf.operators.ordering import number_rows
from tallyshelf.sources.scratch import materialize

DECILES = 10
# Tie-breakers for assigning deciles to days with the same promotion breadth.
DAY_ORDER = ["sale_date", "store_nbr"]

PLACEBO_WARNING = (
    "The placebo tests the method on days without a promotion. It is not a lower bound of the effect, "
    "and must not be subtracted from the real uplift."
)


def is_matched_promotion() -> Column:
    """Return whether a row is a promoted day with a matched baseline."""
    return F.col("is_promoted") & F.isnotnull("expected_units")


def is_matched_placebo() -> Column:
    """Return whether a row is a placebo day with a matched baseline."""
    return F.col("is_placebo") & F.isnotnull("placebo_expected_units")


def select_matched_promotions(panel: DataFrame) -> DataFrame:
    """Select the promoted days that have expected units. Unmatched days are dropped, never imputed."""
    return panel.filter(is_matched_promotion()).select(
        *SERIES_DAY_KEY, "units", "onpromotion", "expected_units"
    )


def _total(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)))


def compute_family_uplift(panel: DataFrame) -> DataFrame:
    """Compute uplift per family, with matched and excluded day counts and the share matched at each level."""
    is_matched = is_matched_promotion()
    observed = _total("units", is_matched)
    expected = F.sum("expected_units")
    level_shares = [
        percent_true(F.col("baseline_level") == level.name).alias(
            f"baseline_{level.name.lower()}_share_pct"
        )
        for level in MATCH_LEVELS
    ]
    return (
        panel.filter("is_promoted")
        .groupBy("family")
        .agg(
            F.count_if(is_matched).alias("promo_days"),
            F.count_if(~is_matched).alias("promo_days_excluded"),
            observed.alias("observed_units_on_promo"),
            expected.alias("expected_units_observational"),
            percent_change(observed, expected).alias(
                "estimated_observational_uplift_pct"
            ),
            *level_shares,
            # An exact median keeps one counter per distinct value, which is cheap for low-cardinality item counts.
            F.median("onpromotion").alias("median_promotion_breadth"),
        )
        .filter(F.col("promo_days") > 0)
    )


def _decile(position: Column) -> Column:
    """Return the decile of a 1-based position among `family_days` rows."""
    return F.greatest(
        F.ceil(ratio(DECILES * (position - 1), F.col("family_days") - 1)), F.lit(1)
    ).cast("int")


def compute_breadth_response(promotions: DataFrame) -> DataFrame:
    """Compute uplift by decile of promotion breadth (the number of promoted items) within each family.

    `promotions` is the materialized output of `select_matched_promotions`. Days with the same family, breadth and
    month form a contiguous group in sort order. Nearly all groups fall within one decile and are pre-aggregated.
    Only groups that span a decile boundary, at most nine per family, need row numbering.
    """
    group_key = ["family", "onpromotion", "month"]
    measures = ["days", "units", "expected_units"]
    days = promotions.withColumns(
        {"month": month_start("sale_date"), "days": F.lit(1).cast("long")}
    )
    family_window = Window.partitionBy("family")
    offset = F.col("days_before")
    position_columns = {
        "days_before": F.sum("days").over(family_window.orderBy("onpromotion", "month"))
        - F.col("days"),
        "family_days": F.sum("days").over(family_window),
    }
    groups = materialize(
        days.groupBy(*group_key)
        .agg(*sum_columns(*measures))
        .withColumns(position_columns)
    )
    spans_deciles = _decile(offset + 1) < _decile(offset + F.col("days"))
    boundary_groups = materialize(
        groups.filter(spans_deciles).select(
            F.struct(*group_key).alias("run"), *position_columns
        )
    )
    boundary_days = materialize(
        days.join(boundary_groups, F.struct(*group_key) == F.col("run")).drop("run")
    )
    parts = [
        groups.filter(~spans_deciles).withColumn("position", F.lit(1)),
        number_rows(boundary_days, DAY_ORDER, within=group_key),
    ]
    deciles = union_all(parts).groupBy(
        "family", _decile(offset + F.col("position")).alias("breadth_decile")
    )
    return deciles.agg(
        F.sum("days").alias("promo_days"),
        F.sum("units").alias("observed_units"),
        F.sum("expected_units").alias("expected_units_observational"),
        F.percentile("onpromotion", 0.5, F.col("days")).alias(
            "median_promotion_breadth"
        ),
        percent_change(F.sum("units"), F.sum("expected_units")).alias(
            "estimated_observational_uplift_pct"
        ),
    )


def run_placebo_test(panel: DataFrame) -> DataFrame:
    """Compare placebo and real uplift estimates per family. A placebo uplift far from 0 indicates bias."""
    is_real = is_matched_promotion()
    is_placebo = is_matched_placebo()
    family_totals = panel.groupBy("family").agg(
        F.count_if("is_promoted").alias("promoted"),
        F.count_if("is_placebo").alias("drawn"),
        F.count_if(is_real).alias("promo_days"),
        percent_change(
            _total("units", is_real), _total("expected_units", is_real)
        ).alias("real_estimated_uplift_pct"),
        F.count_if(is_placebo).alias("placebo_days"),
        _total("units", is_placebo).alias("placebo_observed_units"),
        _total("placebo_expected_units", is_placebo).alias("placebo_expected_units"),
    )
    family_totals = materialize(family_totals)
    return family_totals.filter(F.col("promo_days") > 0).select(
        "family",
        "real_estimated_uplift_pct",
        percent_change("placebo_observed_units", "placebo_expected_units").alias(
            "placebo_estimated_uplift_pct"
        ),
        "placebo_days",
        "placebo_observed_units",
        "placebo_expected_units",
        scalar_aggregate(
            family_totals, percent(F.sum("drawn"), F.sum("promoted"))
        ).alias("placebo_calendar_coverage_pct"),
    )


def with_unpromoted_totals(panel: DataFrame) -> DataFrame:
    """Add store-day totals of observed and expected units over matched unpromoted rows, or null if there are none.

    A store-month has at most one row per family and day, so large stores and families cause no skew. Partitioning
    by store-month also keeps a series' days together, where their similar values compress well in the shuffle.
    """
    is_matched_unpromoted = ~F.col("is_promoted") & F.isnotnull("expected_units")
    # Sorting is faster when the leading key resolves most comparisons.
    sort_prefix = F.shiftleft(F.col("store_nbr").cast("long"), 20).bitwiseXOR(
        F.unix_date("sale_date")
    )
    store_day_window = Window.partitionBy(sort_prefix, *STORE_DAY_KEY, "_month")
    totals = {
        "unpromoted_units": _total("units", is_matched_unpromoted).over(
            store_day_window
        ),
        "unpromoted_expected_units": _total(
            "expected_units", is_matched_unpromoted
        ).over(store_day_window),
    }
    partitioned = panel.withColumn("_month", month_start("sale_date")).repartition(
        "store_nbr", "_month"
    )
    return partitioned.withColumns(totals).drop("_month")


def compute_displacement(panel: DataFrame) -> DataFrame:
    """Compare observed and expected sales of a store's unpromoted families on each family's real and placebo days.

    `panel` must include the columns added by `with_unpromoted_totals`.
    """
    event_kind = F.when(is_matched_promotion(), "real").when(
        is_matched_placebo(), "placebo"
    )
    return (
        panel.withColumn("event_kind", event_kind)
        .dropna(subset=["event_kind", "unpromoted_units"])
        .groupBy("family", "event_kind")
        .agg(
            F.count("*").alias("events"),
            F.sum("unpromoted_units").alias("observed_units"),
            F.sum("unpromoted_expected_units").alias("expected_units"),
        )
        .withColumn(
            "displacement_pct", percent_change("observed_units", "expected_units")
        )
    )


def build_chain_summary(
    uplift: DataFrame, placebo: DataFrame, displacement: DataFrame, breadth: DataFrame
) -> DataFrame:
    """Aggregate the per-family uplift, placebo, displacement and breadth results into one chain-level row."""
    displacement_aggs, decile_aggs = [], []
    for kind in ("real", "placebo"):
        matches_kind = F.col("event_kind") == kind
        displacement_pct = percent_change(
            _total("observed_units", matches_kind),
            _total("expected_units", matches_kind),
        )
        displacement_aggs.append(displacement_pct.alias(f"displacement_{kind}_pct"))
    metrics = {
        "breadth": "median_promotion_breadth",
        "uplift_pct": "estimated_observational_uplift_pct",
    }
    for decile in (1, DECILES):
        for name, column in metrics.items():
            decile_value = F.when(F.col("breadth_decile") == decile, F.col(column))
            decile_aggs.append(F.median(decile_value).alias(f"decile{decile}_{name}"))

    real_uplift = percent_change(
        F.sum("observed_units_on_promo"), F.sum("expected_units_observational")
    )
    placebo_uplift = percent_change(
        F.sum("placebo_observed_units"), F.sum("placebo_expected_units")
    )
    return (
        uplift.agg(real_uplift.alias("uplift_pct"))
        .withColumns(
            {
                "placebo_uplift_pct": scalar_aggregate(placebo, placebo_uplift),
                "displacements": scalar_aggregate(
                    displacement, F.struct(*displacement_aggs)
                ),
                "extremes": scalar_aggregate(breadth, F.struct(*decile_aggs)),
            }
        )
        .select("uplift_pct", "placebo_uplift_pct", "displacements.*", "extremes.*")
    )


def build_diagnostics_report(
    uplift: DataFrame, placebo: DataFrame, displacement: DataFrame
) -> DataFrame:
    """Report real uplift, placebo uplift and displacement at family and chain level, with the underlying totals."""
    ratios = {
        "real_estimated_uplift_pct": (
            "observed_units_on_promo",
            "expected_units_observational",
        ),
        "placebo_estimated_uplift_pct": (
            "placebo_observed_units",
            "placebo_expected_units",
        ),
    }
    cross_family_aggs = []
    for kind in ("real", "placebo"):
        aliases = {
            column: f"cross_family_{column}_{kind}"
            for column in ("observed_units", "expected_units")
        }
        cross_family_aggs += [
            _total(column, F.col("event_kind") == kind).alias(name)
            for column, name in aliases.items()
        ]
        ratios[f"cross_family_displacement_{kind}_pct"] = tuple(aliases.values())
    measures = ["placebo_days", *(name for pair in ratios.values() for name in pair)]
    coverage_column = "placebo_calendar_coverage_pct"
    scopes = explode_records(
        [
            {"scope": "family", "family": F.col("family")},
            {"scope": "chain", "family": ALL},
        ]
    )
    return (
        uplift.join(placebo, "family")
        .join(displacement.groupBy("family").agg(*cross_family_aggs), "family", "left")
        .select(scopes, *measures, coverage_column)
        .groupBy("scope", "family")
        .agg(*sum_columns(*measures), F.max(coverage_column).alias(coverage_column))
        .withColumns({name: percent_change(*pair) for name, pair in ratios.items()})
        .withColumn("interpretation_warning", F.lit(PLACEBO_WARNING))
    )
