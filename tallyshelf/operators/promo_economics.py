"""Promotion profitability: promotion margin versus a baseline of expected units sold at list price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.ratios import percent_change, ratio, weighted_mean
from tallyshelf.operators.frames import scalar_aggregate
from tallyshelf.operators.ordering import number_few_rows
from tallyshelf.operators.sensitivity import break_even_ratio

# Prices are weighted by units. This floor keeps average prices defined for families with zero sales.
MINIMUM_WEIGHT = 1e-9
SHORTLIST_SIZE = 5


def promo_economics(priced_promotions: DataFrame) -> DataFrame:
    """Compute promotion and baseline margins, markdown ROI and break-even uplift per family.

    `priced_promotions` holds the matched promotion days with prices applied.
    """
    weight = F.greatest("units", F.lit(MINIMUM_WEIGHT))
    family_totals = priced_promotions.groupBy("family").agg(
        F.count("*").alias("promo_days"),
        F.sum("units").alias("observed_units_on_promo"),
        F.sum("expected_units").alias("expected_units_observational"),
        weighted_mean("list_price_sim", weight).alias("avg_list_price_sim"),
        weighted_mean("net_price_sim", weight).alias("avg_promo_price_sim"),
        weighted_mean("unit_cost_sim", weight).alias("avg_unit_cost_sim"),
    )
    observed = F.col("observed_units_on_promo")
    expected = F.col("expected_units_observational")
    list_price = F.col("avg_list_price_sim")
    promo_price = F.col("avg_promo_price_sim")
    cost = F.col("avg_unit_cost_sim")
    promo_margin = observed * (promo_price - cost)
    baseline_margin = expected * (list_price - cost)
    markdown = observed * (list_price - promo_price)
    margin_rate = ratio(list_price - cost, list_price)
    discount_depth = 1 - ratio(promo_price, list_price)
    break_even_uplift = (break_even_ratio(margin_rate, -discount_depth) - 1) * 100
    uplift = percent_change(observed, expected)
    return family_totals.withColumns(
        {
            "gm_promotion_scenario_sim": promo_margin,
            "gm_baseline_scenario_sim": baseline_margin,
            "incremental_gross_margin_sim": promo_margin - baseline_margin,
            "markdown_investment_sim": markdown,
            "promo_roi_sim": ratio(promo_margin - baseline_margin, markdown),
            "list_margin_rate_sim": margin_rate,
            "discount_depth_pct_sim": discount_depth * 100,
            "break_even_uplift_pct_sim": break_even_uplift,
            "estimated_observational_uplift_pct": uplift,
            "uplift_gap_vs_break_even_pct_points": uplift - break_even_uplift,
        }
    )


def rank_by_break_even_gap(economics: DataFrame) -> DataFrame:
    """Rank families by uplift over break-even, shortlisting the best five that exceed it and worst five that do not."""
    gaps = economics.select(
        "family",
        "discount_depth_pct_sim",
        "break_even_uplift_pct_sim",
        "estimated_observational_uplift_pct",
        F.col("uplift_gap_vs_break_even_pct_points").alias("uplift_gap"),
    )
    gaps = gaps.dropna(subset="uplift_gap").withColumn(
        "cleared", F.col("uplift_gap") > 0
    )
    ranked = number_few_rows(gaps, [F.desc("uplift_gap"), "family"])

    is_profitable = F.col("cleared")
    rank = F.col("position")
    family_count = F.col("group_size")
    profitable_count = scalar_aggregate(gaps, F.count_if(is_profitable))
    shortlist_rank = F.when(is_profitable, rank).otherwise(family_count - rank + 1)
    return ranked.select(
        *gaps.columns,
        rank.alias("gap_rank"),
        F.when(is_profitable, profitable_count)
        .otherwise(family_count - profitable_count)
        .alias("families_on_side"),
        (shortlist_rank <= SHORTLIST_SIZE).alias("is_shortlisted"),
    )
