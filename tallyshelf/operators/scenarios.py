"""What-if analysis of three commercial scenarios against the baseline. The results are not forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.quantities import snap_to_zero, sum_columns
from tallyshelf.functions.ratios import clip, percent, ratio, weighted_mean, round_rate
from tallyshelf.operators.frames import scalar_aggregate, explode_records, union_all
from tallyshelf.operators.sensitivity import CENTRAL_ELASTICITY, ELASTICITIES

BASELINE_SCENARIO = "S0_baseline"

# Margin protection: reduce the discount by this fraction for low-margin families.
DISCOUNT_CUT = 0.5
# Availability first: families at or above this stockout rate quantile switch to their more reliable supplier.
STOCKOUT_QUANTILE = 0.75
# Growth promotion: price change applied to families whose uplift exceeds break-even.
GROWTH_PRICE_CHANGE_PCT = -5.0

SCENARIO_DESCRIPTIONS = {
    BASELINE_SCENARIO: "The current policy: no lever is moved for any family.",
    "S1_margin_protection": f"Take {DISCOUNT_CUT:.0%} off the discount of the families with a margin below the median.",
    "S2_availability_first": "Buy from the more reliable supplier for the families whose stockout rate is at or above "
    f"the {STOCKOUT_QUANTILE} quantile.",
    "S3_growth_promotion": f"Cut the price by {-GROWTH_PRICE_CHANGE_PCT:g}% for the families whose estimated uplift "
    "clears break-even.",
}

# Percentage changes within this tolerance of zero are treated as floating-point noise.
CHANGE_TOLERANCE = 1e-9

_DEFAULT_LEVERS = {"price_change_pct": 0.0, "cost_factor": 1.0, "shortfall_factor": 1.0}
_COMPARISON_METRICS = [
    "revenue",
    "gross_margin",
    "markdown_value",
    "procurement_spend",
    "avg_inventory_value",
]


def _select_reliable_suppliers(sourcing: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Select each family's supplier with the lower late rate and compare its terms with the primary supplier's."""
    terms = F.struct("supplier_id", "late_rate", "in_full_rate", "price_factor")
    for role in ("primary", "secondary"):
        role_terms = suppliers.select(
            F.col("supplier_id").alias(f"{role}_supplier_id"), terms.alias(role)
        )
        sourcing = sourcing.join(role_terms, f"{role}_supplier_id")
    primary = F.col("primary")
    secondary = F.col("secondary")
    reliable = F.when(secondary.late_rate < primary.late_rate, secondary).otherwise(
        primary
    )
    return sourcing.select(
        "family",
        reliable.supplier_id.alias("reliable_supplier_id"),
        F.coalesce(
            ratio(reliable.price_factor, primary.price_factor), F.lit(1.0)
        ).alias("reliable_price_uplift"),
        reliable.in_full_rate.alias("reliable_in_full"),
        primary.in_full_rate.alias("current_in_full"),
    )


def scenario_baseline(
    *,
    pricing: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    economics: DataFrame,
    sourcing: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """Build baseline metrics for each family that has sales, purchase orders and suppliers."""
    sales_metrics = pricing.filter(
        F.least("fulfilled_units_sim", "revenue_sim", "list_revenue_sim") > 0
    ).select(
        "family",
        "observed_units",
        F.col("avg_net_price_sim").alias("net_price"),
        F.col("avg_list_price_sim").alias("list_price"),
        F.col("avg_unit_cost_sim").alias("unit_cost"),
        F.col("markdown_pct_sim").alias("discount_pct"),
        ratio("gross_margin_sim", "revenue_sim").alias("margin_rate"),
    )
    inventory_metrics = inventory.select(
        "family",
        ratio("unfulfilled_units", "observed_units").alias("shortfall_rate"),
        "avg_inventory_value",
        F.col("simulated_oos_day_rate_pct").alias("oos_day_rate_pct"),
    )
    uplift_gaps = economics.select(
        "family", F.col("uplift_gap_vs_break_even_pct_points").alias("uplift_gap")
    )
    return (
        sales_metrics.join(inventory_metrics, "family")
        .join(orders.groupBy("family").agg(*sum_columns("po_value")), "family")
        .join(uplift_gaps, "family", "left")
        .join(_select_reliable_suppliers(sourcing, suppliers), "family")
    )


def _with_levers(baseline: DataFrame) -> DataFrame:
    """Explode each family into one row per scenario, with its price, cost and shortfall adjustments."""

    def build_scenario(
        name: str, condition: Column, **levers: Column | float
    ) -> dict[str, Column | float | str]:
        overrides = {
            lever: F.when(condition, value).otherwise(_DEFAULT_LEVERS[lever])
            for lever, value in levers.items()
        }
        return {"scenario": name, **_DEFAULT_LEVERS, **overrides}

    discount = F.col("discount_pct")
    short_delivery_ratio = ratio(
        1 - F.col("reliable_in_full"), 1 - F.col("current_in_full")
    )
    scenarios = [
        build_scenario(BASELINE_SCENARIO, F.lit(True)),
        build_scenario(
            "S1_margin_protection",
            round_rate(F.col("margin_rate") - F.col("median_margin_rate")) < 0,
            price_change_pct=percent(DISCOUNT_CUT * discount, 100 - discount),
        ),
        build_scenario(
            "S2_availability_first",
            F.col("oos_day_rate_pct") >= F.col("high_oos_day_rate_pct"),
            cost_factor=F.col("reliable_price_uplift"),
            shortfall_factor=F.coalesce(
                clip(short_delivery_ratio, 0.0, 1.0), F.lit(1.0)
            ),
        ),
        build_scenario(
            "S3_growth_promotion",
            F.col("uplift_gap") > 0,
            price_change_pct=GROWTH_PRICE_CHANGE_PCT,
        ),
    ]
    thresholds = {
        "median_margin_rate": scalar_aggregate(baseline, F.median("margin_rate")),
        "high_oos_day_rate_pct": scalar_aggregate(
            baseline, F.percentile("oos_day_rate_pct", STOCKOUT_QUANTILE)
        ),
    }
    return baseline.withColumns(thresholds).select(
        explode_records(scenarios), *baseline.columns
    )


def compute_scenario_levers(baseline: DataFrame) -> DataFrame:
    """Return the price, cost and shortfall adjustments for each scenario and family."""
    return _with_levers(baseline).select("scenario", "family", *_DEFAULT_LEVERS)


def score_scenarios(
    baseline: DataFrame, elasticity: float = CENTRAL_ELASTICITY
) -> DataFrame:
    """Compute metrics for each scenario and family, assuming a constant price elasticity of demand."""
    price_factor = 1 + F.col("price_change_pct") / 100
    volume_factor = F.pow(price_factor, elasticity)
    fill_rate = 1 - F.col("shortfall_rate") * F.col("shortfall_factor")
    demand = F.col("observed_units") * volume_factor
    fulfilled = demand * fill_rate
    price = F.col("net_price") * price_factor
    cost = F.col("unit_cost") * F.col("cost_factor")
    return _with_levers(baseline).select(
        "scenario",
        "family",
        "price_change_pct",
        demand.alias("demand_units_sim"),
        fulfilled.alias("fulfilled_units_sim"),
        price.alias("net_price_sim"),
        cost.alias("unit_cost_sim"),
        (fulfilled * price).alias("revenue_sim"),
        (fulfilled * cost).alias("cogs_sim"),
        (fulfilled * price - fulfilled * cost).alias("gross_margin_sim"),
        (fulfilled * (F.col("list_price") - price)).alias("markdown_value_sim"),
        (F.col("po_value") * volume_factor * F.col("cost_factor")).alias(
            "procurement_spend_sim"
        ),
        (F.col("avg_inventory_value") * volume_factor).alias("avg_inventory_value_sim"),
        (fill_rate * 100).alias("demand_fulfillment_rate_pct_sim"),
        (F.col("oos_day_rate_pct") * F.col("shortfall_factor")).alias(
            "simulated_oos_day_rate_pct"
        ),
    )


def scenario_summary(scores: DataFrame, levers: DataFrame) -> DataFrame:
    """Aggregate totals, rates and percentage changes from the baseline per scenario.

    Differences are computed per family and then summed. Floating-point sums depend on the order of addition,
    so subtracting totals would report noise even where a scenario changes nothing.
    """
    baseline_scores = scores.filter(F.col("scenario") == BASELINE_SCENARIO).select(
        "family",
        *(
            F.col(f"{name}_sim").alias(f"current_{name}")
            for name in _COMPARISON_METRICS
        ),
    )
    is_affected = (F.col("price_change_pct") != 0) | (F.col("cost_factor") != 1)
    changes = [
        _pct_change_from_baseline(name).alias(f"{name}_change_vs_baseline_pct")
        for name in _COMPARISON_METRICS
    ]
    return (
        scores.join(
            levers.select("scenario", "family", is_affected.alias("touched")),
            ["scenario", "family"],
        )
        .join(baseline_scores, "family")
        .groupBy("scenario")
        .agg(
            *sum_columns(
                *(f"{name}_sim" for name in _COMPARISON_METRICS),
                "fulfilled_units_sim",
                "demand_units_sim",
            ),
            percent(F.sum("gross_margin_sim"), F.sum("revenue_sim")).alias(
                "gross_margin_pct_sim"
            ),
            percent(F.sum("fulfilled_units_sim"), F.sum("demand_units_sim")).alias(
                "demand_fulfillment_rate_pct_sim"
            ),
            weighted_mean("simulated_oos_day_rate_pct", "demand_units_sim").alias(
                "oos_day_rate_pct_sim"
            ),
            F.count_if("touched").alias("families_touched"),
            *changes,
        )
    )


def score_scenarios_by_elasticity(baseline: DataFrame) -> DataFrame:
    """Score scenarios for each value in `ELASTICITIES`, adding the assumed elasticity and scenario description."""
    description = F.coalesce(
        *(
            F.when(F.col("scenario") == name, text)
            for name, text in SCENARIO_DESCRIPTIONS.items()
        )
    )
    score_dfs = (
        score_scenarios(baseline, e).withColumn("elasticity_assumption", F.lit(e))
        for e in ELASTICITIES
    )
    return union_all(score_dfs).withColumn("scenario_description", description)


def build_assumption_report(scores: DataFrame) -> DataFrame:
    """Aggregate totals per scenario and elasticity, flagging scenarios that raise margin only at some elasticities."""
    metrics = ["revenue", "gross_margin"]
    family_window = Window.partitionBy("elasticity_assumption", "family")
    baseline_cols = {
        f"current_{name}": F.max(
            F.when(F.col("scenario") == BASELINE_SCENARIO, F.col(f"{name}_sim"))
        ).over(family_window)
        for name in metrics
    }
    changes = (
        snap_to_zero(_pct_change_from_baseline(name), CHANGE_TOLERANCE).alias(
            f"{name}_change_vs_baseline_pct"
        )
        for name in metrics
    )
    scenario_window = Window.partitionBy("scenario")
    flag_bounds = F.min("raises_margin").over(scenario_window), F.max(
        "raises_margin"
    ).over(scenario_window)
    return (
        scores.withColumns(baseline_cols)
        .groupBy("scenario", "elasticity_assumption", "scenario_description")
        .agg(*sum_columns(*(f"{name}_sim" for name in _COMPARISON_METRICS)), *changes)
        .withColumn(
            "raises_margin",
            F.coalesce(F.col("gross_margin_change_vs_baseline_pct") > 0, F.lit(False)),
        )
        .withColumn("depends_on_assumption", flag_bounds[0] != flag_bounds[1])
    )


def _pct_change_from_baseline(metric: str) -> Column:
    """Return an aggregate expression for the percentage change of a metric's total from the baseline."""
    return percent(
        F.sum(F.col(f"{metric}_sim") - F.col(f"current_{metric}")),
        F.sum(f"current_{metric}"),
    )
