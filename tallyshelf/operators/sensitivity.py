"""Price sensitivity analysis. Break-even volumes are derived arithmetically; elasticities are assumed, not estimated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.ratios import percent_change, ratio, round_rate

PRICE_STEPS_PCT = (-20, -15, -10, -5, -2, 2, 5, 10, 15, 20)
ELASTICITIES = (-1.0, -1.5, -2.0)
CENTRAL_ELASTICITY = -1.5
FEASIBLE = "feasible"

REGRESSION_WARNING = "Not an elasticity estimate: the modelled price follows promotion breadth, which itself moves with demand."


def break_even_ratio(margin_rate: Column, price_change: Column) -> Column:
    """Return the volume multiplier that preserves gross margin after a price change, or null if no margin remains."""
    return F.when(
        round_rate(margin_rate + price_change) > 0,
        ratio(margin_rate, margin_rate + price_change),
    )


def _price_change_fraction() -> Column:
    return F.col("price_change_pct") / 100


def _filter_with_sales(pricing: DataFrame) -> DataFrame:
    return pricing.filter(
        (F.col("fulfilled_units_sim") > 0) & (F.col("revenue_sim") > 0)
    )


def _expand_price_steps(df: DataFrame, steps_pct: Sequence[int]) -> DataFrame:
    """Explode each row by price step and add the break-even volume. Requires a `margin_rate_sim` column."""
    volume_ratio = break_even_ratio(F.col("margin_rate_sim"), _price_change_fraction())
    return df.withColumn(
        "price_change_pct", F.explode(F.lit(list(steps_pct)))
    ).withColumns(
        {
            "break_even_volume_ratio_sim": volume_ratio,
            "break_even_volume_change_pct_sim": (volume_ratio - 1) * 100,
            "feasibility_flag": F.when(volume_ratio.isNotNull(), FEASIBLE).otherwise(
                "margin_cannot_be_restored"
            ),
        }
    )


def build_break_even_grid(
    pricing: DataFrame, steps_pct: Sequence[int] = PRICE_STEPS_PCT
) -> DataFrame:
    """Build one row per price step for each family with sales. Infeasible steps are flagged, not dropped."""
    baselines = _filter_with_sales(pricing).select(
        "family",
        F.col("fulfilled_units_sim").alias("baseline_units_sim"),
        F.col("revenue_sim").alias("baseline_revenue_sim"),
        F.col("gross_margin_sim").alias("baseline_margin_sim"),
        ratio("gross_margin_sim", "revenue_sim").alias("margin_rate_sim"),
        "avg_net_price_sim",
        "avg_unit_cost_sim",
    )
    new_price = F.col("avg_net_price_sim") * (1 + _price_change_fraction())
    below_cost = (
        round_rate(ratio(new_price - F.col("avg_unit_cost_sim"), "avg_net_price_sim"))
        <= 0
    )
    return _expand_price_steps(baselines, steps_pct).withColumns(
        {"new_price_sim": new_price, "below_cost_flag": below_cost}
    )


def compute_chain_break_even(
    pricing: DataFrame, steps_pct: Sequence[int] = PRICE_STEPS_PCT
) -> DataFrame:
    """Compute the break-even volume per price step at the combined margin rate of all families with sales."""
    chain_margin = _filter_with_sales(pricing).agg(
        ratio(F.sum("gross_margin_sim"), F.sum("revenue_sim")).alias("margin_rate_sim")
    )
    steps = _expand_price_steps(chain_margin.dropna(), steps_pct)
    return steps.select("price_change_pct", *steps.drop("price_change_pct").columns)


def build_elasticity_grid(
    grid: DataFrame, elasticities: Sequence[float] = ELASTICITIES
) -> DataFrame:
    """Project volume, revenue and margin for each row of the break-even grid under constant elasticities."""
    elasticity = F.col("elasticity_assumption")
    volume_ratio = F.pow(1 + _price_change_fraction(), elasticity)
    units = F.col("baseline_units_sim") * volume_ratio
    revenue = units * F.col("new_price_sim")
    cogs = units * F.col("avg_unit_cost_sim")
    # A single pow() gives exactly 0 at an elasticity of -1. Division would leave floating-point error of either sign.
    revenue_change = (F.pow(1 + _price_change_fraction(), 1 + elasticity) - 1) * 100
    margin_change = percent_change(revenue - cogs, "baseline_margin_sim")
    return grid.withColumn(
        "elasticity_assumption", F.explode(F.lit(list(elasticities)))
    ).select(
        "family",
        "price_change_pct",
        "elasticity_assumption",
        "new_price_sim",
        volume_ratio.alias("volume_ratio_sim"),
        units.alias("new_units_sim"),
        revenue.alias("new_revenue_sim"),
        cogs.alias("new_cogs_sim"),
        (revenue - cogs).alias("new_margin_sim"),
        revenue_change.alias("revenue_change_vs_baseline_pct"),
        margin_change.alias("margin_change_vs_baseline_pct"),
        "below_cost_flag",
        F.coalesce((revenue_change < 0) & (margin_change > 0), F.lit(False)).alias(
            "trades_revenue_for_margin"
        ),
    )


def find_revenue_margin_tradeoffs(
    elasticity_grid: DataFrame,
    step_pct: int = 5,
    elasticity: float = CENTRAL_ELASTICITY,
) -> DataFrame:
    """Return the families for which a price increase would lower revenue but raise margin."""
    in_scenario = (F.col("price_change_pct") == step_pct) & (
        F.col("elasticity_assumption") == elasticity
    )
    tradeoffs = elasticity_grid.filter(in_scenario & F.col("trades_revenue_for_margin"))
    return tradeoffs.select(
        "family", "revenue_change_vs_baseline_pct", "margin_change_vs_baseline_pct"
    )


def find_discount_extremes(
    grid: DataFrame, step_pct: int = -10, top_n: int = 3
) -> DataFrame:
    """Return a discount's break-even volume change for the families with the lowest and highest margin rates."""
    rate = F.col("margin_rate_sim")
    sort_key = F.when(F.col("margin_end") == "thinnest", rate).otherwise(-rate)
    rank_window = Window.partitionBy("margin_end").orderBy(
        round_rate(sort_key), "family"
    )
    return (
        grid.filter(F.col("price_change_pct") == step_pct)
        .withColumn("margin_end", F.explode(F.lit(["thinnest", "widest"])))
        .withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= top_n)
        .select(
            "margin_end",
            "list_position",
            "family",
            rate,
            "break_even_volume_change_pct_sim",
            "feasibility_flag",
        )
    )


def fit_price_volume_regression(priced_sales: DataFrame) -> DataFrame:
    """Fit an OLS regression of log units on log price per family, as a diagnostic for the price rules."""
    log_units = F.log("units")
    log_price = F.log("net_price_sim")
    # Detect constant values with min and max, because floating-point error makes their computed variance non-zero.
    prices_vary = F.min("net_price_sim") < F.max("net_price_sim")
    units_vary = F.min("units") < F.max("units")
    slope = F.when(units_vary, F.regr_slope(log_units, log_price)).otherwise(0.0)
    r_squared = ratio(
        F.covar_pop(log_units, log_price) ** 2,
        F.var_pop(log_units) * F.var_pop(log_price),
    )
    return (
        priced_sales.filter((F.col("units") > 0) & (F.col("net_price_sim") > 0))
        .groupBy("family")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(prices_vary, slope).alias("log_log_slope"),
            F.when(prices_vary & units_vary, r_squared).alias("r_squared"),
            F.lit(REGRESSION_WARNING).alias("interpretation_warning"),
        )
    )
