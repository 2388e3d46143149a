"""Data quality checks for each layer's invariants. Jobs run them before writing.

Each audit is a single aggregation that returns one row per check, with check_name, violations and passed.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.errors import AuditError
from tallyshelf.functions.quantities import QUANTITY_SCALE
from tallyshelf.functions.ratios import as_column, ratio
from tallyshelf.keys import SERIES_KEY, SERIES_DAY_KEY
from tallyshelf.operators.frames import explode_records
from tallyshelf.operators.ledger import QUANTITY_COLUMNS
from tallyshelf.operators.prices import DISCOUNT_RANGE, MINIMUM_DISCOUNT, PRICE_COLUMNS
from tallyshelf.operators.profitability import BRIDGE_EFFECTS
from tallyshelf.operators.purchasing import QUANTITY_TOLERANCE
from tallyshelf.operators.sensitivity import FEASIBLE

STOCK_TOLERANCE = 0.001
# Monetary amounts use a relative tolerance: an absolute one would fail large chains on rounding error alone.
RELATIVE_TOLERANCE = 1e-6
# Absolute tolerances for a single priced row.
REVENUE_TOLERANCE = 1.0
PRICE_TOLERANCE = 0.001
DISCOUNT_TOLERANCE = 1e-6


def relative_error(actual: Column | str, expected: Column | str) -> Column:
    """Return the absolute error divided by max(abs(expected), 1)."""
    return F.abs(as_column(actual) - as_column(expected)) / F.greatest(
        F.abs(expected), F.lit(1.0)
    )


def exceeds_tolerance(deviation: Column, tolerance: float) -> Column:
    """Return true if the deviation exceeds the tolerance or is null, so nulls cannot mask a violation."""
    return deviation.isNull() | (deviation > tolerance)


def _violation_indicator(rule: Column) -> Column:
    """Convert a boolean rule to a deviation: 1 if it is false, 0 if it is true or null."""
    return F.when(~rule, 1.0).otherwise(0.0)


def _require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise AuditError(f"the audit needs the columns {', '.join(missing)}")


def _run_audit(
    df: DataFrame,
    required_cols: Iterable[str],
    deviations: Mapping[str, Column],
    tolerance: float,
) -> DataFrame:
    _require_columns(df, required_cols)
    checks = explode_records(
        {
            "check_name": name,
            "violations": F.count_if(exceeds_tolerance(F.col(name), tolerance)),
            "max_deviation": F.coalesce(F.max(name), F.lit(0.0)),
        }
        for name in deviations
    )
    deviations_df = df.select(
        *(deviation.alias(name) for name, deviation in deviations.items())
    )
    return deviations_df.agg(checks).withColumn("passed", F.col("violations") == 0)


def require_passed(results: DataFrame, dataset_name: str) -> None:
    """Raise AuditError if any check failed. Audit results are small enough to collect."""
    failed_checks = results.filter(~F.col("passed")).drop("passed").collect()
    if failed_checks:
        details = "; ".join(
            ", ".join(f"{name} {value}" for name, value in row.asDict().items())
            for row in failed_checks
        )
        raise AuditError(f"{dataset_name} failed its audit: {details}")


def audit_ledger(ledger: DataFrame) -> DataFrame:
    """Check that the stock equations and daily carryover hold without any balancing adjustment."""
    observed, receipts, opening, available, fulfilled, unfulfilled, closing = map(
        F.col, QUANTITY_COLUMNS
    )
    previous_closing = F.coalesce(
        F.lag(closing).over(Window.partitionBy(*SERIES_KEY).orderBy("sale_date")),
        opening,
    )
    differences = {
        "available": available - opening - receipts,
        "closing": closing - available + fulfilled,
        "fulfilled": fulfilled - F.least(observed, available),
        "unfulfilled": unfulfilled - observed + fulfilled,
        "carry": opening - previous_closing,
        "negative_stock": F.least(closing, F.lit(0.0)),
        "negative_shortage": F.least(unfulfilled, F.lit(0.0)),
    }
    deviations = {
        name: F.rint(F.abs(difference) * QUANTITY_SCALE) / QUANTITY_SCALE
        for name, difference in differences.items()
    }
    return _run_audit(
        ledger, [*SERIES_DAY_KEY, *QUANTITY_COLUMNS], deviations, STOCK_TOLERANCE
    )


def audit_revenue_views(pricing: DataFrame) -> DataFrame:
    """Check that demand revenue equals fulfilled plus unfulfilled revenue and is at least fulfilled revenue."""
    required_cols = ["demand_revenue_sim", "revenue_sim", "unfulfilled_revenue_sim"]
    demand, revenue, unfulfilled = map(F.col, required_cols)
    deviations = {
        "views_add_up": relative_error(revenue + unfulfilled, demand),
        "revenue_within_demand": relative_error(F.greatest(revenue, demand), demand),
    }
    return _run_audit(pricing, required_cols, deviations, RELATIVE_TOLERANCE)


def sum_bridge_effects() -> Column:
    """Sum the volume, price and cost effects of a margin bridge row. The result is null if any effect is null."""
    volume, price, cost = map(F.col, BRIDGE_EFFECTS)
    return volume + price + cost


def audit_bridge(bridge: DataFrame) -> DataFrame:
    """Check that the effects sum to the margin change and that assortment changes are attributed only to volume."""
    is_volume_only = (F.col("price_effect_sim") == 0) & (F.col("cost_effect_sim") == 0)
    # Large effects may cancel out, so rounding error scales with the largest effect rather than the sum.
    scale = F.greatest(*map(F.abs, BRIDGE_EFFECTS), F.lit(1.0))
    deviations = {
        "effects_add_up": F.abs(sum_bridge_effects() - F.col("margin_change_sim"))
        / scale,
        "assortment_is_volume": _violation_indicator(
            (F.col("bridge_case") == "normal") | is_volume_only
        ),
    }
    return _run_audit(
        bridge,
        ["bridge_case", "margin_change_sim", *BRIDGE_EFFECTS],
        deviations,
        RELATIVE_TOLERANCE,
    )


def break_even_margin() -> Column:
    """Compute the margin at the new price and break-even volume."""
    units = F.col("baseline_units_sim") * F.col("break_even_volume_ratio_sim")
    return units * (F.col("new_price_sim") - F.col("avg_unit_cost_sim"))


def audit_break_even(grid: DataFrame) -> DataFrame:
    """Check that only feasible rows have a break-even ratio and that it restores the baseline margin."""
    required_cols = [
        "baseline_units_sim",
        "baseline_margin_sim",
        "new_price_sim",
        "avg_unit_cost_sim",
        "break_even_volume_ratio_sim",
        "feasibility_flag",
    ]
    is_feasible = F.col("feasibility_flag") == FEASIBLE
    deviations = {
        "margin_restored": F.when(
            is_feasible, relative_error(break_even_margin(), "baseline_margin_sim")
        ).otherwise(0.0),
        "ratio_only_if_feasible": _violation_indicator(
            is_feasible == F.isnotnull("break_even_volume_ratio_sim")
        ),
    }
    return _run_audit(grid, required_cols, deviations, RELATIVE_TOLERANCE)


def audit_promo_economics(economics: DataFrame) -> DataFrame:
    """Check the scenario margins, incremental margin, markdown and ROI against values recomputed from each row."""
    input_cols = [
        "observed_units_on_promo",
        "expected_units_observational",
        "avg_list_price_sim",
        "avg_promo_price_sim",
        "avg_unit_cost_sim",
    ]
    observed, expected, list_price, promo_price, cost = map(F.col, input_cols)
    recomputed = {
        "gm_promotion_scenario_sim": observed * promo_price - observed * cost,
        "gm_baseline_scenario_sim": expected * list_price - expected * cost,
        "incremental_gross_margin_sim": F.col("gm_promotion_scenario_sim")
        - F.col("gm_baseline_scenario_sim"),
        "markdown_investment_sim": observed * list_price - observed * promo_price,
        "promo_roi_sim": ratio(
            "incremental_gross_margin_sim", "markdown_investment_sim"
        ),
    }
    deviations = {
        name: relative_error(name, value) for name, value in recomputed.items()
    }
    no_investment = (F.col("markdown_investment_sim") == 0) & F.isnull("promo_roi_sim")
    deviations["promo_roi_sim"] = F.when(no_investment, 0.0).otherwise(
        deviations["promo_roi_sim"]
    )
    return _run_audit(
        economics, [*input_cols, *recomputed], deviations, RELATIVE_TOLERANCE
    )


def audit_purchase_lines(po_lines: DataFrame) -> DataFrame:
    """Check source lines for consistent dates and quantities. Duplicates count once; open lines are valid."""
    required_cols = [
        "order_date",
        "requested_delivery_date",
        "receipt_date",
        "ordered_qty",
        "received_qty",
    ]
    order_date, due_date, receipt_date, ordered_qty, received_qty = map(
        F.col, required_cols
    )
    deviations = {
        "has_quantity": _violation_indicator(ordered_qty > 0),
        "due_after_order": _violation_indicator(due_date >= order_date),
        "receipt_after_order": _violation_indicator(receipt_date >= order_date),
        "whole_receipt": _violation_indicator(
            receipt_date.isNull() == received_qty.isNull()
        ),
        "no_negative_receipt": _violation_indicator(received_qty >= 0),
        "no_over_delivery": _violation_indicator(
            received_qty <= ordered_qty + QUANTITY_TOLERANCE
        ),
    }
    _require_columns(po_lines, ["po_line_id", *required_cols])
    return _run_audit(
        po_lines.select("po_line_id", *required_cols).distinct(),
        required_cols,
        deviations,
        RELATIVE_TOLERANCE,
    )


def audit_purchase_orders(po_fact: DataFrame) -> DataFrame:
    """Check the derived values and flags of the purchase order fact table against its dates, quantities and prices."""
    required_cols = [
        "order_date",
        "requested_delivery_date",
        "receipt_date",
        "ordered_qty",
        "received_qty",
        "po_unit_price",
    ]
    order_date, due_date, receipt_date, ordered_qty, received_qty, price = map(
        F.col, required_cols
    )
    price_variance = price - F.col("standard_cost")
    expected_amounts = {
        "po_value": ordered_qty * price,
        "received_value": received_qty * price,
        "ppv_per_unit": price_variance,
        "ppv_total": price_variance * received_qty,
    }
    expected_exact = {
        "actual_lead_time_days": F.datediff(receipt_date, order_date),
        "on_time_flag": receipt_date <= due_date,
        "in_full_flag": received_qty >= ordered_qty - QUANTITY_TOLERANCE,
    }
    deviations = {
        name: _violation_indicator(F.col(name).eqNullSafe(value))
        for name, value in expected_exact.items()
    }
    for name, value in expected_amounts.items():
        deviations[name] = F.when(F.isnull(name) & value.isNull(), 0.0).otherwise(
            relative_error(name, value)
        )
    return _run_audit(
        po_fact,
        [*required_cols, "standard_cost", *deviations],
        deviations,
        RELATIVE_TOLERANCE,
    )


def _count_violations(
    df: DataFrame, required_cols: Iterable[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return `rows_checked` and `violations` for each rule. A null result counts as a violation."""
    _require_columns(df, required_cols)
    checks = explode_records(
        {
            "check_name": name,
            "rows_checked": F.count("*"),
            "violations": F.count_if(~rule.eqNullSafe(True)),
        }
        for name, rule in rules.items()
    )
    return df.agg(checks).withColumn("passed", F.col("violations") == 0)


def audit_priced_sales(priced_sales: DataFrame) -> DataFrame:
    """Check every row of the priced sales fact table against the pricing rules."""
    required_cols = ["units", "onpromotion", "revenue_sim", *PRICE_COLUMNS]
    units, promo_count, revenue, list_price, discount, net_price, cost = map(
        F.col, required_cols
    )
    has_promo_data = promo_count.isNotNull() & discount.isNotNull()
    is_promoted = promo_count > 0
    max_discount = MINIMUM_DISCOUNT + DISCOUNT_RANGE
    in_band = discount.between(
        MINIMUM_DISCOUNT - DISCOUNT_TOLERANCE, max_discount + DISCOUNT_TOLERANCE
    )
    rules = {
        "revenue": F.abs(revenue - units * net_price) < REVENUE_TOLERANCE,
        "net_above_list": net_price - list_price <= PRICE_TOLERANCE,
        "unpromoted_discount": has_promo_data & (is_promoted | (discount == 0)),
        "discount_band": has_promo_data & (~is_promoted | in_band),
        "unit_cost": (cost > 0) & ~F.isnan(cost),
    }
    return _count_violations(priced_sales, required_cols, rules)


def audit_ledger_flags(ledger: DataFrame) -> DataFrame:
    """Check that the stockout and zero-stock flags match the quantities in each stored ledger row."""
    required_cols = [
        "stockout_day_sim",
        "unfulfilled_units_sim",
        "zero_stock_day_sim",
        "closing_stock",
    ]
    stockout, unfulfilled, zero_stock, closing = map(F.col, required_cols)
    rules = {
        "stockout_flag": stockout == (unfulfilled > 0),
        "zero_stock_flag": zero_stock == (closing <= 0),
    }
    return _count_violations(ledger, required_cols, rules)
