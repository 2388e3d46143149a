"""Tests against hand-calculated results on small synthetic datasets."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyshelf.operators import baselines, cockpit, profitability, scenarios, uplift
from tallyshelf.operators.promo_economics import promo_economics
from tallyshelf.plans import procurement
from tallyshelf.sources.catalog import get_table_spec
from tests.chains import day, make_df, with_row_ids, write_chain

MONDAY = 6
FAMILIES = [("RICE", None, "DRY", 2.0, 0.5), ("SALT", None, "DRY", 10.0, 0.5)]
SUPPLIERS = [
    ("S1", "One", "DRY", 5, 0.1, 0.9, 1.0, 10),
    ("S2", "Two", "DRY", 9, 0.1, 0.9, 1.0, 4),
]


def assert_rows(actual_df, expected: list[tuple]) -> None:
    assert [tuple(row) for row in sorted(actual_df.collect())] == [
        pytest.approx(row) for row in expected
    ]


def test_margin_bridge(spark):
    """Rice goes from 100 units (price 2, cost 1.20) to 120 units (price 2.50, cost 1.30). Salt is discontinued."""
    schema = "family string, month_start date, fulfilled_units double, revenue double, cogs double"
    rows = [
        ("RICE", date(2019, 3, 1), 100, 200, 120),
        ("RICE", date(2020, 7, 1), 120, 300, 156),
    ]
    rows.append(("SALT", date(2019, 2, 1), 5, 9, 2))
    expected = [
        ("RICE", 2020, "normal", 64, 16, 60, -12),
        ("SALT", 2020, "assortment_change", -7, -7, 0, 0),
    ]
    assert_rows(
        profitability.compute_margin_bridge(make_df(spark, schema, rows)), expected
    )


@pytest.fixture
def baseline(spark):
    """Return three families, each selling 100 units at 8: A (low margin), B (stockouts), C (uplift above break-even)."""
    schema = "family string, margin_rate double, unit_cost double, oos_day_rate_pct double, uplift_gap double"
    constants = {
        "discount_pct": 20,
        "reliable_price_uplift": 1.05,
        "reliable_in_full": 0.98,
        "current_in_full": 0.9,
    }
    constants |= {
        "observed_units": 100,
        "net_price": 8,
        "list_price": 10,
        "shortfall_rate": 0,
        "po_value": 1,
    }
    rows = [("A", 0.125, 7, 1, None), ("B", 0.5, 4, 9, -3), ("C", 0.75, 2, 2, 4)]
    return make_df(spark, schema, rows).withColumns(
        {name: F.lit(float(value)) for name, value in constants.items()}
    )


def test_scenario_levers(baseline):
    changed_df = scenarios.compute_scenario_levers(baseline).filter(
        "price_change_pct <> 0 OR cost_factor * shortfall_factor <> 1"
    )
    expected = [
        ("S1_margin_protection", "A", 12.5, 1, 1),
        ("S2_availability_first", "B", 0, 1.05, 0.2),
    ]
    assert_rows(changed_df, [*expected, ("S3_growth_promotion", "C", -5, 1, 1)])


def test_assumption_report_flags_elasticity_sensitive_scenario(baseline):
    """The price cut lowers C's unit margin from 6 to 5.60. Break-even needs 7.1% more units; they rise 5.3%, 8.0% or 10.8%."""
    scores_df = scenarios.score_scenarios_by_elasticity(
        baseline.withColumn("avg_inventory_value", F.lit(1.0))
    )
    report_df = scenarios.build_assumption_report(scores_df).filter(
        "depends_on_assumption"
    )
    expected = [
        ("S3_growth_promotion", e, 500 + 560 * 0.95**e, e < -1) for e in (-2, -1.5, -1)
    ]
    assert_rows(
        report_df.select(
            "scenario", "elasticity_assumption", "gross_margin_sim", "raises_margin"
        ),
        expected,
    )


def test_promo_economics(spark):
    """At price 10 and cost 6, a 20% discount halves the unit margin. Break-even uplift is 100%; observed is 50%."""
    schema = "family string, units double, expected_units double, list_price_sim double, net_price_sim double"
    promo_df = make_df(
        spark,
        f"{schema}, unit_cost_sim double",
        [("RICE", 100, 70, 10, 8.5, 6), ("RICE", 50, 30, 10, 7, 6)],
    )
    expected = (
        "RICE",
        2,
        150,
        100,
        10,
        8,
        6,
        300,
        400,
        -100,
        300,
        -1 / 3,
        0.4,
        20,
        100,
        50,
        -50,
    )
    assert_rows(promo_economics(promo_df), [expected])


def test_cross_family_displacement(spark):
    """While rice is promoted, the store's other families sell 24 of an expected 30 units. Other stores are excluded."""
    schema = "store_nbr bigint, family string, is_promoted boolean, units double, expected_units double"
    rows = [
        (1, "RICE", True, 90, 50),
        (1, "SALT", False, 6, 10),
        (1, "TEA", False, 18, 20),
        (1, "NEW", False, 7, None),
    ]
    constants = {
        "sale_date": F.lit(day(0)),
        "is_placebo": F.lit(False),
        "placebo_expected_units": F.lit(None),
    }
    panel_df = make_df(spark, schema, [*rows, (2, "SALT", False, 99, 1)]).withColumns(
        constants
    )
    assert_rows(
        uplift.compute_displacement(uplift.with_unpromoted_totals(panel_df)),
        [("RICE", "real", 1, 24, 30, -20)],
    )


def test_replenishment_orders(spark, tmp_path):
    """After the first week, cumulative demand is 4, 11, 11 and 36 units. The lot size is 10."""
    sales = [
        (day(MONDAY + 7 * week), 1, "RICE", units, 0)
        for week, units in enumerate([1.0, 4.0, 7.0, -2.0, 25.0])
    ]
    tables = {
        "daily_sales": with_row_ids(sales),
        "product_families": FAMILIES,
        "supplier_master": SUPPLIERS,
    }
    orders_df = procurement.replenishment_orders(
        spark, write_chain(tmp_path, tables)
    ).drop("standard_cost")
    assert_rows(
        orders_df,
        [
            (1, "RICE", day(MONDAY + 14), 10, 11, 10, 10),
            (1, "RICE", day(MONDAY + 28), 10, 36, 30, 20),
        ],
    )


def test_bi_measures_are_ratios_of_sums_without_join_fan_out(spark):
    commercial_rows = [
        (day(0), 1, "RICE", 1, 10, 9, 1, 100, 0, 0, 0, 10, 4, 8, 0, 0),
        (day(1), 1, "RICE", 1, 30, 21, 9, 300, 0, 0, 0, 90, 6, 10, 0, 0),
    ]
    procurement_rows = [
        (day(0), 1, "RICE", "S1", 1, 0, 0, 100, 5, 1, 1, 2),
        (day(0), 1, "RICE", "S2", 3, 0, 0, 100, 1, 1, 3, 6),
    ]
    measures_df = cockpit.bi_measures(
        make_df(
            spark, get_table_spec("commercial_monthly_mart").columns, commercial_rows
        ),
        make_df(
            spark, get_table_spec("procurement_monthly_mart").columns, procurement_rows
        ),
        make_df(spark, "product_families", FAMILIES),
        make_df(spark, "store_master", []),
    )
    assert_rows(
        measures_df, [("DRY", "(unknown)", 400, 0.25, 0.75, 5, 9, 200, 0.5, 1, 0.03, 4)]
    )


def test_baseline_backtest(spark):
    """Daily sales are 1 unit except for a spike of 29 on day 28. Two of the 16 holdout days share the spike's weekday."""
    sales_df = make_df(
        spark,
        "daily_sales",
        [(n, day(n), 1, "RICE", 29.0 if n == 27 else 1.0, 0) for n in range(44)],
    )
    expected = [
        (day(28), "ma28", 16, math.log(3 / 2), "green"),
        (day(28), "naive", 16, math.log(30 / 2), "red"),
        (day(28), "weekday4", 16, math.log(9 / 2) * math.sqrt(2 / 16), "red"),
    ]
    assert_rows(baselines.backtest(sales_df), expected)
