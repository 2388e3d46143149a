"""Tests for baseline matching and uplift on sales histories small enough to verify by hand."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyshelf.operators import matching, uplift
from tests.chains import make_df, with_row_ids

PROMOTED_MONDAY = date(2020, 3, 30)


def mondays(start_date: date, count: int) -> list[date]:
    return [start_date + timedelta(weeks=n) for n in range(count)]


def make_panel(spark, rows: list[tuple], holidays: tuple[date, ...] = ()):
    """`rows` are (date, family, units, onpromotion) of one store."""
    sales_df = make_df(
        spark, "daily_sales", with_row_ids([(row[0], 1, *row[1:]) for row in rows])
    )
    sales_df = sales_df.withColumn(
        "is_holiday", F.col("sale_date").isin(list(holidays))
    )
    return matching.build_matched_panel(
        sales_df, matching.excluded_store_days(sales_df)
    )


@pytest.mark.parametrize(
    ("pool", "level"),
    [
        (mondays(date(2020, 3, 2), 3), "L1"),
        (mondays(date(2020, 1, 20), 8), "L2"),
        (mondays(date(2018, 3, 5), 4) + mondays(date(2019, 3, 4), 4), "L3"),
        (mondays(date(2019, 6, 3), 8), "L4"),
        ([date(2019, 6, n) for n in range(1, 9)], "L5"),
        ([date(2019, 6, n) for n in range(1, 8)], "none"),
    ],
)
def test_baseline_is_median_of_first_level_with_enough_days(spark, pool, level):
    rows = [(d, "RICE", float(n), 0) for n, d in enumerate(pool, start=1)] + [
        (PROMOTED_MONDAY, "RICE", 99.0, 4)
    ]
    (matched,) = matching.select_promoted_days(make_panel(spark, rows)).collect()
    assert matched.baseline_level == level
    assert matched.expected_units == (None if level == "none" else (len(pool) + 1) / 2)


def test_zero_median_baseline_is_matched_with_null_uplift(spark):
    open_days = mondays(date(2020, 3, 2), 3)
    rows = [
        (d, family, units, 0)
        for d in open_days
        for family, units in (("RICE", 0.0), ("SALT", 1.0))
    ]
    (result,) = uplift.compute_family_uplift(
        make_panel(spark, [*rows, (PROMOTED_MONDAY, "RICE", 5.0, 1)])
    ).collect()
    assert (result.promo_days, result.baseline_l1_share_pct) == (1, 100)
    assert result.estimated_observational_uplift_pct is None


def test_panel_excludes_holidays_and_days_with_zero_net_sales(spark):
    holiday, net_zero_day, normal_day = mondays(date(2020, 3, 2), 3)
    rows = [(holiday, "RICE", 5.0, 0), (normal_day, "RICE", 5.0, 0)]
    rows += [
        (net_zero_day, "RICE", 0.1, 0),
        (net_zero_day, "SALT", 0.2, 0),
        (net_zero_day, "TEA", -0.3, 0),
    ]
    assert [row.sale_date for row in make_panel(spark, rows, (holiday,)).collect()] == [
        normal_day
    ]


def test_uplift_is_ratio_of_sums_not_mean_of_ratios(spark):
    rows = [(d, "RICE", 1.0, 0) for d in mondays(date(2020, 3, 2), 3)] + [
        (PROMOTED_MONDAY, "RICE", 11.0, 1)
    ]
    rows += [(d, "RICE", 99.0, 0) for d in mondays(date(2020, 6, 1), 3)] + [
        (date(2020, 6, 29), "RICE", 99.0, 1)
    ]
    assert uplift.compute_family_uplift(
        make_panel(spark, rows)
    ).first().estimated_observational_uplift_pct == pytest.approx(10)


def test_injected_uplift_is_recovered_and_placebo_uplift_is_zero(spark):
    days = [date(2019, 1, 1) + timedelta(days=n) for n in range(400)]
    rows = [
        (d, "RICE", (10.0 + d.weekday()) * (1 if n % 5 else 1.5), int(n % 5 == 0))
        for n, d in enumerate(days)
    ]
    (result,) = uplift.run_placebo_test(make_panel(spark, rows)).collect()
    assert (
        result.real_estimated_uplift_pct,
        result.placebo_estimated_uplift_pct,
    ) == pytest.approx((50, 0))
    assert (result.placebo_days, result.placebo_calendar_coverage_pct) == (80, 100)
