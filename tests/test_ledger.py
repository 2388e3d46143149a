"""Tests for the stock ledger, ledger restatement and the year-end close."""

from datetime import date

import pytest
from tallyshelf.operators.ledger import carry_stock
from tallyshelf.operators.series import left_join_by_series_day
from tests.chains import make_edge_case_chain, day, make_df
from tests.comparing import assert_same_rows

SERIES_DAY_SCHEMA = "sale_date date, store_nbr bigint, family string"
CHAIN = make_edge_case_chain()
PRICED_FAMILIES = {row[0] for row in CHAIN["product_families"]}
UNITS = {row[1:4]: row[4] for row in CHAIN["daily_sales"] if row[3] in PRICED_FAMILIES}


def make_series_df(spark, column: str, values: dict[int, float]):
    return make_df(
        spark,
        f"{SERIES_DAY_SCHEMA}, {column} double",
        [(day(n), 1, "RICE", value) for n, value in values.items()],
    )


def collect_ledger(spark, units: dict[int, float], receipts: dict[int, float]):
    ledger = carry_stock(
        make_series_df(spark, "units", units),
        make_series_df(spark, "receipts", receipts),
    )
    return ledger.orderBy("sale_date").collect()


@pytest.mark.parametrize(
    ("units", "opening"),
    [
        ({0: 0.25}, 4),
        ({0: 0.75}, 10),
        ({0: -3.0}, 0),
        ({0: 1.0, 89: 3.0, 90: 500.0}, 28),
    ],
    ids=["3.5 to even", "10.5 to even", "never negative", "first 90 days only"],
)
def test_initial_opening_stock(spark, units, opening):
    assert collect_ledger(spark, units, {})[0].opening_stock == opening


def test_shortages_are_not_backordered_and_returns_are_restocked(spark):
    rows = collect_ledger(
        spark, {0: 0.0, 100: 5.0, 101: -2.0, 103: 3.0}, receipts={102: 50.0, 103: 1.0}
    )
    assert [(row.unfulfilled_units_sim, row.closing_stock) for row in rows] == [
        (0, 0),
        (5, 0),
        (0, 2),
        (0, 0),
    ]
    assert [row.stockout_day_sim for row in rows] == [False, True, False, False]
    assert [row.zero_stock_day_sim for row in rows] == [True, True, False, True]


def test_left_join_by_series_day_matches_builtin_left_join(spark):
    left_df = make_series_df(spark, "units", {0: 1.0, 1: 2.0, 3: 3.0, 9: 4.0})
    right_df = make_series_df(
        spark, "extra", {-1: 5.0, 0: 6.0, 2: 7.0, 9: None, 10: 8.0}
    )
    assert_same_rows(
        left_join_by_series_day(left_df, right_df),
        left_df.join(right_df, left_df.columns[:3], "left"),
    )
