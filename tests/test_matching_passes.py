"""Test that matching uses few window passes over sales and looks up excluded days from one row per store."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tallyshelf.keys import STORE_DAY_KEY
from tallyshelf.operators import matching
from tallyshelf.plans.layers import Layers
from tallyshelf.sources.scratch import materialize
from tests.comparing import assert_same_rows


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_match_levels_use_two_window_passes_and_placebo_adds_one(
    spark, awkward_dir, capsys
):
    panel = Layers(spark, awkward_dir).promo_panel
    assert (
        capture_plan(matching.select_promoted_days(panel), capsys).count("Window [")
        == 2
    )
    assert capture_plan(panel, capsys).count("Window [") == 3


def test_each_match_level_uses_placebo_cell_key_or_sort_key_prefix():
    for level in matching.MATCH_LEVELS:
        assert level.shared in (
            matching.PLACEBO_CELL_KEY,
            tuple(matching._SORT_KEY_MULTIPLIERS)[: len(level.shared)],
        )


def test_store_day_exclusion_matches_anti_join(spark):
    days = [None, *(date(1969, 9, 1) + timedelta(days=n) for n in range(260))]
    store_days = [
        (store, sale_date) for store in (None, -1, 2, 3) for sale_date in days
    ]
    rows = [
        (n, store, sale_date, "RICE", 1.0, 0)
        for n, (store, sale_date) in enumerate(store_days)
    ]
    schema = "id long, store_nbr long, sale_date date, family string, units double, onpromotion int"
    sales = materialize(spark.createDataFrame(rows, schema))
    excluded = materialize(
        sales.filter("id % 3 = 0 AND NOT store_nbr <=> 3").select(*STORE_DAY_KEY)
    )
    expected = sales.join(excluded, STORE_DAY_KEY, "left_anti").select("id")
    assert_same_rows(
        matching.build_matched_panel(sales, excluded.union(excluded)).select("id"),
        expected,
    )


def test_exclusions_above_broadcast_threshold_add_no_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    store_day_exprs = (
        "id % 200 AS store_nbr",
        "date_add(DATE'2018-01-01', int(id div 200)) AS sale_date",
    )
    other_exprs = "string(id % 2) AS family", "1D AS units", "id % 3 AS onpromotion"
    sales = session.range(200_000).selectExpr("id", *store_day_exprs, *other_exprs)
    excluded = materialize(
        sales.filter(F.hash("sale_date") % 3 == 0).select(*STORE_DAY_KEY).distinct()
    )
    assert (
        capture_plan(matching.build_matched_panel(sales, excluded), capsys).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
