"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from tallyshelf.jobs import sql_edition
from tallyshelf.operators import baselines, kpis, matching
from tallyshelf.operators.frames import union_all
from tallyshelf.plans.layers import Layers

CROSS_JOIN_OR_PYTHON_UDF_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        plan_text = capsys.readouterr().out
        assert not CROSS_JOIN_OR_PYTHON_UDF_PATTERN.search(plan_text)
        return re.sub(r"#\d+L?", "", plan_text)

    return explain


@pytest.fixture
def layers(spark, awkward_dir) -> Layers:
    return Layers(spark, awkward_dir)


def parse_shuffle_keys(plan_text: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle, in reverse execution order."""
    return re.findall(r"Exchange hashpartitioning\((.+?), \d+\)", plan_text)


def test_monthly_stock_totals_shuffle_sales_once(layers, plan):
    plan_text = plan(layers.months)
    sales_keys, *purchase_line_keys = parse_shuffle_keys(plan_text)
    assert sales_keys == "store_nbr, family"
    assert [keys.split(",")[0] for keys in purchase_line_keys] == [
        "receipt_date",
        "po_line_id",
    ]
    assert "SinglePartition" not in plan_text and "remark" not in plan_text


def test_store_price_levels_are_joined_after_ledger_aggregation(layers, plan):
    plan_text = plan(layers.months)
    assert plan_text.index("Join [store_nbr]") < plan_text.index(
        "HashAggregate(keys=[store_nbr, family"
    )


def test_sql_view_prunes_unused_large_lookups(spark, layers, plan):
    sql_edition.register_views(layers)
    assert "store_nbr" not in plan(
        spark.sql(sql_edition.load_sql_script("warehouse_kpis"))
    )


def test_baseline_levels_and_placebo_share_one_shuffle_and_two_sorts(layers, plan):
    plan_text = plan(layers.promo_panel)
    assert parse_shuffle_keys(plan_text) == ["store_nbr, family"]
    assert plan_text.count("Sort [") == 2


def test_selecting_promoted_days_prunes_placebo_computation(layers, plan):
    assert "md5" not in plan(matching.select_promoted_days(layers.promo_panel))


def test_backtest_shuffles_sales_once(layers, plan):
    assert parse_shuffle_keys(plan(baselines.backtest(layers.sales))) == [
        "window_start",
        "store_nbr, family",
    ]


def test_purchase_lines_are_deduplicated_by_hash_aggregate_before_shuffle(layers, plan):
    after_shuffle, before_shuffle = plan(layers.orders).split("Exchange")
    assert (
        "HashAggregate" in before_shuffle
        and "Sort" not in before_shuffle + after_shuffle
    )


def test_top_n_stores_applies_partial_limit_before_shuffle(layers, plan):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(kpis.top_n_stores(layers.sales, layers["store_master"])),
    )


def test_no_broadcast_is_forced(spark_at_scale, awkward_dir, plan):
    layers = Layers(spark_at_scale, awkward_dir)
    for df in (layers.model_history, layers.ledger, layers.promo_panel):
        assert "Broadcast" not in plan(df)


def test_union_of_copartitioned_dataframes_is_still_shuffled(layers, plan):
    by_store = layers.sales.repartition("store_nbr")
    assert (
        parse_shuffle_keys(
            plan(union_all([by_store, by_store]).groupBy("store_nbr").count())
        )
        == ["store_nbr"] * 3
    )
