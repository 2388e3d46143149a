"""Queries on promotions: matched baselines, uplift, placebo tests and economics."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.jobs.promotions import publish_promotions
from tallyshelf.operators import matching, uplift
from tallyshelf.operators.audits import audit_promo_economics, require_passed
from tallyshelf.operators.promo_economics import rank_by_break_even_gap
from tallyshelf.plans.layers import Layers
from tallyshelf.session import run_concurrently
from tallyshelf.sources.scratch import frees_scratch, materialize
from tallyshelf.sources.warehouse import Warehouse


def matched_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promoted day with its expected units, estimated from matched unpromoted days."""
    return matching.select_promoted_days(Layers(spark, data_dir).promo_panel)


def placebo_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample placebo days from unpromoted days to match the actual promotion calendar."""
    return matching.placebo_days(Layers(spark, data_dir).promo_panel)


@frees_scratch
def promo_uplift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return promotion uplift per family after publishing it with its diagnostics and economics."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    publish_promotions(warehouse, layers.holiday_sales, layers.priced_sales)
    return warehouse.read("promo_uplift")


def promo_breadth_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uplift by decile of promoted item count within each family."""
    return uplift.compute_breadth_response(
        materialize(
            uplift.select_matched_promotions(Layers(spark, data_dir).promo_panel)
        )
    )


def promo_falsification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare uplift on placebo days with uplift on actual promotion days."""
    return uplift.run_placebo_test(Layers(spark, data_dir).promo_panel)


def cross_family_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales change in a store's unpromoted families on each family's promotion and placebo days."""
    return uplift.compute_displacement(
        uplift.with_unpromoted_totals(Layers(spark, data_dir).promo_panel)
    )


def promo_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's margin with and without promotion, return on markdown and break-even uplift."""
    economics = Layers(spark, data_dir).promo_economics
    require_passed(audit_promo_economics(economics), "promo_economics")
    return economics


def promo_break_even_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank families by the gap between measured and break-even uplift."""
    return rank_by_break_even_gap(Layers(spark, data_dir).promo_economics)


def promo_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chain-wide uplift, placebo effect, displacement and lowest vs. highest promotion breadth in one row."""
    events = materialize(
        matching.filter_promotion_and_placebo_days(
            uplift.with_unpromoted_totals(Layers(spark, data_dir).promo_panel)
        )
    )
    unit_columns = "observed_units_on_promo", "expected_units_observational"
    results = run_concurrently(
        spark,
        lambda: materialize(uplift.compute_family_uplift(events).select(*unit_columns)),
        lambda: uplift.run_placebo_test(events),
        lambda: materialize(uplift.compute_displacement(events)),
        lambda: uplift.compute_breadth_response(
            uplift.select_matched_promotions(events)
        ),
    )
    return uplift.build_chain_summary(*results)


@frees_scratch
def promo_diagnostics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return actual uplift, placebo effect and displacement, with totals and an interpretation caveat."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    publish_promotions(warehouse, layers.holiday_sales, layers.priced_sales)
    return warehouse.read("promo_diagnostics_report")
