"""Management queries: policy scenarios, the monthly data model, dashboard metrics and reconciliations."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.jobs import management
from tallyshelf.operators import cockpit, marts, reconciliation, scenarios
from tallyshelf.operators.inventory import inventory_kpis
from tallyshelf.operators.ledger import cached_ledger
from tallyshelf.operators.ledger_totals import monthly_series_totals, totals_by
from tallyshelf.operators.profitability import compute_margin_bridge
from tallyshelf.operators.sensitivity import build_break_even_grid
from tallyshelf.plans.layers import Layers
from tallyshelf.session import run_concurrently
from tallyshelf.sources.scratch import frees_scratch, materialize, scratch_scope
from tallyshelf.sources.warehouse import Warehouse


def scenario_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenario baseline: pricing, inventory, purchasing, promotion and supplier metrics per family."""
    return Layers(spark, data_dir).scenario_baseline


def scenario_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's effect on price, cost and shortfall per family."""
    return scenarios.compute_scenario_levers(Layers(spark, data_dir).scenario_baseline)


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, margin, markdown, spend, inventory and availability per family and policy."""
    return scenarios.score_scenarios(Layers(spark, data_dir).scenario_baseline)


@frees_scratch
def scenario_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a comparison of three commercial policies with the current policy."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    management.publish_scenarios(
        warehouse, layers.scenario_baseline, layers.pricing_kpis
    )
    return warehouse.read("scenario_summary")


@frees_scratch
def scenario_assumption_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each policy under each assumed elasticity, and whether its margin outcome depends on the assumption."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    management.publish_scenarios(
        warehouse, layers.scenario_baseline, layers.pricing_kpis
    )
    return warehouse.read("scenario_assumption_report")


def _ensure_model_published(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def compute_validated_pricing() -> DataFrame:
        validate_days = partial(
            reconciliation.require_same_days,
            layers.keep_months().months,
            layers.priced_sales,
        )
        return run_concurrently(spark, lambda: layers.pricing_kpis, validate_days)[0]

    with scratch_scope(spark):
        pricing, economics = layers.beside_promotions(compute_validated_pricing)
        management.publish_commercial_model(
            warehouse,
            layers,
            months=layers.months,
            orders=layers.orders,
            pricing=pricing,
            economics=economics,
        )
    return warehouse


def commercial_monthly_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard data model and return sales, financial and inventory measures per month and series."""
    return _ensure_model_published(spark, data_dir, output_dir).read(
        "commercial_monthly_mart"
    )


@frees_scratch
def procurement_monthly_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return received purchase lines aggregated by month, store, family and supplier."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.write(
        "procurement_monthly_mart", Layers(spark, data_dir).procurement_mart
    )
    return warehouse.read("procurement_monthly_mart")


def family_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commercial family dimension with price book, supplier, margin and promotion attributes."""
    layers = Layers(spark, data_dir)
    return marts.build_family_dimension(
        *layers.stock_and_promotions(), layers["product_families"], layers.sourcing
    )


@frees_scratch
def measure_provenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the provenance, label and control total of each mart measure."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    facts = {
        "commercial_monthly_mart": layers.commercial_mart,
        "procurement_monthly_mart": layers.procurement_mart,
    }
    warehouse.write("measure_provenance", marts.measure_provenance(facts))
    return warehouse.read("measure_provenance")


def measure_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the source stage, tier, label and note of each measure in the published data model."""
    return _ensure_model_published(spark, data_dir, output_dir).read("measure_lineage")


def cockpit_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
    sourcing_group: str | None = None,
) -> DataFrame:
    """Publish the data model, then query it for dashboard trends and family lists per year and sourcing group."""
    warehouse = _ensure_model_published(spark, data_dir, output_dir)
    return management.build_dashboard_panels(
        warehouse, first_month, last_month, sourcing_group
    )


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
    sourcing_group: str | None = None,
) -> DataFrame:
    """Compute headline KPIs per year and sourcing group, optionally filtered by month range and group."""
    layers = Layers(spark, data_dir)
    families = layers["product_families"]
    commercial, procurement = (
        cockpit.filter_mart(mart, families, first_month, last_month, sourcing_group)
        for mart in (layers.commercial_mart, layers.procurement_mart)
    )
    return cockpit.executive_kpis(commercial, procurement, families)


def mart_rollups(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
    sourcing_group: str | None = None,
) -> DataFrame:
    """Roll up the commercial mart by month and by family, ranked by revenue, with optional month and group filters."""
    layers = Layers(spark, data_dir)
    filters = first_month, last_month, sourcing_group
    return cockpit.mart_rollups(
        cockpit.filter_mart(
            layers.commercial_mart, layers["product_families"], *filters
        )
    )


def supplier_mart_rollup(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
    sourcing_group: str | None = None,
) -> DataFrame:
    """Roll up the procurement mart by supplier and add contract terms, with optional month and group filters."""
    layers = Layers(spark, data_dir)
    filters = first_month, last_month, sourcing_group
    filtered_mart = cockpit.filter_mart(
        layers.procurement_mart, layers["product_families"], *filters
    )
    return cockpit.supplier_rollup(filtered_mart, layers["supplier_master"])


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail and procurement measures by sourcing group and store type."""
    layers = Layers(spark, data_dir)
    families = layers["product_families"]
    stores = layers["store_master"]
    return cockpit.bi_measures(
        layers.commercial_mart, layers.procurement_mart, families, stores
    )


@frees_scratch
def layer_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the ledger, pricing, margin bridge, break-even grid, promotion, scenario and mart metrics."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def materialize_ledger_aggregates() -> DataFrame:
        # Inventory totals sum row-level ledger values, while pricing totals apply prices to monthly units.
        with cached_ledger(layers.ledger_quantities) as cached_quantities:
            layers.ledger_quantities = cached_quantities
            totals = totals_by(monthly_series_totals(layers.ledger), "family")
            return run_concurrently(
                spark, partial(materialize, totals), layers.keep_months
            )[0]

    family_totals, _ = layers.beside_promotions(materialize_ledger_aggregates)
    results = reconciliation.reconcile_layers(
        scores=scenarios.score_scenarios(layers.scenario_baseline),
        pricing=layers.pricing_kpis,
        inventory=inventory_kpis(family_totals, "family"),
        mart=layers.commercial_mart,
        bridge=compute_margin_bridge(layers.months),
        grid=build_break_even_grid(layers.pricing_kpis),
        economics=layers.promo_economics,
    )
    management.publish_reconciliation(warehouse, results)
    return warehouse.read("layer_reconciliation")


def scenario_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check chain-wide margin, markdown, availability and supplier service level against their expected ranges."""
    layers = Layers(spark, data_dir)
    return reconciliation.bounds_check(
        layers.priced_sales, layers.months, layers.orders
    )
