"""Management reporting jobs: policy scenarios, the monthly commercial model and cross-layer reconciliation."""

from datetime import date

from pyspark.sql import DataFrame

from tallyshelf.errors import SchemaError
from tallyshelf.operators import cockpit, marts, reconciliation, scenarios
from tallyshelf.operators.audits import require_passed
from tallyshelf.operators.sensitivity import CENTRAL_ELASTICITY
from tallyshelf.operators.suppliers import (
    assign_family_suppliers,
    build_supplier_dimension,
)
from tallyshelf.session import run_concurrently
from tallyshelf.sources.catalog import select_declared_columns, get_job_outputs
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.scratch import materialize
from tallyshelf.sources.warehouse import Warehouse


def publish_scenarios(
    warehouse: Warehouse, baseline: DataFrame, pricing: DataFrame
) -> None:
    """Write scenario scores and summaries for the central elasticity and for each elasticity assumption.

    Nothing is written unless the current-policy scenario reconciles with the pricing KPIs.
    """
    all_scores = materialize(scenarios.score_scenarios_by_elasticity(baseline))
    scores = select_declared_columns(
        "scenario_scores",
        all_scores.filter(all_scores.elasticity_assumption == CENTRAL_ELASTICITY),
    )
    require_passed(
        reconciliation.reconcile_scenarios(scores, pricing), "scenario_scores"
    )
    tables = {
        "scenario_scores": scores,
        "scenario_summary": scenarios.scenario_summary(
            scores, scenarios.compute_scenario_levers(baseline)
        ),
        "scenario_assumption_scores": all_scores,
        "scenario_assumption_report": scenarios.build_assumption_report(all_scores),
    }
    unmatched_families = pricing.select("family").join(baseline, "family", "left_anti")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_all(**tables),
        lambda: warehouse.write_findings("uncovered_families", unmatched_families),
    )


def publish_commercial_model(
    warehouse: Warehouse,
    inputs: Inputs,
    *,
    months: DataFrame,
    orders: DataFrame,
    pricing: DataFrame,
    economics: DataFrame,
) -> None:
    """Write the commercial and procurement marts, their dimensions, and measure provenance and lineage.

    `months` holds the priced ledger's monthly totals. Nothing is written unless every measure has a provenance label.
    """
    families = inputs["product_families"]
    suppliers = inputs["supplier_master"]
    facts = {
        "commercial_monthly_mart": marts.commercial_mart(months),
        "procurement_monthly_mart": marts.procurement_mart(orders),
    }
    for fact in facts.values():
        marts.get_measure_labels(fact)

    def publish_dimensions() -> None:
        sourcing = materialize(assign_family_suppliers(families, suppliers))
        warehouse.write_all(
            family_dimension=marts.build_family_dimension(
                pricing, economics, families, sourcing
            ),
            supplier_dimension=build_supplier_dimension(suppliers, sourcing),
        )

    run_concurrently(
        warehouse.spark, lambda: warehouse.write_all(**facts), publish_dimensions
    )
    stored_facts = {name: warehouse.read(name) for name in facts}
    warehouse.write_all(
        measure_provenance=marts.measure_provenance(stored_facts),
        measure_lineage=marts.measure_lineage(
            stored_facts, warehouse.read("family_dimension")
        ),
    )


def load_commercial_model(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load the dashboard tables, keyed by name, validating each against its declared schema."""
    return {
        name: warehouse.read(name)
        for name in get_job_outputs("commercial_monthly_mart")
    }


def build_dashboard_panels(
    warehouse: Warehouse,
    first_month: date | None = None,
    last_month: date | None = None,
    sourcing_group: str | None = None,
) -> DataFrame:
    """Build dashboard panels from the stored model, optionally filtered by month range and sourcing group."""
    model = load_commercial_model(warehouse)
    lineage_measures = {row.measure for row in model["measure_lineage"].collect()}
    if missing_measures := sorted(cockpit.PANEL_MEASURES - lineage_measures):
        raise SchemaError(
            f"measure_lineage has no entry for {', '.join(missing_measures)}"
        )
    families = model["family_dimension"]
    mart = cockpit.filter_mart(
        model["commercial_monthly_mart"],
        families,
        first_month,
        last_month,
        sourcing_group,
    )
    return cockpit.build_panels(mart, families)


def publish_reconciliation(warehouse: Warehouse, results: DataFrame) -> None:
    """Write the results of `reconcile_layers`, then fail the run if any audit failed."""
    warehouse.write("layer_reconciliation", results)
    require_passed(warehouse.read("layer_reconciliation"), "layer_reconciliation")


def reconcile_stored_layers(warehouse: Warehouse) -> None:
    """Reconcile the tables written by a refresh."""
    results = reconciliation.reconcile_layers(
        pricing=warehouse.read("pricing_kpis"),
        inventory=warehouse.read("inventory_kpis"),
        mart=warehouse.read("commercial_monthly_mart"),
        scores=warehouse.read("scenario_scores"),
        bridge=warehouse.read("margin_bridge"),
        grid=warehouse.read("break_even_grid"),
        economics=warehouse.read("promo_economics"),
    )
    publish_reconciliation(warehouse, results)
