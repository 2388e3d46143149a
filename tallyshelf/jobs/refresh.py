"""Resumable pipeline that rebuilds every table from the raw sources, stage by stage."""

import logging
from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.errors import MissingTableError, TallyshelfError
from tallyshelf.jobs import (
    forecasting,
    management,
    preparation,
    pricing,
    procurement,
    promotions,
    reporting,
    stock,
)
from tallyshelf.operators.baselines import split_holdout
from tallyshelf.operators.features import store_profiles
from tallyshelf.operators.frames import literal_frame
from tallyshelf.operators.insights import family_days
from tallyshelf.operators.kpis import store_day_totals
from tallyshelf.operators.reconciliation import require_same_days
from tallyshelf.operators.scenarios import scenario_baseline
from tallyshelf.operators.suppliers import assign_family_suppliers
from tallyshelf.session import run_concurrently
from tallyshelf.sources.catalog import get_job_outputs
from tallyshelf.sources.inputs import Inputs, TrackedInputs
from tallyshelf.sources.scratch import materialize, scratch_scope
from tallyshelf.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline job, named after its main output table, and its upstream dependencies.

    Set `beside_next` to run a stage concurrently with the next, only if it has no audit and is not upstream of it.
    """

    name: str
    needs: tuple[str, ...]
    run: Callable[[Warehouse, Inputs], None]
    beside_next: bool = False


def _run_cleaning(warehouse: Warehouse, raw: Inputs) -> None:
    preparation.publish_cleaned_sales(warehouse)


def _run_forecast_frame(warehouse: Warehouse, raw: Inputs) -> None:
    preparation.publish_forecast_frame(
        warehouse,
        raw,
        store_profiles(raw["store_master"], warehouse.read("store_openings")),
    )


def _run_insights(warehouse: Warehouse, raw: Inputs) -> None:
    reporting.publish_insights(warehouse, family_days(warehouse.read("cleaned_sales")))


def _run_sales_kpis(warehouse: Warehouse, raw: Inputs) -> None:
    cleaned_sales = warehouse.read("cleaned_sales")
    store_days = store_day_totals(
        cleaned_sales, "transaction_count", "transactions_missing"
    )
    reporting.publish_kpis(
        warehouse, family_days(cleaned_sales), store_days, raw["store_master"]
    )


def _run_training(warehouse: Warehouse, raw: Inputs) -> None:
    training, holdout = split_holdout(
        warehouse.read("cleaned_sales"), warehouse.read_last_months("cleaned_sales", 2)
    )
    forecasting.train_demand_model(warehouse, raw, training, holdout)


def _run_forecast(warehouse: Warehouse, raw: Inputs) -> None:
    forecasting.publish_forecast(warehouse, warehouse.read("forecast_frame"))


def _run_star_schema(warehouse: Warehouse, raw: Inputs) -> None:
    reporting.publish_star_schema(
        warehouse,
        raw,
        warehouse.read("cleaned_sales"),
        warehouse.read("forecast_publish"),
    )


def _run_pricing(warehouse: Warehouse, raw: Inputs) -> None:
    pricing.publish_priced_sales(warehouse, raw, warehouse.read("cleaned_sales"))


def _run_ledger(warehouse: Warehouse, raw: Inputs) -> None:
    stock.publish_ledger(
        warehouse, warehouse.read("priced_sales"), warehouse.read("purchase_order_fact")
    )


def _run_pricing_kpis(warehouse: Warehouse, raw: Inputs) -> None:
    pricing.publish_pricing_kpis(warehouse)


def _run_sensitivity(warehouse: Warehouse, raw: Inputs) -> None:
    pricing.publish_sensitivity(
        warehouse, warehouse.read("pricing_kpis"), warehouse.read("priced_sales")
    )


def _run_promotions(warehouse: Warehouse, raw: Inputs) -> None:
    promotions.publish_promotions(
        warehouse, warehouse.read("cleaned_sales"), warehouse.read("priced_sales")
    )


def _run_scenarios(warehouse: Warehouse, raw: Inputs) -> None:
    family_kpis = warehouse.read("pricing_kpis")
    baseline = scenario_baseline(
        pricing=family_kpis,
        inventory=warehouse.read("inventory_kpis"),
        orders=warehouse.read("purchase_order_fact"),
        economics=warehouse.read("promo_economics"),
        sourcing=assign_family_suppliers(
            raw["product_families"], raw["supplier_master"]
        ),
        suppliers=raw["supplier_master"],
    )
    management.publish_scenarios(warehouse, materialize(baseline), family_kpis)


def _run_commercial_model(warehouse: Warehouse, raw: Inputs) -> None:
    monthly_totals = warehouse.read("ledger_months")
    require_same_days(
        monthly_totals, warehouse.read("stock_ledger"), warehouse.read("priced_sales")
    )
    management.publish_commercial_model(
        warehouse,
        raw,
        months=monthly_totals,
        orders=warehouse.read("purchase_order_fact"),
        pricing=warehouse.read("pricing_kpis"),
        economics=warehouse.read("promo_economics"),
    )


STAGES = (
    Stage("merged_sales", (), preparation.publish_merged_sales),
    Stage("cleaned_sales", ("merged_sales",), _run_cleaning),
    Stage("forecast_frame", ("cleaned_sales",), _run_forecast_frame),
    Stage("sales_insights", ("cleaned_sales",), _run_insights),
    Stage(
        "kpi_report",
        ("cleaned_sales", "sales_insights"),
        _run_sales_kpis,
        beside_next=True,
    ),
    Stage("forecast_holdout", ("cleaned_sales",), _run_training),
    Stage("forecast_publish", ("forecast_frame", "forecast_holdout"), _run_forecast),
    Stage(
        "star_schema_export", ("cleaned_sales", "forecast_publish"), _run_star_schema
    ),
    Stage("priced_sales", ("cleaned_sales",), _run_pricing, beside_next=True),
    Stage("purchase_order_fact", (), procurement.publish_purchase_orders),
    Stage("stock_ledger", ("priced_sales", "purchase_order_fact"), _run_ledger),
    Stage("pricing_kpis", ("priced_sales", "stock_ledger"), _run_pricing_kpis),
    Stage("break_even_grid", ("priced_sales", "pricing_kpis"), _run_sensitivity),
    Stage("promo_uplift", ("cleaned_sales", "priced_sales"), _run_promotions),
    Stage(
        "scenario_summary",
        ("purchase_order_fact", "stock_ledger", "pricing_kpis", "promo_uplift"),
        _run_scenarios,
    ),
    Stage(
        "commercial_monthly_mart",
        (
            "priced_sales",
            "purchase_order_fact",
            "stock_ledger",
            "pricing_kpis",
            "promo_uplift",
        ),
        _run_commercial_model,
    ),
)
STAGE_NAMES = [stage.name for stage in STAGES]


class _RefreshState:
    """Tracks the attempt and source versions that produced each stage's tables, persisted in the warehouse."""

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        self._warehouse = warehouse
        self._records = {}
        for name in STAGE_NAMES:
            record = warehouse.read_report(f"stages/{name}")
            if (
                record
                and all(map(warehouse.has, get_job_outputs(name)))
                and not inputs.changed_since(record["sources"])
            ):
                self._records[name] = record

    def note(self, name: str, **record: Any) -> None:
        """Overwrite a stage's run record. An empty record marks the stage as not run."""
        self._warehouse.write_report(f"stages/{name}", record)
        self._records[name] = record

    def finished(self) -> dict[str, dict[str, Any]]:
        """Return the run records of completed stages whose tables exist and are up to date with their inputs."""
        completed = {}
        for name, dependencies, *_ in STAGES:
            record = self._records.get(name)
            if record and all(
                dep in completed and completed[dep]["attempt"] <= record["attempt"]
                for dep in dependencies
            ):
                completed[name] = record
        return completed


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    first_stage: str = STAGE_NAMES[0],
    last_stage: str = STAGE_NAMES[-1],
    force: bool = False,
) -> DataFrame:
    """Run a range of stages in order. Any stage failure, whether an audit or cluster error, aborts the attempt.

    Args:
        spark: The Spark session.
        input_dir: Directory containing the raw tables.
        output_dir: Warehouse directory for the output tables and stage completion state.
        first_stage: The first stage to run. Its upstream dependencies must be complete.
        last_stage: The last stage to run.
        force: Also rerun completed stages. Stages whose raw tables have changed are always rerun.

    Returns:
        One row per completed stage with its number, the attempt that produced it and its main table's row count.
    """
    for name in (first_stage, last_stage):
        if name not in STAGE_NAMES:
            raise TallyshelfError(
                f"there is no stage {name}; the stages are {', '.join(STAGE_NAMES)}"
            )
    warehouse = Warehouse(spark, output_dir)
    attempt = warehouse.read_report("refresh").get("attempts", 0) + 1
    warehouse.write_report("refresh", {"attempts": attempt})

    state = _RefreshState(warehouse, Inputs(spark, input_dir))

    def run_stage(stage: Stage) -> None:
        # Clear the record first and write it last, so an interrupted stage is treated as not run.
        state.note(stage.name)
        inputs = TrackedInputs(spark, input_dir)
        with scratch_scope(spark):
            stage.run(warehouse, inputs)
        state.note(
            stage.name,
            attempt=attempt,
            rows=warehouse.read(stage.name).count(),
            sources=inputs.versions,
        )

    pending = []
    for stage in STAGES[
        STAGE_NAMES.index(first_stage) : STAGE_NAMES.index(last_stage) + 1
    ]:
        completed = state.finished()
        if stage.name in completed and not force:
            log.info("%s: finished already", stage.name)
        elif missing := [dep for dep in stage.needs if dep not in completed]:
            raise MissingTableError(
                f"{stage.name} lacks its input: run {missing[0]} first"
            )
        else:
            pending.append(partial(run_stage, stage))
        if pending and (stage.name == last_stage or not stage.beside_next):
            run_concurrently(spark, *pending)
            pending = []

    rows = [
        (name, STAGE_NAMES.index(name) + 1, record["attempt"], record["rows"])
        for name, record in state.finished().items()
    ]
    schema = {
        "stage": "string",
        "stage_number": "int",
        "attempt": "int",
        "row_count": "bigint",
    }
    return literal_frame(spark, schema, rows)
