"""Monthly commercial data marts for dashboards, with provenance and lineage for each measure."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.errors import SchemaError
from tallyshelf.functions.calendar import month_start
from tallyshelf.functions.quantities import snap_to_zero, sum_or_zero
from tallyshelf.functions.ratios import ratio
from tallyshelf.keys import SERIES_KEY
from tallyshelf.operators.frames import explode_records, union_all
from tallyshelf.operators.prices import build_product_cost_dimension
from tallyshelf.operators.star import with_family_group
from tallyshelf.sources.schema import MODELLED_SUFFIX

# Amounts this close to zero are floating-point error from sales and returns cancelling out.
COMMERCIAL_ZERO_TOLERANCE = 1e-6
PROCUREMENT_ZERO_TOLERANCE = 1e-7

NON_MEASURE_COLUMNS = {"month_start", *SERIES_KEY, "supplier_id", "days", "po_lines"}

# Required label suffix for each provenance tier.
TIER_SUFFIXES = {
    "REAL": "",
    "SIMULATED": " (simulated)",
    "DERIVED": " (simulated)",
    "OBSERVATIONAL_ESTIMATE": " (observational estimate)",
}


class Lineage(NamedTuple):
    """Lineage metadata for a measure: provenance tier, source stage and a note for consumers."""

    tier: str
    stage: str
    note: str


_PURCHASE_ORDER_STAGE = "purchase_order_fact"
PROMOTION_MEASURES = ["break_even_uplift_pct_sim", "estimated_observational_uplift_pct"]

# Lineage for every commercial mart, procurement mart and promotion measure.
LINEAGE = {
    "observed_units": Lineage(
        "REAL", "merged_sales", "Units sold as recorded. A quantity and not money."
    ),
    "fulfilled_units_sim": Lineage(
        "SIMULATED",
        "stock_ledger",
        "The recorded units that the modelled stock covers.",
    ),
    "unfulfilled_units_sim": Lineage(
        "SIMULATED",
        "stock_ledger",
        "A shortage of the modelled stock. It is not lost sales: these units were sold.",
    ),
    "revenue_sim": Lineage(
        "SIMULATED", "pricing_kpis", "Fulfilled units at the modelled net price."
    ),
    "list_revenue_sim": Lineage(
        "SIMULATED", "pricing_kpis", "Fulfilled units at the modelled list price."
    ),
    "markdown_value_sim": Lineage(
        "DERIVED", "pricing_kpis", "List revenue less revenue."
    ),
    "cogs_sim": Lineage(
        "SIMULATED", "pricing_kpis", "Fulfilled units at the price book's cost."
    ),
    "gross_margin_sim": Lineage(
        "DERIVED", "pricing_kpis", "Revenue less the cost of goods."
    ),
    "avg_inventory_units_sim": Lineage(
        "SIMULATED", "stock_ledger", "The mean of the ledger's daily closing stock."
    ),
    "avg_inventory_value_sim": Lineage(
        "SIMULATED", "stock_ledger", "The mean closing stock at the price book's cost."
    ),
    "stockout_days_sim": Lineage(
        "SIMULATED", "stock_ledger", "Days on which the modelled stock fell short."
    ),
    "promo_days": Lineage(
        "REAL",
        "merged_sales",
        "Days on which an item of the family was recorded as promoted.",
    ),
    "ordered_qty_sim": Lineage(
        "SIMULATED",
        _PURCHASE_ORDER_STAGE,
        "What the lines received in the month had ordered.",
    ),
    "received_qty_sim": Lineage(
        "SIMULATED", _PURCHASE_ORDER_STAGE, "What those lines delivered."
    ),
    "po_value_sim": Lineage(
        "SIMULATED", _PURCHASE_ORDER_STAGE, "The ordered quantity at the agreed price."
    ),
    "ppv_total_sim": Lineage(
        "SIMULATED",
        _PURCHASE_ORDER_STAGE,
        "Agreed price less standard cost, on the received quantity.",
    ),
    "on_time_lines_sim": Lineage(
        "SIMULATED", _PURCHASE_ORDER_STAGE, "Lines received by their requested date."
    ),
    "in_full_lines_sim": Lineage(
        "SIMULATED", _PURCHASE_ORDER_STAGE, "Lines that delivered all that was ordered."
    ),
    "avg_lead_time_days_sim": Lineage(
        "SIMULATED",
        _PURCHASE_ORDER_STAGE,
        "The mean of the days from order to receipt.",
    ),
    "break_even_uplift_pct_sim": Lineage(
        "DERIVED",
        "break_even_grid",
        "The volume that the modelled discount must add to keep the margin.",
    ),
    "estimated_observational_uplift_pct": Lineage(
        "OBSERVATIONAL_ESTIMATE",
        "promo_uplift",
        "Promoted against comparable days. An association; it is not causal.",
    ),
}
MEASURE_TIERS = {measure: lineage.tier for measure, lineage in LINEAGE.items()}


def commercial_mart(monthly_totals: DataFrame) -> DataFrame:
    """Build volume, financial, stock and availability measures per month and series from priced ledger totals."""
    revenue = F.col("fulfilled_revenue")
    cogs = F.col("fulfilled_cogs")
    measures = {
        "revenue_sim": revenue,
        "list_revenue_sim": F.col("list_revenue"),
        "markdown_value_sim": F.col("list_revenue") - revenue,
        "cogs_sim": cogs,
        "gross_margin_sim": revenue - cogs,
        "avg_inventory_units_sim": ratio("stock_units", "rows"),
        "avg_inventory_value_sim": ratio("stock_value", "rows"),
    }
    return monthly_totals.select(
        "month_start",
        *SERIES_KEY,
        F.col("rows").cast("int").alias("days"),
        "observed_units",
        F.col("fulfilled_units").alias("fulfilled_units_sim"),
        F.col("unfulfilled_units").alias("unfulfilled_units_sim"),
        *(
            snap_to_zero(expr, COMMERCIAL_ZERO_TOLERANCE).alias(name)
            for name, expr in measures.items()
        ),
        F.col("stockout_days").cast("int").alias("stockout_days_sim"),
        F.col("promo_days").cast("int"),
    )


def procurement_mart(orders: DataFrame) -> DataFrame:
    """Aggregate received order lines by receipt month, series and supplier."""
    additive_columns = ["ordered_qty", "received_qty", "po_value", "ppv_total"]
    received_lines = orders.dropna(subset="receipt_date")
    return received_lines.groupBy(
        month_start("receipt_date").alias("month_start"), *SERIES_KEY, "supplier_id"
    ).agg(
        F.count("*").cast("int").alias("po_lines"),
        *(
            snap_to_zero(sum_or_zero(name), PROCUREMENT_ZERO_TOLERANCE).alias(
                f"{name}_sim"
            )
            for name in additive_columns
        ),
        F.count_if("on_time_flag").cast("int").alias("on_time_lines_sim"),
        F.count_if("in_full_flag").cast("int").alias("in_full_lines_sim"),
        F.avg("actual_lead_time_days").alias("avg_lead_time_days_sim"),
    )


def build_family_dimension(
    pricing: DataFrame, economics: DataFrame, families: DataFrame, sourcing: DataFrame
) -> DataFrame:
    """Join each family that has sales to its price book entry, supplier, margin and promotion measures."""
    costs = build_product_cost_dimension(families)
    return (
        with_family_group(pricing, families)
        .join(costs, "family")
        .join(sourcing, "family")
        .join(economics.select("family", *PROMOTION_MEASURES), "family", "left")
        .select(
            "family",
            "family_group",
            *costs.columns[1:],
            "sourcing_group",
            "primary_supplier_id",
            "gross_margin_pct_sim",
            "markdown_pct_sim",
            *PROMOTION_MEASURES,
        )
    )


def get_measure_label(
    measure: str, title: str | None = None, tiers: Mapping[str, str] = MEASURE_TIERS
) -> str:
    """Return a measure's display label. Modelled measures always get a provenance suffix."""
    tier = tiers.get(measure)
    if tier not in TIER_SUFFIXES:
        reason = f"the unknown provenance tier {tier}" if tier else "no provenance tier"
        raise SchemaError(f"measure {measure} has {reason}")
    if measure.endswith(MODELLED_SUFFIX) and not TIER_SUFFIXES[tier]:
        raise SchemaError(f"modelled measure {measure} may not be shown as real")
    return (title or measure) + TIER_SUFFIXES[tier]


def get_measure_labels(
    mart: DataFrame, tiers: Mapping[str, str] = MEASURE_TIERS
) -> dict[str, str]:
    """Return the label of each measure in a mart, reading only its schema. Raises if a measure has no valid tier."""
    return {
        measure: get_measure_label(measure, tiers=tiers)
        for measure in mart.columns
        if measure not in NON_MEASURE_COLUMNS
    }


def measure_provenance(
    marts: Mapping[str, DataFrame], tiers: Mapping[str, str] = MEASURE_TIERS
) -> DataFrame:
    """Return one row per mart measure with its provenance tier, label and control total (column sum)."""

    def build_provenance_rows(mart_name: str, mart: DataFrame) -> DataFrame:
        measures = explode_records(
            {
                "mart": mart_name,
                "measure": measure,
                "provenance_tier": tiers[measure],
                "label": label,
                "control_total": sum_or_zero(measure).cast("double"),
            }
            for measure, label in get_measure_labels(mart, tiers).items()
        )
        return mart.agg(measures)

    return union_all(build_provenance_rows(name, mart) for name, mart in marts.items())


def measure_lineage(
    marts: Mapping[str, DataFrame], family_dimension: DataFrame
) -> DataFrame:
    """Return the lineage, row count and null count of every mart measure and both promotion measures."""

    def build_lineage_rows(table_name: str, table: DataFrame) -> DataFrame:
        measures = explode_records(
            {
                "measure": measure,
                "model_table": table_name,
                "provenance_tier": LINEAGE[measure].tier,
                "label": label,
                "source_stage": LINEAGE[measure].stage,
                "note": LINEAGE[measure].note,
                "row_count": F.count("*"),
                "null_count": F.count_if(F.isnull(measure)),
            }
            for measure, label in get_measure_labels(table).items()
        )
        return table.agg(measures)

    tables = {**marts, "family_dimension": family_dimension.select(*PROMOTION_MEASURES)}
    return union_all(build_lineage_rows(name, table) for name, table in tables.items())
