"""Management dashboard metrics built from the two monthly marts. Every rate is a ratio of sums."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.quantities import (
    exact_sum,
    exact_sum_columns,
    sum_or_zero,
    sum_columns,
)
from tallyshelf.functions.ratios import percent, ratio, round_significant, weighted_mean
from tallyshelf.operators.frames import (
    UNKNOWN,
    scalar_aggregate,
    explode_records,
    expand_for_cube,
)
from tallyshelf.operators.marts import PROMOTION_MEASURES
from tallyshelf.operators.merge import join_store_attributes
from tallyshelf.operators.ordering import number_few_rows

_HEADLINE_MEASURES = [
    "revenue_sim",
    "gross_margin_sim",
    "gross_margin_pct",
    "markdown_pct",
    "po_value_sim",
    "fulfillment_pct",
    "oos_day_rate_pct",
]
TOP_N_FAMILIES = 10

# Stored measures used by the panels. Each must have lineage before it can be displayed.
PANEL_MEASURES = {
    "revenue_sim",
    "gross_margin_sim",
    "markdown_value_sim",
    "list_revenue_sim",
    "observed_units",
    "fulfilled_units_sim",
    "stockout_days_sim",
    "avg_inventory_value_sim",
    *PROMOTION_MEASURES,
}


def _total_aggregates() -> list[Column]:
    """Return sum expressions for the commercial mart. They can also re-aggregate their own output."""
    return [
        *sum_columns(
            "revenue_sim", "gross_margin_sim", "markdown_value_sim", "list_revenue_sim"
        ),
        *exact_sum_columns(
            "observed_units", "fulfilled_units_sim", "unfulfilled_units_sim"
        ),
        *sum_columns("stockout_days_sim", "days", "avg_inventory_value_sim"),
    ]


def _rate_columns() -> dict[str, Column]:
    return {
        "gross_margin_pct": percent("gross_margin_sim", "revenue_sim"),
        "markdown_pct": percent("markdown_value_sim", "list_revenue_sim"),
        "fulfillment_pct": percent("fulfilled_units_sim", "observed_units"),
        "oos_day_rate_pct": percent("stockout_days_sim", "days"),
    }


def _with_sourcing_group(df: DataFrame, families: DataFrame) -> DataFrame:
    return df.join(families.select("family", "sourcing_group"), "family", "left")


def filter_mart(
    mart: DataFrame,
    families: DataFrame,
    first_month: date | None = None,
    last_month: date | None = None,
    sourcing_group: str | None = None,
) -> DataFrame:
    """Filter a mart by an inclusive month range and a sourcing group. Each filter is optional."""
    if first_month:
        mart = mart.filter(F.col("month_start") >= first_month.replace(day=1))
    if last_month:
        mart = mart.filter(F.col("month_start") <= last_month)
    if sourcing_group is not None:
        mart = mart.join(
            families.filter(F.col("sourcing_group") == sourcing_group),
            "family",
            "left_semi",
        )
    return mart


def compute_headline_metrics(
    commercial: DataFrame, procurement: DataFrame
) -> DataFrame:
    """Aggregate the marts, or their `filter_mart` output, into a single row of headline metrics."""
    spend = scalar_aggregate(procurement, sum_or_zero("po_value_sim"))
    return (
        commercial.agg(*_total_aggregates())
        .withColumns({**_rate_columns(), "po_value_sim": spend})
        .select(*_HEADLINE_MEASURES)
    )


def executive_kpis(
    commercial: DataFrame, procurement: DataFrame, families: DataFrame
) -> DataFrame:
    """Compute headline metrics by year and sourcing group, including '(all)' totals for each dimension."""
    keys = ["period", "sourcing_group"]

    def aggregate_mart(mart: DataFrame, agg_exprs: list[Column]) -> DataFrame:
        yearly_totals = mart.groupBy(
            F.date_format("month_start", "yyyy").alias("period"), "family"
        ).agg(*agg_exprs)
        return (
            expand_for_cube(_with_sourcing_group(yearly_totals, families), *keys)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    totals = aggregate_mart(commercial, _total_aggregates()).join(
        aggregate_mart(procurement, sum_columns("po_value_sim")), keys, "left"
    )
    return (
        totals.fillna({"po_value_sim": 0.0})
        .withColumns(_rate_columns())
        .select(*keys, *_HEADLINE_MEASURES)
    )


def mart_rollups(commercial: DataFrame) -> DataFrame:
    """Roll up the commercial mart by month and by family, ranking by revenue within each grain."""
    monthly_totals = commercial.groupBy("month_start", "family").agg(
        *_total_aggregates()
    )
    rollups = (
        monthly_totals.withColumn("month", F.date_format("month_start", "yyyy-MM"))
        .unpivot(monthly_totals.columns[2:], ["month", "family"], "grain", "member")
        .groupBy("grain", "member")
        .agg(*_total_aggregates())
        .withColumnRenamed("avg_inventory_value_sim", "summed_inventory_value_sim")
        .withColumns(_rate_columns())
    )
    ranked = number_few_rows(
        rollups, [F.desc("revenue_sim"), "member"], within=["grain"]
    )
    return ranked.select(*rollups.columns, F.col("position").alias("revenue_rank"))


def build_panels(commercial: DataFrame, family_dimension: DataFrame) -> DataFrame:
    """Build the monthly trend and family panels by year and sourcing group, including '(all)' totals for each."""
    keys = ["period", "sourcing_group"]
    uplift_gap = F.col("estimated_observational_uplift_pct") - F.col(
        "break_even_uplift_pct_sim"
    )
    monthly_totals = (
        commercial.groupBy("month_start", "family")
        .agg(*_total_aggregates())
        .join(
            family_dimension.select(
                "family", "sourcing_group", uplift_gap.alias("gap")
            ),
            "family",
            "left",
        )
        .withColumn("period", F.date_format("month_start", "yyyy"))
    )
    grains = {
        "month": F.date_format("month_start", "yyyy-MM"),
        "family": F.col("family"),
    }
    rollups = (
        expand_for_cube(monthly_totals, *keys)
        .select(
            "*",
            explode_records(
                {"grain": grain, "member": member} for grain, member in grains.items()
            ),
        )
        .groupBy(*keys, "grain", "member")
        .agg(*_total_aggregates(), F.max("gap").alias("gap"))
        .withColumns(_rate_columns())
    )
    # Panel name -> (grain, measure, direction). Direction selects the bottom N (1), top N (-1) or all members (0).
    panel_specs = {
        "monthly_revenue": ("month", "revenue_sim", 0),
        "monthly_margin": ("month", "gross_margin_pct", 0),
        "monthly_inventory": ("month", "avg_inventory_value_sim", 0),
        "family_margin": ("family", "gross_margin_pct", 0),
        "family_markdown": ("family", "markdown_pct", 0),
        "uplift_gap": ("family", "gap", 0),
        "top_revenue": ("family", "revenue_sim", -1),
        "highest_oos": ("family", "oos_day_rate_pct", -1),
        "lowest_fulfillment": ("family", "fulfillment_pct", 1),
    }
    panel_records = explode_records(
        {
            "panel": panel,
            "panel_value": F.when(F.col("grain") == grain, F.col(measure)),
            "direction": direction,
        }
        for panel, (grain, measure, direction) in panel_specs.items()
    )
    panel_values = rollups.select(*keys, "member", panel_records).dropna(
        subset="panel_value"
    )
    sort_key = round_significant(F.col("direction") * F.col("panel_value"))
    ranked = number_few_rows(
        panel_values, [sort_key, "member"], within=[*keys, "panel"]
    )
    position = F.when(F.col("direction") != 0, F.col("position").cast("int")).alias(
        "list_position"
    )
    filtered = ranked.filter(
        (F.col("direction") == 0) | (F.col("position") <= TOP_N_FAMILIES)
    )
    return filtered.select(*keys, "panel", "member", "panel_value", position)


def supplier_rollup(procurement: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate the procurement mart by supplier and join each supplier's agreed terms.

    Lead time is reported both as an unweighted mean of mart rows, matching BI tools, and weighted by PO line count.
    """
    totals = procurement.groupBy("supplier_id").agg(
        *sum_columns(
            "po_lines",
            "ordered_qty_sim",
            "received_qty_sim",
            "po_value_sim",
            "ppv_total_sim",
        ),
        percent(F.sum("on_time_lines_sim"), F.sum("po_lines")).alias("on_time_pct"),
        percent(F.sum("in_full_lines_sim"), F.sum("po_lines")).alias("in_full_pct"),
        percent(F.sum("ppv_total_sim"), F.sum("po_value_sim")).alias(
            "ppv_pct_of_spend"
        ),
        F.avg("avg_lead_time_days_sim").alias("avg_lead_time_days_sim"),
        weighted_mean("avg_lead_time_days_sim", "po_lines").alias(
            "line_weighted_lead_time_days_sim"
        ),
    )
    supplier_terms = suppliers.select(
        "supplier_id", "supplier_name", "sourcing_group", "price_factor", "late_rate"
    )
    return totals.join(supplier_terms, "supplier_id", "left")


def bi_measures(
    commercial: DataFrame,
    procurement: DataFrame,
    families: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Compute retail and procurement measures by sourcing group and store type. Rates are fractions.

    Each mart is aggregated before the join to avoid fan-out.
    """
    keys = ["sourcing_group", "store_type"]

    def aggregate_mart(mart: DataFrame, **measures: Column) -> DataFrame:
        enriched = _with_sourcing_group(
            join_store_attributes(mart, stores), families
        ).fillna(UNKNOWN, subset=keys)
        return enriched.groupBy(*keys).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )

    fulfilled = exact_sum("fulfilled_units_sim")
    unfulfilled = exact_sum("unfulfilled_units_sim")
    retail_measures = aggregate_mart(
        commercial,
        revenue_sim=F.sum("revenue_sim"),
        gross_margin_rate=ratio(F.sum("gross_margin_sim"), F.sum("revenue_sim")),
        sell_through_rate=ratio(fulfilled, fulfilled + unfulfilled),
        avg_inventory_units=F.avg("avg_inventory_units_sim"),
        avg_inventory_value=F.avg("avg_inventory_value_sim"),
    )
    procurement_measures = aggregate_mart(
        procurement,
        spend_sim=F.sum("po_value_sim"),
        on_time_rate=ratio(F.sum("on_time_lines_sim"), F.sum("po_lines")),
        in_full_rate=ratio(F.sum("in_full_lines_sim"), F.sum("po_lines")),
        ppv_rate=ratio(F.sum("ppv_total_sim"), F.sum("po_value_sim")),
        avg_lead_time_days=F.avg("avg_lead_time_days_sim"),
    )
    return retail_measures.join(procurement_measures, keys, "full")
