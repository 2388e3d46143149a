"""Table specs for all job outputs. The same spec is used for writing and reading.

Columns ending in _sim depend on modelled prices, costs or stock rather than on observed data alone.
"""

from pyspark.sql import DataFrame

from tallyshelf.errors import SchemaError
from tallyshelf.sources.inputs import SOURCES
from tallyshelf.sources.schema import TableSpec, SchemaViolation

_SALES_SCHEMA = SOURCES["daily_sales"].columns
_SERIES_DAY_SCHEMA = "sale_date date, store_nbr bigint, family string"
_STORE_SCHEMA = "city string, province string, store_type string, store_cluster int"
_HOLIDAY_SCHEMA = "holiday_type string, holiday_description string, is_holiday boolean"
_MERGED_SCHEMA = f"{_SALES_SCHEMA}, {_STORE_SCHEMA}, oil_price double, transaction_count int, {_HOLIDAY_SCHEMA}"
_FEATURES_SCHEMA = """year int, month int, day int, day_of_week int, day_of_year int, week_of_year int, quarter int,
    is_weekend boolean, is_month_start boolean, is_month_end boolean, is_payday boolean,
    store_first_active_date date, days_since_store_open int"""
_INVENTORY_KPIS_SCHEMA = """observed_units double, fulfilled_units double, unfulfilled_units double, receipts double,
    fulfilled_cogs double, fulfilled_margin double, avg_inventory_units double, avg_inventory_value double,
    opening_stock_start double, sell_through_pct_sim double, simulated_demand_fulfillment_rate_pct double,
    stock_turnover_pa_sim double, weeks_of_supply_sim double, gmroi_pa_sim double,
    simulated_oos_day_rate_pct double, zero_stock_day_rate_pct_sim double"""
_PRICING_KPIS_SCHEMA = """observed_units double, fulfilled_units_sim double, demand_revenue_sim double, revenue_sim double,
    unfulfilled_revenue_sim double, list_revenue_sim double, markdown_value_sim double, cogs_sim double,
    gross_margin_sim double, avg_inventory_value_sim double, gross_margin_pct_sim double, markdown_pct_sim double,
    price_realisation_pct_sim double, revenue_shortfall_pct_sim double, avg_list_price_sim double,
    avg_net_price_sim double, avg_unit_cost_sim double"""
_MARGIN_BRIDGE_SCHEMA = "margin_change_sim double, volume_effect_sim double, price_effect_sim double, cost_effect_sim double"
_SCENARIO_ASSUMPTION_SCHEMA = (
    "scenario string, elasticity_assumption double, scenario_description string"
)
_SCENARIO_SCORES_SCHEMA = """family string, price_change_pct double, demand_units_sim double, fulfilled_units_sim double,
    net_price_sim double, unit_cost_sim double, revenue_sim double, cogs_sim double, gross_margin_sim double,
    markdown_value_sim double, procurement_spend_sim double, avg_inventory_value_sim double,
    demand_fulfillment_rate_pct_sim double, simulated_oos_day_rate_pct double"""
_MART_MEASURES_SCHEMA = """days int, observed_units double, fulfilled_units_sim double, unfulfilled_units_sim double,
    revenue_sim double, list_revenue_sim double, markdown_value_sim double, cogs_sim double, gross_margin_sim double,
    avg_inventory_units_sim double, avg_inventory_value_sim double, stockout_days_sim int, promo_days int"""
_WEEKLY_SCORES_SCHEMA = "quarter_start date, week_start date, scored_rows bigint, rmsle double, benchmark_rmsle double"
_UPLOAD_SCHEMA = "feed_id bigint, store_nbr bigint, received_at timestamp"
_ACCEPTED_UPLOAD_SCHEMA = (
    f"{_UPLOAD_SCHEMA}, sale_date date, family string, units double, onpromotion int"
)
_REJECTED_UPLOAD_SCHEMA = f"{_UPLOAD_SCHEMA}, status string, csv_line string"
_SUPPLIER_WEEK_SCHEMA = """supplier_id string, week_start date, po_lines bigint, on_time_lines bigint, in_full_lines bigint,
    spend double"""

# Output table specs, keyed by job name.
_OUTPUTS_BY_JOB = {
    "source_quality_checks": [
        TableSpec(
            "source_quality_checks",
            "check_name string, violations bigint, passed boolean",
            "csv",
        ),
        TableSpec("unknown_stores", "store_nbr bigint, sales_rows bigint", "csv"),
        TableSpec("missing_dates", "calendar_date date", "csv"),
        TableSpec("negative_sales", _SALES_SCHEMA),
    ],
    "merged_sales": [TableSpec("merged_sales", _MERGED_SCHEMA, by_month=True)],
    "cleaned_sales": [
        TableSpec(
            "cleaned_sales",
            f"{_MERGED_SCHEMA}, transactions_missing boolean, {_FEATURES_SCHEMA}, sales_outlier_flag boolean",
            by_month=True,
        ),
        TableSpec("store_openings", "store_nbr bigint, store_first_active_date date"),
    ],
    "forecast_frame": [
        TableSpec(
            "forecast_frame",
            f"{SOURCES['forecast_horizon'].columns}, {_STORE_SCHEMA}, oil_price double, {_HOLIDAY_SCHEMA}, {_FEATURES_SCHEMA}",
        ),
    ],
    "sales_insights": [
        TableSpec(
            "sales_insights",
            """growth_pct double, weekend_uplift_pct double, holiday_uplift_pct double, payday_uplift_pct double,
            promo_uplift_pct double, top3_families array<string>, top3_share_pct double,
            oil_sales_correlation double""",
            "json",
        ),
    ],
    "kpi_report": [
        TableSpec("kpi_report", "kpi string, kpi_value double"),
        TableSpec("kpi_headline", "kpi string, kpi_value double", "csv"),
        TableSpec(
            "kpi_store",
            f"""store_nbr bigint, {_STORE_SCHEMA}, total_units double, avg_daily_units double, avg_units_per_row double,
            sales_rank bigint, mid_rank bigint""",
            "csv",
        ),
        TableSpec(
            "kpi_category",
            """family string, total_units double, avg_units_per_row double, share_pct double, category_rank bigint,
            avg_units_no_promo double, avg_units_with_promo double, promo_uplift_pct double""",
            "csv",
        ),
        TableSpec(
            "kpi_monthly",
            """month_start date, total_units double, avg_oil_price double, holiday_rows bigint, holiday_days bigint,
            yoy_growth_pct double""",
            "csv",
        ),
    ],
    "warehouse_kpis": [
        TableSpec(
            "warehouse_kpis",
            """period string, total_units double, trading_days bigint, zero_rows_pct double, avg_oil_price double,
            row_weighted_daily_units double, yoy_pct double""",
            "csv",
        ),
        TableSpec(
            "warehouse_store_ranking",
            """store_nbr bigint, city string, province string, store_type string, total_units double,
            avg_units_per_row double, sales_rank bigint""",
            "csv",
        ),
        TableSpec(
            "warehouse_family_shares",
            "family string, total_units double, share_pct double, avg_units_per_row double, category_rank bigint",
            "csv",
        ),
    ],
    "baseline_scores": [
        TableSpec(
            "baseline_scores",
            "model string, scored_rows bigint, rmsle double, is_best boolean",
            "json",
        ),
    ],
    "forecast_holdout": [
        TableSpec(
            "forecast_holdout",
            f"id bigint, {_SERIES_DAY_SCHEMA}, units double, predicted_units double",
        ),
        TableSpec(
            "forecast_model_comparison",
            """model string, scored_rows bigint, rmsle double, best_baseline_rmsle double, improvement_pct double,
            status string, is_selected boolean""",
            "json",
        ),
        TableSpec(
            "forecast_feature_importance",
            "feature string, importance double, importance_rank int",
            "csv",
        ),
    ],
    "forecast_publish": [
        TableSpec(
            "forecast_publish",
            f"id bigint, {_SERIES_DAY_SCHEMA}, forecast_units double",
        ),
        TableSpec("forecast_by_id", "id bigint, forecast_units double", "csv"),
    ],
    "forecast_by_cluster": [
        TableSpec(
            "forecast_by_cluster",
            f"id bigint, {_SERIES_DAY_SCHEMA}, store_cluster int, units double, predicted_units double",
        ),
        TableSpec(
            "cluster_scores",
            "store_cluster int, scored_rows bigint, rmsle double",
            "csv",
        ),
    ],
    "forecast_monitoring": [
        TableSpec(
            "forecast_monitoring", f"{_WEEKLY_SCORES_SCHEMA}, status string", "csv"
        ),
        TableSpec("forecast_alerts", _WEEKLY_SCORES_SCHEMA, "csv"),
    ],
    "forecast_order_proposal": [
        TableSpec(
            "forecast_order_proposal",
            """store_nbr bigint, family string, supplier_id string, order_multiple int, forecast_units double,
            stock_on_hand double, overdue_qty double, inbound_qty double, net_need double, proposed_qty double,
            remainder_units double""",
        ),
        TableSpec(
            "unorderable_series",
            "store_nbr bigint, family string, supplier_id string, order_multiple int, forecast_units double",
        ),
    ],
    "star_schema_export": [
        TableSpec(
            "fact_sales_actual",
            f"""{_SERIES_DAY_SCHEMA}, units double, onpromotion int, is_holiday boolean, is_payday boolean,
            is_weekend boolean, sales_outlier_flag boolean, transaction_count int""",
            by_month=True,
        ),
        TableSpec(
            "fact_sales_forecast", f"{_SERIES_DAY_SCHEMA}, forecast_units double"
        ),
        TableSpec(
            "dim_store",
            f"store_nbr bigint, {_STORE_SCHEMA}, in_master boolean, store_first_active_date date",
            "csv",
        ),
        TableSpec(
            "dim_date",
            """calendar_date date, year int, month int, month_name string, day int, day_of_week int,
            day_name string, week_of_year int, quarter int, is_weekend boolean, is_month_start boolean,
            is_month_end boolean, is_payday boolean, is_holiday boolean""",
            "csv",
        ),
        TableSpec("dim_family", "family string, family_group string", "csv"),
        TableSpec(
            "star_schema_export",
            """table_name string, row_count bigint, first_date date, last_date date, total_units double,
            orphan_rows bigint""",
            "json",
        ),
    ],
    "priced_sales": [
        TableSpec(
            "priced_sales",
            f"""{_SERIES_DAY_SCHEMA}, units double, onpromotion int, list_price_sim double, discount_pct_sim double,
            net_price_sim double, unit_cost_sim double, revenue_sim double, cogs_sim double,
            gross_margin_sim double""",
            by_month=True,
            observed=("sale_date", "store_nbr", "family", "units", "onpromotion"),
        ),
        TableSpec(
            "dim_product_cost",
            "family string, base_price_sim double, cost_ratio_sim double, target_gross_margin_pct_sim double",
            "csv",
            observed=("family",),
        ),
        TableSpec(
            "dim_store_price",
            "store_nbr bigint, store_price_index_sim double",
            "csv",
            observed=("store_nbr",),
        ),
        TableSpec("unpriced_families", "family string, sales_rows bigint", "csv"),
    ],
    "family_sourcing": [
        TableSpec(
            "family_sourcing",
            "family string, sourcing_group string, primary_supplier_id string, secondary_supplier_id string",
            "csv",
        ),
        TableSpec(
            "thin_sourcing_groups", "sourcing_group string, families bigint", "csv"
        ),
    ],
    "replenishment_orders": [
        TableSpec(
            "replenishment_orders",
            """store_nbr bigint, family string, requested_delivery_date date, order_multiple int,
            cumulative_target double, cumulative_ordered double, ordered_qty double, standard_cost double""",
        ),
        TableSpec("unsourced_families", "family string, sourcing_group string", "csv"),
    ],
    "purchase_order_fact": [
        TableSpec(
            "purchase_order_fact",
            """po_line_id bigint, po_id string, order_date date, requested_delivery_date date, receipt_date date,
            store_nbr bigint, family string, supplier_id string, planned_lead_time_days int,
            actual_lead_time_days int, ordered_qty double, received_qty double, standard_cost double,
            po_unit_price double, po_value double, received_value double, ppv_per_unit double, ppv_total double,
            on_time_flag boolean, in_full_flag boolean, issue string""",
        ),
    ],
    "purchase_order_audit": [
        TableSpec(
            "purchase_order_audit",
            "check_name string, violations bigint, max_deviation double, passed boolean",
            "csv",
        ),
    ],
    "stock_ledger": [
        TableSpec(
            "stock_ledger",
            f"""{_SERIES_DAY_SCHEMA}, observed_units double, receipts double, opening_stock double, available double,
            fulfilled_units_sim double, unfulfilled_units_sim double, closing_stock double,
            inventory_value_at_cost_sim double, fulfilled_revenue_sim double, fulfilled_cogs_sim double,
            fulfilled_margin_sim double, stockout_day_sim boolean, zero_stock_day_sim boolean""",
            by_month=True,
        ),
        TableSpec("inventory_kpis", f"family string, {_INVENTORY_KPIS_SCHEMA}", "csv"),
        TableSpec(
            "store_inventory_kpis", f"store_nbr bigint, {_INVENTORY_KPIS_SCHEMA}", "csv"
        ),
        TableSpec(
            "unbooked_receipts",
            """store_nbr bigint, family string, booking string, po_lines bigint, receipt_days bigint,
            received_qty double""",
        ),
    ],
    "stock_period_close": [
        TableSpec(
            "stock_period_close",
            """store_nbr bigint, family string, opening_stock double, receipts double, fulfilled_units double,
            unfulfilled_units double, closing_stock double, stockout_days bigint, year int""",
            partition_by=("year",),
        ),
    ],
    "pricing_kpis": [
        TableSpec("pricing_kpis", f"family string, {_PRICING_KPIS_SCHEMA}", "csv"),
        TableSpec(
            "store_pricing_kpis",
            f"store_nbr bigint, {_PRICING_KPIS_SCHEMA}, price_position_vs_chain_pct_sim double",
            "csv",
        ),
        TableSpec(
            "margin_bridge",
            f"family string, year int, bridge_case string, {_MARGIN_BRIDGE_SCHEMA}",
            "csv",
        ),
        TableSpec("margin_bridge_totals", f"year int, {_MARGIN_BRIDGE_SCHEMA}", "csv"),
        TableSpec(
            "ledger_months",
            """store_nbr bigint, family string, month_start date, dates bigint, first_date date, last_date date,
            rows bigint, promo_days bigint, stockout_days bigint, zero_stock_days bigint, observed_units double,
            fulfilled_units double, unfulfilled_units double, receipts double, opening_stock_start double,
            stock_units double, stock_value double, fulfilled_revenue double, fulfilled_cogs double,
            fulfilled_margin double, demand_revenue double, revenue double, unfulfilled_revenue double,
            list_revenue double, cogs double""",
            stored_as="ledger_months_sim",
        ),
    ],
    "break_even_grid": [
        TableSpec(
            "break_even_grid",
            """family string, price_change_pct int, baseline_units_sim double, baseline_revenue_sim double,
            baseline_margin_sim double, margin_rate_sim double, avg_net_price_sim double, avg_unit_cost_sim double,
            new_price_sim double, break_even_volume_ratio_sim double, break_even_volume_change_pct_sim double,
            feasibility_flag string, below_cost_flag boolean""",
            "csv",
        ),
        TableSpec(
            "elasticity_grid",
            """family string, price_change_pct int, elasticity_assumption double, new_price_sim double,
            volume_ratio_sim double, new_units_sim double, new_revenue_sim double, new_cogs_sim double,
            new_margin_sim double, revenue_change_vs_baseline_pct double, margin_change_vs_baseline_pct double,
            below_cost_flag boolean, trades_revenue_for_margin boolean""",
            "csv",
        ),
        TableSpec(
            "chain_break_even",
            """price_change_pct int, margin_rate_sim double, break_even_volume_ratio_sim double,
            break_even_volume_change_pct_sim double, feasibility_flag string""",
            "csv",
        ),
        TableSpec(
            "price_volume_regression",
            "family string, n_rows bigint, log_log_slope double, r_squared double, interpretation_warning string",
            "csv",
            stored_as="diagnostic_price_volume_regression",
        ),
    ],
    "promo_uplift": [
        TableSpec(
            "promo_uplift",
            """family string, promo_days bigint, promo_days_excluded bigint, observed_units_on_promo double,
            expected_units_observational double, estimated_observational_uplift_pct double,
            baseline_l1_share_pct double, baseline_l2_share_pct double, baseline_l3_share_pct double,
            baseline_l4_share_pct double, baseline_l5_share_pct double, median_promotion_breadth double""",
            "csv",
            stored_as="promo_uplift_observational",
        ),
        TableSpec(
            "promo_breadth_response",
            """family string, breadth_decile int, promo_days bigint, observed_units double,
            expected_units_observational double, median_promotion_breadth double,
            estimated_observational_uplift_pct double""",
            "csv",
            stored_as="promo_breadth_response_observational",
        ),
        TableSpec(
            "promo_falsification",
            """family string, real_estimated_uplift_pct double, placebo_estimated_uplift_pct double,
            placebo_days bigint, placebo_observed_units double, placebo_expected_units double,
            placebo_calendar_coverage_pct double""",
            "csv",
            stored_as="diagnostic_promo_falsification",
        ),
        TableSpec(
            "promo_diagnostics_report",
            """scope string, family string, observed_units_on_promo double, expected_units_observational double,
            real_estimated_uplift_pct double, placebo_days bigint, placebo_observed_units double,
            placebo_expected_units double, placebo_estimated_uplift_pct double, placebo_calendar_coverage_pct double,
            cross_family_observed_units_real double, cross_family_expected_units_real double,
            cross_family_displacement_real_pct double, cross_family_observed_units_placebo double,
            cross_family_expected_units_placebo double, cross_family_displacement_placebo_pct double,
            interpretation_warning string""",
            "csv",
            stored_as="diagnostic_promo_report",
        ),
        TableSpec(
            "promo_chain_summary",
            """uplift_pct double, placebo_uplift_pct double, displacement_real_pct double,
            displacement_placebo_pct double, decile1_breadth double, decile1_uplift_pct double,
            decile10_breadth double, decile10_uplift_pct double""",
            "csv",
        ),
        TableSpec(
            "promo_economics",
            """family string, promo_days bigint, observed_units_on_promo double,
            expected_units_observational double, avg_list_price_sim double, avg_promo_price_sim double,
            avg_unit_cost_sim double, gm_promotion_scenario_sim double, gm_baseline_scenario_sim double,
            incremental_gross_margin_sim double, markdown_investment_sim double, promo_roi_sim double,
            list_margin_rate_sim double, discount_depth_pct_sim double, break_even_uplift_pct_sim double,
            estimated_observational_uplift_pct double, uplift_gap_vs_break_even_pct_points double""",
            "csv",
            stored_as="promo_economics_sim",
        ),
    ],
    "scenario_summary": [
        TableSpec(
            "scenario_scores",
            f"scenario string, {_SCENARIO_SCORES_SCHEMA}",
            "csv",
            what_if=True,
        ),
        TableSpec(
            "scenario_summary",
            """scenario string, revenue_sim double, gross_margin_sim double, markdown_value_sim double,
            procurement_spend_sim double, avg_inventory_value_sim double, fulfilled_units_sim double,
            demand_units_sim double, gross_margin_pct_sim double, demand_fulfillment_rate_pct_sim double,
            oos_day_rate_pct_sim double, families_touched bigint, revenue_change_vs_baseline_pct double,
            gross_margin_change_vs_baseline_pct double, markdown_value_change_vs_baseline_pct double,
            procurement_spend_change_vs_baseline_pct double, avg_inventory_value_change_vs_baseline_pct double""",
            "csv",
            what_if=True,
        ),
        TableSpec(
            "scenario_assumption_scores",
            f"{_SCENARIO_ASSUMPTION_SCHEMA}, {_SCENARIO_SCORES_SCHEMA}",
            "csv",
            what_if=True,
        ),
        TableSpec(
            "scenario_assumption_report",
            f"""{_SCENARIO_ASSUMPTION_SCHEMA}, revenue_sim double, gross_margin_sim double, markdown_value_sim double,
            procurement_spend_sim double, avg_inventory_value_sim double, revenue_change_vs_baseline_pct double,
            gross_margin_change_vs_baseline_pct double, raises_margin boolean, depends_on_assumption boolean""",
            "csv",
            what_if=True,
        ),
        TableSpec("uncovered_families", "family string", "csv"),
    ],
    "commercial_monthly_mart": [
        TableSpec(
            "commercial_monthly_mart",
            f"month_start date, store_nbr bigint, family string, {_MART_MEASURES_SCHEMA}",
        ),
        TableSpec(
            "procurement_monthly_mart",
            """month_start date, store_nbr bigint, family string, supplier_id string, po_lines int,
            ordered_qty_sim double, received_qty_sim double, po_value_sim double, ppv_total_sim double,
            on_time_lines_sim int, in_full_lines_sim int, avg_lead_time_days_sim double""",
        ),
        TableSpec(
            "family_dimension",
            """family string, family_group string, base_price_sim double, cost_ratio_sim double,
            target_gross_margin_pct_sim double, sourcing_group string, primary_supplier_id string,
            gross_margin_pct_sim double, markdown_pct_sim double, break_even_uplift_pct_sim double,
            estimated_observational_uplift_pct double""",
            "csv",
        ),
        TableSpec(
            "supplier_dimension",
            f"""{SOURCES["supplier_master"].columns}, families_primary bigint, dearer_but_more_punctual bigint,
            terms_in_bounds boolean""",
            "csv",
        ),
        TableSpec(
            "measure_provenance",
            "mart string, measure string, provenance_tier string, label string, control_total double",
            "csv",
        ),
        TableSpec(
            "measure_lineage",
            """measure string, model_table string, provenance_tier string, label string, source_stage string,
            note string, row_count bigint, null_count bigint""",
            "csv",
        ),
    ],
    "layer_reconciliation": [
        TableSpec(
            "layer_reconciliation",
            "audit string, compared bigint, left_total double, right_total double, failures bigint, passed boolean",
            "csv",
        ),
    ],
    "sales_feed_validation": [
        TableSpec("feed_accepted", _ACCEPTED_UPLOAD_SCHEMA),
        TableSpec("feed_quarantine", _REJECTED_UPLOAD_SCHEMA),
    ],
    "sales_upsert": [
        TableSpec("sales_history", _SALES_SCHEMA, by_month=True),
        TableSpec(
            "sales_corrections",
            f"""{_SERIES_DAY_SCHEMA}, units double, onpromotion int, id bigint, source_units double,
            source_onpromotion int, feed_id bigint, received_at timestamp, year int""",
            partition_by=("year",),
        ),
        TableSpec("merge_quarantine", _REJECTED_UPLOAD_SCHEMA),
    ],
    "mart_incremental_refresh": [
        TableSpec(
            "current_mart",
            f"""store_nbr bigint, family string, {_MART_MEASURES_SCHEMA}, full_breadth double, corrections_digest bigint,
            starting_figures array<double>, month_start date""",
            partition_by=("month_start",),
        ),
        TableSpec(
            "starting_breadths", "family string, onpromotion int, frequency bigint"
        ),
    ],
    "stock_restatement": [
        TableSpec(
            "stock_restatement",
            f"""{_SERIES_DAY_SCHEMA}, is_new boolean, old_observed_units double, new_observed_units double,
            old_unfulfilled_units double, new_unfulfilled_units double, old_closing_stock double,
            new_closing_stock double""",
        ),
    ],
    "stream_store_day_totals": [
        TableSpec(
            "upload_log",
            f"{_ACCEPTED_UPLOAD_SCHEMA}, batch_id int, level int",
            partition_by=("level",),
        ),
        TableSpec(
            "upload_quarantine",
            f"{_REJECTED_UPLOAD_SCHEMA}, batch_id int",
            partition_by=("batch_id",),
        ),
        TableSpec(
            "store_day_totals",
            """store_nbr bigint, sale_date date, families bigint, total_units double, promoted_families bigint,
            last_received_at timestamp, sale_month date""",
            partition_by=("sale_month",),
        ),
    ],
    "stream_outlier_alerts": [
        TableSpec(
            "outlier_alerts",
            f"feed_id bigint, received_at timestamp, {_SERIES_DAY_SCHEMA}, units double, threshold double, batch_id int",
            partition_by=("batch_id",),
        ),
    ],
    "stream_supplier_service": [
        TableSpec(
            "service_log",
            f"{_SUPPLIER_WEEK_SCHEMA}, batch_id int, level int",
            partition_by=("level",),
        ),
        TableSpec("supplier_service", f"{_SUPPLIER_WEEK_SCHEMA}, on_time_pct double"),
    ],
    "stream_stock_position": [
        TableSpec(
            "sales_log",
            f"{_SERIES_DAY_SCHEMA}, units double, batch_id int, level int, bucket int",
            partition_by=("level", "bucket"),
        ),
        TableSpec(
            "stock_positions",
            """store_nbr bigint, family string, first_date date, last_date date, closing_stock double,
            unfulfilled_units double, stockout_days bigint, last_stockout_date date, bucket int""",
            partition_by=("bucket",),
        ),
    ],
}

TABLES = {table.name: table for tables in _OUTPUTS_BY_JOB.values() for table in tables}
PRODUCERS = {
    table.name: job for job, tables in _OUTPUTS_BY_JOB.items() for table in tables
}


def get_job_outputs(job: str) -> list[str]:
    """Return the names of the tables that a job writes."""
    return [table.name for table in _OUTPUTS_BY_JOB[job]]


def get_table_spec(name: str) -> TableSpec:
    """Return the spec of an output table. Raise `SchemaError` if it is not in the catalog."""
    if name not in TABLES:
        raise SchemaError(f"{name}: unknown table; declare it in the catalog first")
    return TABLES[name]


def violations(name: str, df: DataFrame) -> list[SchemaViolation]:
    """Check `df` against the spec of output table `name` and return all schema violations."""
    return (
        TABLES[name].violations(df)
        if name in TABLES
        else [SchemaViolation("unknown_table")]
    )


def select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    """Select the columns of output table `name` in declared order, dropping any extra columns."""
    return df.select(*get_table_spec(name).types)
