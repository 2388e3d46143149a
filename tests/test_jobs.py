"""Tests for job reports, failure conditions and which outputs are skipped on failure."""

import csv
import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyshelf import AuditError, SchemaError
from tallyshelf.operators import kpis, marts
from tallyshelf.plans import management, preparation, procurement, promotions, sales
from tests.chains import HISTORY_DAYS, make_edge_case_chain, day, make_df, write_chain
from tests.comparing import SqlReference, assert_same_rows

CHAIN = make_edge_case_chain()


def values(warehouse, table: str) -> set:
    """Return the distinct values in the first column of a warehouse table."""
    return {row[0] for row in warehouse.read(table).collect()}


def write_chain_with_duplicate_row(tmp_path: Path, table: str) -> str:
    return write_chain(
        tmp_path / "raw", {**CHAIN, table: CHAIN[table] + CHAIN[table][:1]}
    )


@pytest.mark.parametrize(
    ("query", "table", "message"),
    [
        (preparation.merged_sales, "daily_sales", "repeats an id"),
        (preparation.merged_sales, "store_master", "repeats a key"),
        (preparation.forecast_frame, "store_master", "repeats a key"),
    ],
)
def test_duplicate_key_fails_merge_before_writing(
    spark, tmp_path, warehouse, query, table, message
):
    with pytest.raises(AuditError, match=message):
        query(
            spark, write_chain_with_duplicate_row(tmp_path, table), warehouse.folder.uri
        )
    assert not warehouse.folder.exists()


def test_dense_grid_rejects_duplicate_series_day(spark, tmp_path):
    with pytest.raises(AuditError, match="not series times dates"):
        preparation.dense_sales_grid(
            spark, write_chain_with_duplicate_row(tmp_path, "daily_sales")
        )


def test_quality_findings_are_written_before_failing_on_duplicate_id(
    spark, tmp_path, warehouse
):
    with pytest.raises(AuditError, match="duplicate_id, violations 1"):
        preparation.source_quality_checks(
            spark,
            write_chain_with_duplicate_row(tmp_path, "daily_sales"),
            warehouse.folder.uri,
        )
    sale_dates = {row[1] for row in CHAIN["daily_sales"]}
    assert values(warehouse, "unknown_stores") == {9, 10}
    assert (
        values(warehouse, "missing_dates")
        == set(map(day, range(HISTORY_DAYS))) - sale_dates
    )
    assert values(warehouse, "negative_sales") == {
        row[0] for row in CHAIN["daily_sales"] if row[4] < 0
    }


def test_merge_reports_null_counts(spark, awkward_dir, warehouse):
    merged = preparation.merged_sales(
        spark, awkward_dir, warehouse.folder.uri
    ).toArrow()
    null_counts = {name: merged[name].null_count for name in merged.column_names}
    assert warehouse.read_report("merged_sales") == {
        "rows": len(CHAIN["daily_sales"]),
        "nulls": null_counts,
    }


@pytest.mark.parametrize(
    ("query", "findings", "expected"),
    [
        (procurement.family_sourcing, "thin_sourcing_groups", {"SOLO", "NOBODY"}),
    ],
)
def test_master_data_gaps_are_reported_and_fail_only_in_strict_mode(
    spark, awkward_dir, warehouse, query, findings, expected
):
    with pytest.raises(AuditError, match=findings):
        query(spark, awkward_dir, warehouse.folder.uri, strict=True)
    assert values(warehouse, findings) == expected
    assert not warehouse.has(query.__name__)
    assert not query(spark, awkward_dir, warehouse.folder.uri).isEmpty()


def test_sold_families_without_suppliers_are_reported(spark, awkward_dir, warehouse):
    procurement.replenishment_orders(spark, awkward_dir, warehouse.folder.uri)
    assert values(warehouse, "unsourced_families") == {"BATTERIES", "CANDLES"}


def test_dropped_and_flagged_purchase_lines_are_counted(spark, awkward_dir, warehouse):
    fact = procurement.purchase_order_fact(spark, awkward_dir, warehouse.folder.uri)
    distinct_lines = set(CHAIN["purchase_lines"])
    assert warehouse.read_report("purchase_order_fact") == {
        "repeated_rows": len(CHAIN["purchase_lines"]) - len(distinct_lines),
        "lines_without_quantity": sum(line[7] <= 0 for line in distinct_lines),
        "issues": Counter(row.issue for row in fact.dropna(subset="issue").collect()),
    }


def test_promo_uplift_reports_excluded_row_counts(spark, awkward_dir, warehouse):
    promotions.promo_uplift(spark, awkward_dir, warehouse.folder.uri)
    reference = SqlReference(awkward_dir)
    holiday_count = sum(reference.result("merged_sales")["is_holiday"].to_pylist())
    closure_count = (
        len(CHAIN["daily_sales"])
        - holiday_count
        - reference.result("promo_frame").num_rows
    )
    assert warehouse.read_report("promo_uplift") == {
        "removed": {"holiday_rows": holiday_count, "closure_rows": closure_count}
    }


def test_scenarios_report_uncovered_families_and_have_no_spurious_deltas(
    spark, awkward_dir, warehouse
):
    rows = management.scenario_summary(
        spark, awkward_dir, warehouse.folder.uri
    ).collect()
    summary = {row.scenario: row for row in rows}
    assert {"BATTERIES", "CANDLES"} <= values(warehouse, "uncovered_families")
    assert summary["S0_baseline"][-5:] == (0, 0, 0, 0, 0)
    assert (
        summary["S2_availability_first"].avg_inventory_value_change_vs_baseline_pct == 0
    )


def test_kpi_report_writes_plain_csv_and_json(spark, awkward_dir, tmp_path):
    unrounded = dict(sales.kpi_report(spark, awkward_dir, str(tmp_path)).collect())
    (headline_file,), (insights_file,) = tmp_path.glob(
        "kpi_headline/*.csv"
    ), tmp_path.glob("sales_insights/*.json")
    exported = {
        row["kpi"]: float(row["kpi_value"])
        for row in csv.DictReader(headline_file.read_text().splitlines())
    }
    assert exported == {
        kpi: round(value, 1) if "_pct" in kpi else value
        for kpi, value in unrounded.items()
    }
    assert (
        json.loads(insights_file.read_text())["payday_uplift_pct"]
        == unrounded["payday_uplift_pct"]
    )


def test_kpi_band_boundaries_are_inclusive(spark):
    expected = {
        "yoy_growth_pct_2020": {
            4.9: "red",
            5: "amber",
            15: "amber",
            15.1: "green",
            None: "unrated",
        },
        "weekend_uplift_pct": {
            24.9: "red",
            25: "amber",
            35: "green",
            45: "green",
            45.1: "amber",
        },
        "holiday_uplift_pct": {
            9.9: "red",
            10: "amber",
            15: "green",
            25: "green",
            25.1: "unrated",
        },
        "zero_rows_pct": {24.9: "green", 25: "amber", 35: "amber", 35.1: "red"},
    }
    rows = [(kpi, value) for kpi, bands in expected.items() for value in bands]
    for row in kpis.with_status(
        make_df(spark, "kpi string, kpi_value double", rows)
    ).collect():
        assert row.status == expected[row.kpi][row.kpi_value], row


def test_never_promoted_family_has_exactly_zero_markdown(spark, awkward_dir):
    families = management.family_dimension(spark, awkward_dir)
    assert families.filter(F.col("family") == "SALT").first().markdown_pct_sim == 0


def test_executive_kpis_filter_by_month_range_and_sourcing_group(spark, awkward_dir):
    filtered_kpis = management.executive_kpis(
        spark, awkward_dir, date(2019, 1, 20), date(2019, 12, 1), "DRY"
    )
    expected = SqlReference(awkward_dir).run(
        "-- uses: executive_kpis\n"
        "SELECT * EXCLUDE (period, sourcing_group) FROM executive_kpis WHERE period = '2019' AND sourcing_group = 'DRY'"
    )
    overall = filtered_kpis.filter("period = '(all)' AND sourcing_group = '(all)'")
    assert_same_rows(overall.drop("period", "sourcing_group"), expected)


def test_measure_labels_reflect_provenance():
    assert marts.get_measure_label("observed_units", "Units sold") == "Units sold"
    assert marts.get_measure_label("gross_margin_sim", "Margin") == "Margin (simulated)"
    assert (
        marts.get_measure_label("estimated_observational_uplift_pct", "Uplift")
        == "Uplift (observational estimate)"
    )


@pytest.mark.parametrize(
    ("tiers", "message"),
    [
        ({}, "no provenance tier"),
        ({"waste_sim": "GUESSED"}, "unknown provenance"),
        ({"waste_sim": "REAL"}, "as real"),
    ],
)
def test_measure_requires_valid_provenance_tier(spark, tiers, message):
    with pytest.raises(SchemaError, match=message):
        marts.measure_provenance(
            {"mart": make_df(spark, "family string, waste_sim double", [])}, tiers
        )
