"""Every read and write is validated against the declared schema, and text round-trips unchanged."""

import os
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyshelf import Inputs, MissingTableError, SchemaError
from tallyshelf.errors import TallyshelfError
from tallyshelf.plans import sales
from tallyshelf.session import run_concurrently
from tallyshelf.sources import catalog
from tallyshelf.sources.schema import TableSpec, SchemaViolation
from tallyshelf.sources.scratch import (
    get_application_folder,
    materialize,
    scratch_scope,
)
from tests.chains import day, make_df
from tests.comparing import assert_same_rows

TABLE_NAME = "fact_sales_forecast"
EDGE_CASE_TEXTS = [
    "",
    None,
    " a ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#1",
    "null",
    "Crème 🍰",
]

SCHEMA_VIOLATION_CASES = {
    "missing": (
        lambda df: df.drop("family"),
        SchemaViolation("missing_column", "family"),
    ),
    "extra": (
        lambda df: df.withColumn("surprise", F.lit(1)),
        SchemaViolation("undeclared_column", "surprise"),
    ),
    "reordered": (
        lambda df: df.select(*reversed(df.columns)),
        SchemaViolation("column_order"),
    ),
    "narrowed": (
        lambda df: df.withColumn(
            "forecast_units", F.col("forecast_units").cast("float")
        ),
        SchemaViolation("wrong_type", "forecast_units"),
    ),
}


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        catalog.get_table_spec(TABLE_NAME).columns,
        [(day(0), 1, "RICE", 2.5), (day(1), 2, "SALT", None)],
    )


@pytest.mark.parametrize("variant", SCHEMA_VIOLATION_CASES)
def test_read_rejects_table_with_schema_violation(warehouse, rows, variant):
    transform, violation = SCHEMA_VIOLATION_CASES[variant]
    assert catalog.violations(TABLE_NAME, transform(rows)) == [violation]
    transform(rows).write.parquet(warehouse.location(TABLE_NAME).uri)
    with pytest.raises(SchemaError, match=str(violation)):
        warehouse.read(TABLE_NAME)


@pytest.mark.parametrize("variant", ["reordered", "narrowed"])
def test_write_restores_declared_column_order_and_types(warehouse, rows, variant):
    warehouse.write(TABLE_NAME, SCHEMA_VIOLATION_CASES[variant][0](rows))
    assert_same_rows(warehouse.read(TABLE_NAME), rows)


@pytest.mark.parametrize("variant", ["missing", "extra"])
def test_rejected_write_leaves_no_partial_output(warehouse, rows, variant):
    with pytest.raises(SchemaError):
        warehouse.write_all(
            uncovered_families=rows.select("family"),
            **{TABLE_NAME: SCHEMA_VIOLATION_CASES[variant][0](rows)},
        )
    assert not warehouse.folder.exists()


def test_undeclared_table_is_rejected(warehouse, rows):
    assert catalog.violations("scribbles", rows) == [SchemaViolation("unknown_table")]
    with pytest.raises(SchemaError, match="scribbles: unknown table"):
        warehouse.write("scribbles", rows)


def test_read_validates_only_selected_columns(warehouse, rows):
    SCHEMA_VIOLATION_CASES["narrowed"][0](rows).write.parquet(
        warehouse.location(TABLE_NAME).uri
    )
    assert warehouse.read(TABLE_NAME, ["family", "sale_date"]).columns == [
        "family",
        "sale_date",
    ]
    with pytest.raises(SchemaError, match="wrong type forecast_units"):
        warehouse.read(TABLE_NAME, ["forecast_units"])


def test_missing_or_incomplete_table_raises_error_naming_upstream_job(warehouse, rows):
    with pytest.raises(
        MissingTableError,
        match=f"{TABLE_NAME} has not been written .* run star_schema_export first",
    ):
        warehouse.read(TABLE_NAME)
    warehouse.write(TABLE_NAME, rows)
    Path(warehouse.location(TABLE_NAME).uri, "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        warehouse.read(TABLE_NAME)


def test_write_overwrites_existing_table(warehouse, rows):
    warehouse.write(TABLE_NAME, rows)
    warehouse.write(TABLE_NAME, rows.limit(1))
    assert warehouse.read(TABLE_NAME).count() == 1


def test_csv_round_trip_preserves_text_and_numbers(spark, warehouse):
    expected = [(text, 1 / (n + 3)) for n, text in enumerate(EDGE_CASE_TEXTS)]
    warehouse.write(
        "kpi_headline", make_df(spark, "kpi string, kpi_value double", expected)
    )
    assert set(map(tuple, warehouse.read("kpi_headline").collect())) == set(expected)


@pytest.mark.parametrize(
    ("name", "text"),
    [("kpi_headline", "kpi\nunits\n"), ("baseline_scores", '{"model": "a"}\n')],
)
def test_read_detects_missing_columns_in_csv_and_json(warehouse, name, text):
    (warehouse.location(name) / "part-0").write_text(text)
    (warehouse.location(name) / "_SUCCESS").write_text("")
    with pytest.raises(SchemaError, match="missing column"):
        warehouse.read(name)


@pytest.mark.parametrize(
    "name", [TABLE_NAME, "kpi_headline", "baseline_scores", "sales_history"]
)
def test_empty_table_preserves_schema_in_every_format(warehouse, name):
    assert warehouse.write_findings(name, warehouse.read_or_empty(name)) == 0
    assert dict(warehouse.read(name).dtypes) == catalog.get_table_spec(name).types
    assert warehouse.read(name).isEmpty()


@pytest.mark.parametrize(
    "column", ["causal_uplift", "Lost_Sales", "missed_units", "true_effect_pct"]
)
def test_column_names_implying_causality_or_lost_sales_are_rejected(column):
    with pytest.raises(SchemaError, match="claims"):
        TableSpec("report", f"family string, {column} double")


def test_modelled_columns_require_sim_suffix():
    with pytest.raises(SchemaError, match="revenue must end in _sim"):
        TableSpec("report", "family string, revenue double", observed=("family",))


def test_observational_and_scenario_tables_follow_naming_conventions():
    observational = [
        table
        for table in catalog.TABLES.values()
        if str(table.stored_as).endswith("_observational")
    ]
    assert observational and not any(
        column.endswith("_sim") for table in observational for column in table.types
    )
    scenario_columns = " ".join(
        catalog.get_table_spec(name).columns
        for name in catalog.get_job_outputs("scenario_summary")
    )
    assert "forecast" not in scenario_columns and "predicted" not in scenario_columns


def test_source_table_is_validated_on_access(spark, tmp_path):
    with pytest.raises(MissingTableError, match="source oil_prices is missing"):
        Inputs(spark, str(tmp_path))["oil_prices"]
    make_df(spark, "price_date string, oil_price double", []).write.parquet(
        str(tmp_path / "oil_prices.parquet")
    )
    with pytest.raises(SchemaError, match="wrong type price_date"):
        Inputs(spark, str(tmp_path))["oil_prices"]


def test_materialize_writes_to_shared_scratch_dir(spark, rows):
    scratch_dir = get_application_folder(spark).uri
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    )
    assert all(
        Path(scratch_dir).name in file for file in materialize(rows).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TallyshelfError, match="spark.checkpoint.dir"):
        get_application_folder(cluster_session)


def test_scratch_scope_deletes_files_from_worker_threads_and_preserves_retained_results(
    spark, rows
):
    with scratch_scope(spark) as retain:
        (temp_df,) = run_concurrently(spark, lambda: materialize(rows))
        retained_df = retain(temp_df)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )
    assert_same_rows(retained_df, rows)


def test_job_cleans_up_scratch_files(spark, awkward_dir, warehouse):
    entries_before = get_application_folder(spark).names()
    assert not sales.kpi_report(spark, awkward_dir, warehouse.folder.uri).isEmpty()
    assert get_application_folder(spark).names() == entries_before


def test_failed_write_preserves_existing_table(warehouse, rows):
    warehouse.write(TABLE_NAME, rows)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        warehouse.write(
            TABLE_NAME,
            rows.repartition(2).withColumn("forecast_units", F.col("family")),
        )
    assert_same_rows(warehouse.read(TABLE_NAME), rows)


def test_fingerprint_depends_on_data_files_not_directory_metadata(spark, tmp_path):
    part_file = tmp_path / "oil_prices.parquet/year=2020/part-0.parquet"
    part_file.parent.mkdir(parents=True)
    part_file.write_bytes(b"old")
    os.utime(part_file, (1000, 1000))
    original_fingerprint = Inputs(spark, str(tmp_path)).fingerprint("oil_prices")

    os.utime(part_file.parents[1], (2000, 2000))
    (part_file.parents[1] / "_SUCCESS").touch()
    assert (
        Inputs(spark, str(tmp_path)).fingerprint("oil_prices") == original_fingerprint
    )
    part_file.write_bytes(b"new")
    assert (
        Inputs(spark, str(tmp_path)).fingerprint("oil_prices") != original_fingerprint
    )
