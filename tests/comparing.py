"""Test helpers for comparing Spark results with each other and with their reference SQL definitions."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyshelf.plans import definitions
from tallyshelf.sources.inputs import SOURCES


class SqlReference:
    """Runs the SQL definitions in DuckDB against a directory of raw tables, materializing each definition once."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCES:
            path = Path(data_dir, f"{name}.parquet")
            self.connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def run(self, sql: str) -> pa.Table:
        """Materialize any definitions that `sql` depends on, then run it and return the result."""
        for name, query in definitions.resolve_dependencies(sql).items():
            if name not in {
                row[0] for row in self.connection.execute("SHOW TABLES").fetchall()
            }:
                self.connection.execute(f"CREATE TABLE {name} AS {query}")
        return self.connection.sql(sql).to_arrow_table()

    def result(self, name: str) -> pa.Table:
        """Return the expected result of the named query."""
        return self.run(f"-- uses: {name}\nSELECT * FROM {name}")

    def rejected_uploads(self) -> pa.Table:
        """Return the expected contents of the quarantine table."""
        return self.run(
            "-- uses: sales_feed_validation\n"
            "SELECT DISTINCT feed_id, store_nbr, received_at, status, csv_line "
            "FROM sales_feed_validation NATURAL JOIN sales_feed WHERE status <> 'ok'"
        )


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floating-point values are compared with a tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=1e-6,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
