"""Test that queries expressible in SQL match their SQL definitions on four different retail datasets."""

import pytest
from tallyshelf.plans import definitions
from tests.chains import make_edge_case_chain, day, make_extreme_chain, write_chain
from tests.comparing import SqlReference, assert_same_rows


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory) -> str:
    """Write three weeks of sales for one series, plus product prices. All other tables, and most results, are empty."""
    sales = [(n, day(n), 1, "RICE", 2.0, 0) for n in range(21)]
    tables = {
        "daily_sales": sales,
        "product_families": make_edge_case_chain()["product_families"],
    }
    return write_chain(tmp_path_factory.mktemp("bare"), tables)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    return write_chain(tmp_path_factory.mktemp("extreme"), make_extreme_chain())


def test_definition_sql_runs_standalone_on_raw_tables(awkward_dir):
    standalone = (
        SqlReference(awkward_dir)
        .connection.sql(definitions.build_definition_sql("scenario_summary"))
        .to_arrow_table()
    )
    assert_same_rows(standalone, SqlReference(awkward_dir).result("scenario_summary"))
