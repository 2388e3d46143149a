"""Test that a reused ledger is cached without its derived columns."""

from unittest.mock import patch

import pytest

from tallyshelf.operators import ledger
from tallyshelf.plans import management
from tests.test_ledger import make_series_df


def capture_cached_quantities(query, spark, data_dir: str) -> list[str]:
    persist_patch = patch.object(
        type(spark.range(0)), "persist", autospec=True, side_effect=OSError
    )
    with persist_patch as mock_persist, pytest.raises(OSError):
        query(spark, data_dir)
    return [
        name
        for name in mock_persist.call_args.args[0].columns
        if name in ledger.QUANTITY_COLUMNS
    ]


def test_cached_ledger_recomputes_derived_columns_exactly(spark):
    units = {
        0: 0.1,
        1: 0.2,
        2: None,
        100: 70.003,
        101: -2.5,
        102: 0.0004,
        103: 987654321.123,
    }
    ledger_df = ledger.carry_stock(
        make_series_df(spark, "units", units),
        make_series_df(spark, "receipts", {1: 0.7, 103: 1e9}),
    )
    with ledger.cached_ledger(ledger_df) as cached_df:
        assert cached_df.dtypes == ledger_df.dtypes
        assert sorted(cached_df.collect()) == sorted(ledger_df.collect())


def test_layer_reconciliation_caches_three_quantity_columns(spark, awkward_dir):
    cached_columns = capture_cached_quantities(
        management.layer_reconciliation, spark, awkward_dir
    )
    assert cached_columns == ["observed_units", "receipts", "opening_stock"]
