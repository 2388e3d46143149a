"""Test that prices are added after the shuffle when the ledger is built from raw tables."""

from unittest.mock import patch

import pytest

from tallyshelf.keys import SERIES_DAY_KEY
from tallyshelf.operators import ledger
from tallyshelf.plans import forecasts


def capture_ledger_input_columns(query, spark, data_dir: str) -> list[str]:
    with patch.object(
        ledger, "carry_stock", side_effect=OSError
    ) as mock_carry_stock, pytest.raises(OSError):
        query(spark, data_dir)
    return mock_carry_stock.call_args.args[0].columns


def test_order_proposal_does_not_shuffle_price_columns(spark, awkward_dir):
    with patch.object(forecasts, "_publish"):
        columns = capture_ledger_input_columns(
            forecasts.forecast_order_proposal, spark, awkward_dir
        )
    assert columns == [*SERIES_DAY_KEY, "units", "onpromotion"]
