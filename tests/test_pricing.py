"""Pricing monthly aggregates matches row-level pricing, and margin comparisons ignore rounding error."""

import pytest

from tallyshelf.operators.ledger_totals import (
    monthly_totals_at_row_prices,
    monthly_totals_at_rule_prices,
)
from tallyshelf.plans.layers import Layers
from tests.chains import day, with_row_ids, write_chain
from tests.comparing import assert_same_rows

# Margin percentage by family: six differently priced families per margin.
MARGINS = {
    f"M{margin}-{variant}": margin for margin in (5, 10, 15, 20) for variant in range(6)
}


@pytest.fixture(scope="module")
def round_margins_dir(tmp_path_factory) -> str:
    """Write a dataset without promotions or store price levels, so a family's margin depends only on its cost ratio."""
    families = [
        (name, None, "DRY", 1.1 + n / 7, (100 - margin) / 100)
        for n, (name, margin) in enumerate(MARGINS.items())
    ]
    sales = with_row_ids(
        [(day(offset), 1, name, 3.0, 0) for name in MARGINS for offset in range(10)]
    )
    return write_chain(
        tmp_path_factory.mktemp("round_margins"),
        {"daily_sales": sales, "product_families": families},
    )


def test_monthly_pricing_matches_row_level_pricing(spark, awkward_dir):
    layers = Layers(spark, awkward_dir)
    row_priced_df = monthly_totals_at_row_prices(layers.ledger)
    rule_priced_df = monthly_totals_at_rule_prices(
        layers.ledger_quantities, layers.price_rules
    )
    assert sorted(rule_priced_df.columns) == sorted(row_priced_df.columns)
    assert_same_rows(rule_priced_df.select(*row_priced_df.columns), row_priced_df)
