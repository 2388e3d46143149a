"""Test that grouping by series once preserves priced sales and the ledger, and keeps each series' rows contiguous."""

from itertools import groupby

from tallyshelf.keys import SERIES_KEY
from tallyshelf.plans.layers import Layers
from tests.chains import make_edge_case_chain, write_chain


def test_keep_series_preserves_fact_rows_with_units_beyond_three_decimals(
    spark, tmp_path
):
    chain = make_edge_case_chain()
    sales = [
        (*row[:4], (row[4], row[4] + 0.00037, None)[row[0] % 3], row[5])
        for row in chain["daily_sales"]
    ]
    data_dir = write_chain(tmp_path, chain | {"daily_sales": sales})
    baseline = Layers(spark, data_dir)
    grouped = Layers(spark, data_dir).keep_series()
    for expected, actual in (baseline.priced_sales, grouped.priced_sales), (
        baseline.ledger,
        grouped.ledger,
    ):
        assert sorted(actual.dtypes) == sorted(expected.dtypes)
        assert sorted(map(repr, actual.select(expected.columns).collect())) == sorted(
            map(repr, expected.collect())
        )
    series_runs = [
        series
        for series, _ in groupby(grouped.priced_sales.select(*SERIES_KEY).collect())
    ]
    assert len(series_runs) == len(set(series_runs))
