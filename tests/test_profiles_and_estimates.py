"""The source profile is exact, and the sketches stay within their stated error bounds."""

from collections import defaultdict
from itertools import product

import pandas as pd
import pytest

from tallyshelf.jobs.ingest import RAW_SOURCES
from tallyshelf.plans import preparation, procurement
from tallyshelf.sources.inputs import SOURCES
from tests.chains import make_edge_case_chain, write_chain


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_source_profile_has_exact_counts_for_every_column(spark, tmp_path):
    tables = make_edge_case_chain() | {"oil_prices": []}
    tables["store_master"] += [
        (store_nbr, None, None, None, -1)
        for store_nbr in (-(2**63), -65, -64, -1, 63, 64, 2**63 - 1)
    ]
    expected = {}
    for source in RAW_SOURCES:
        for index, (column, dtype) in enumerate(SOURCES[source].types.items()):
            values = [row[index] for row in tables[source]]
            distinct = sorted(set(values) - {None})
            date_range = (
                (distinct[0], distinct[-1])
                if dtype == "date" and distinct
                else (None, None)
            )
            families = distinct if column == "family" else None
            expected[source, column] = (
                dtype,
                len(values),
                values.count(None),
                len(distinct),
                *date_range,
                families,
            )

    profile_df = preparation.source_profile(spark, write_chain(tmp_path, tables))
    assert {row[:2]: row[2:] for row in profile_df.collect()} == expected


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    expected = {}
    for family, group in pd.read_parquet(f"{data_dir}/daily_sales.parquet").groupby(
        "family"
    ):
        expected |= {
            (family, "units_p50"): (group.units, 0.5),
            (family, "units_p999"): (group.units, 0.999),
        }
        if (group.onpromotion > 0).any():
            expected[family, "breadth_p95"] = (
                group.onpromotion[group.onpromotion > 0],
                0.95,
            )

    estimates = preparation.approx_family_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in estimates) == sorted(expected)
    for row in estimates:
        values, fraction = expected[row[:2]]
        rank = fraction * len(values)
        tolerance = 0.0001 * len(values) + 1
        assert row.value_count == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).sum() <= rank + tolerance and (
            values <= row.estimate
        ).sum() >= rank - tolerance


def test_approximate_distinct_counts_are_within_tolerance_for_every_grouping_set(
    spark, data_dir
):
    orders = defaultdict(set)
    stores = defaultdict(set)
    for line in (
        pd.read_parquet(f"{data_dir}/purchase_lines.parquet")
        .query("ordered_qty > 0")
        .itertuples()
    ):
        for key in product(
            (line.supplier_id, "(all)"), (f"{line.order_date:%Y-%m}", "(all)")
        ):
            orders[key].add((line.store_nbr, line.supplier_id, line.order_date))
            stores[key].add(line.store_nbr)

    estimates = procurement.approx_distinct_orders(spark, data_dir).collect()

    assert sorted(row[:2] for row in estimates) == sorted(orders)
    for row in estimates:
        assert row[2:] == pytest.approx(
            (len(orders[row[:2]]), len(stores[row[:2]])), rel=0.05, abs=5
        )
        assert min(row[2:]) >= 1
