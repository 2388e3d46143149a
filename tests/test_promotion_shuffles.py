"""The promotion analysis sorts a bounded number of rows per task and numbers only the rows at decile boundaries."""

import random
from collections import defaultdict
from statistics import median
from unittest.mock import patch

import pytest

from tallyshelf.operators import uplift
from tallyshelf.operators.series import MAX_ROWS_PER_TASK, by_series
from tests.chains import day, make_df
from tests.test_matching_passes import capture_plan

PROMOTIONS_SCHEMA = "onpromotion int, sale_date date, store_nbr bigint, family string, units double, expected_units double"


def test_partition_count_scales_with_row_count(spark, capsys):
    df = spark.range(9).selectExpr("id AS store_nbr", "string(id) AS family")
    assert ", 500), REPARTITION_BY_NUM" in capture_plan(
        by_series(df, 500 * MAX_ROWS_PER_TASK), capsys
    )


def test_deciles_from_numbering_boundary_rows_match_full_sort(spark):
    rng = random.Random(3)
    rows = []
    deciles = defaultdict(list)
    for family, count, max_breadth in (
        ("RICE", 3000, 9),
        (None, 200, 3),
        ("TEA", 25, 1),
        ("SALT", 2, 2),
        ("OIL", 1, 1),
    ):
        family_rows = sorted(
            (rng.randint(1, max_breadth), day(n // 7), n % 7, family, float(n), n / 2)
            for n in range(count)
        )
        rows += family_rows
        for index, row in enumerate(family_rows):
            deciles[family, max(-(-10 * index // max(count - 1, 1)), 1)].append(row)
    with patch.object(
        uplift, "number_rows", wraps=uplift.number_rows
    ) as number_rows_spy:
        actual = uplift.compute_breadth_response(
            make_df(spark, PROMOTIONS_SCHEMA, rng.sample(rows, len(rows)))
        ).collect()
    assert number_rows_spy.call_args.args[0].count() < len(rows) / 5
    assert len(actual) == len(deciles)
    for row in actual:
        breadths, *_, units, expected_units = zip(*deciles[row[:2]], strict=True)
        assert row[2:6] == pytest.approx(
            (len(units), sum(units), sum(expected_units), median(breadths)), abs=1e-9
        )
