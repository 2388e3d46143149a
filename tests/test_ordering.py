"""Row numbers, ranks, quantiles and samples match an in-memory sort for every implementation."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshelf.operators.ordering import number_few_rows, number_rows, rank_descending
from tallyshelf.operators.quantiles import histogram_quantile, exact_quantile
from tallyshelf.operators.sampling import sample_fixed_size
from tests.chains import make_df, with_row_ids


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return rows with one hot key, about a third of whose values are zero, plus tiny, constant and extreme groups."""
    rng = random.Random(1)
    rows = [
        ("hot", rng.choice([0.0, round(rng.lognormvariate(2, 2), 3), -rng.random()]))
        for _ in range(3001)
    ]
    rows += (
        [("close", 1000 + n * 1e-6) for n in range(50)]
        + [("flat", 0.1)] * 40
        + [("single", 4.0)]
    )
    rows += [("wide", value) for value in (-1e300, -1e-300, 0.0, 1e-300, 1e300)]
    rng.shuffle(rows)
    return with_row_ids(rows)


def group_rows(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row_id, key, value in rows:
        groups[key].append((value, row_id))
    return groups


@pytest.mark.parametrize("numbering", [number_rows, number_few_rows])
def test_rows_are_numbered_within_their_group(spark_at_scale, skewed, numbering):
    rows = [*skewed, (-1, None, 2.0), (-2, None, 3.0)]
    df = make_df(spark_at_scale, "id bigint, key string, value double", rows)
    result_df = numbering(df, [F.desc("value"), "id"], ["key"])
    expected = {
        row_id: (position, len(members))
        for members in group_rows(rows).values()
        for position, (_, row_id) in enumerate(
            sorted(members, key=lambda member: (-member[0], member[1])), start=1
        )
    }
    assert {
        row.id: (row.position, row.group_size) for row in result_df.collect()
    } == expected


def test_ties_share_a_rank_and_leave_a_gap(spark_at_scale):
    totals_df = make_df(
        spark_at_scale,
        "id bigint, total double",
        list(enumerate([9.0, 9.0, 9.0, 5.0, 0.0, 0.0])),
    )
    ranked = rank_descending(totals_df, "total", "id").orderBy("id").collect()
    assert [(row.rank, row.mid_rank) for row in ranked] == [
        (1, 2),
        (1, 2),
        (1, 2),
        (4, 4),
        (5, 5),
        (5, 5),
    ]


@pytest.mark.parametrize("fraction", [0.0, 0.33, 0.5, 0.999, 1.0])
def test_exact_quantile_interpolates_like_numpy(spark, skewed, fraction):
    df = make_df(
        spark, "id bigint, key string, value double", [*skewed, (-1, "hot", None)]
    )
    expected = {
        key: np.quantile([value for value, _ in rows], fraction)
        for key, rows in group_rows(skewed).items()
    }
    assert dict(
        exact_quantile(df, "key", "value", fraction).collect()
    ) == pytest.approx(expected, rel=1e-12)


def test_quantile_of_equal_values_has_no_rounding_error(spark):
    df = make_df(spark, "key string, value double", [("flat", 0.1)] * 7)
    assert exact_quantile(df, "key", "value", 0.999).first().quantile == 0.1


def test_histogram_quantile_weights_values_by_frequency(spark):
    counts = [1] * 90 + [2] * 5 + [30] * 5
    df = make_df(
        spark,
        "key string, items int, frequency bigint",
        [("a", n, counts.count(n)) for n in set(counts)],
    )
    assert histogram_quantile(
        df, "key", "items", 0.95
    ).first().quantile == pytest.approx(np.quantile(counts, 0.95))


@pytest.mark.parametrize(
    ("size", "margin"), [(0, 6), (1, 6), (300, 6), (300, -12), (1000, 6), (5000, 6)]
)
def test_sample_selects_smallest_hashes_even_if_prefilter_is_too_selective(
    spark, size, margin
):
    ids_by_hash = sorted(
        range(-500, 500),
        key=lambda row_id: hashlib.md5(f"42|{row_id}".encode()).hexdigest(),
    )
    sample_df = sample_fixed_size(
        spark.range(-500, 500).repartition(5), size, 1000, margin
    )
    assert sorted(row.id for row in sample_df.collect()) == sorted(ids_by_hash[:size])
