"""Tests for the forecasting models: holdout accuracy, data leakage and reuse of saved models."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyshelf import Inputs, Warehouse
from tallyshelf.operators.baselines import split_holdout
from tallyshelf.operators.cluster_models import ClusterModels
from tallyshelf.plans import forecasts
from tallyshelf.plans.layers import Layers
from tests.chains import (
    HISTORY_DAYS,
    make_edge_case_chain,
    day,
    with_row_ids,
    write_chain,
)
from tests.comparing import assert_same_rows


def to_log_scale(units: pd.Series) -> pd.Series:
    return np.log1p(units.clip(lower=0))


def rmsle(log_forecast: pd.Series, units: pd.Series) -> float:
    return float(np.sqrt(((log_forecast - to_log_scale(units)) ** 2).mean()))


def assert_valid_forecast(forecast: pd.Series) -> None:
    assert np.isfinite(forecast).all() and (forecast >= 0).all()


def split(data_dir: str) -> pd.DataFrame:
    """Load daily sales and add the log-scale target and a holdout flag."""
    sales_pdf = pd.read_parquet(f"{data_dir}/daily_sales.parquet")
    dates = pd.to_datetime(sales_pdf.sale_date)
    return sales_pdf.assign(
        target=to_log_scale(sales_pdf.units),
        held_out=(dates.max() - dates).dt.days < 16,
    )


def score_of_family_mean(sales: pd.DataFrame) -> float:
    """Return the holdout RMSLE of a baseline that predicts each family's mean training target."""
    means = sales[~sales.held_out].groupby("family").target.mean()
    holdout = sales[sales.held_out]
    return rmsle(holdout.family.map(means).fillna(0), holdout.units)


@pytest.fixture(scope="module")
def sales(sample_dir) -> pd.DataFrame:
    return split(sample_dir)


@pytest.fixture(scope="module")
def family_mean_rmsle(sales) -> float:
    return score_of_family_mean(sales)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory) -> Warehouse:
    output_dir = str(tmp_path_factory.mktemp("trained"))
    forecasts.forecast_holdout(spark, sample_dir, output_dir)
    return Warehouse(spark, output_dir)


@pytest.fixture(scope="module")
def holdout(trained) -> pd.DataFrame:
    return trained.read("forecast_holdout").toPandas()


def test_model_outperforms_family_mean_on_holdout(sales, holdout, family_mean_rmsle):
    assert sorted(holdout.id) == sorted(sales.id[sales.held_out])
    assert_valid_forecast(holdout.predicted_units)
    assert (
        rmsle(np.log1p(holdout.predicted_units), holdout.units)
        < 0.7 * family_mean_rmsle
    )


def test_forecasts_have_no_holdout_leakage_and_cover_edge_case_rows(
    spark, awkward_dir, tmp_path
):
    chain = make_edge_case_chain()
    holdout_start = day(HISTORY_DAYS - 16)
    tripled = [
        (*row[:4], row[4] * (3 if row[1] >= holdout_start else 1), row[5])
        for row in chain["daily_sales"]
    ]
    altered_dir = write_chain(tmp_path / "altered", {**chain, "daily_sales": tripled})

    for query in (forecasts.baseline_forecasts, forecasts.forecast_holdout):
        assert_same_rows(
            query(spark, altered_dir).drop("units"),
            query(spark, awkward_dir).drop("units"),
        )
    forecast = forecasts.forecast_publish(spark, awkward_dir).toPandas()
    assert len(forecast) == len(chain["forecast_horizon"])
    assert_valid_forecast(forecast.forecast_units)


def test_compares_forecast_with_trailing_28_day_mean(spark, awkward_dir, warehouse):
    comparison = forecasts.forecast_vs_recent_demand(
        spark, awkward_dir, warehouse.folder.uri
    ).toPandas()
    sales_pdf = pd.read_parquet(f"{awkward_dir}/daily_sales.parquet")
    recent_means = (
        sales_pdf[sales_pdf.sale_date >= day(HISTORY_DAYS - 28)]
        .groupby(["store_nbr", "family"])
        .units.mean()
        .clip(lower=0)
    )
    by_family = (
        warehouse.read("forecast_publish")
        .toPandas()
        .join(recent_means, on=["store_nbr", "family"])
        .groupby("family")
    )

    assert sorted(comparison.family) == sorted(by_family.groups)
    for row in comparison.itertuples(index=False):
        group = by_family.get_group(row.family)
        forecast_total = group.forecast_units.sum()
        baseline_total = group.units.sum()
        difference_pct = (
            100 * (forecast_total / baseline_total - 1) if baseline_total else np.nan
        )
        expected = (
            len(group),
            group.units.isna().sum(),
            forecast_total,
            baseline_total,
            difference_pct,
        )
        assert row[1:] == pytest.approx(expected, nan_ok=True)


def test_rewriting_an_input_changes_its_fingerprint(spark, tmp_path):
    sales = make_edge_case_chain()["daily_sales"]
    data_dirs = (
        write_chain(tmp_path, {"daily_sales": rows})
        for rows in (sales[:10], sales[:20])
    )
    assert (
        len(
            {
                Inputs(spark, data_dir).fingerprint("daily_sales")
                for data_dir in data_dirs
            }
        )
        == 2
    )


def test_cluster_models_outperform_family_mean_and_are_saved_per_cluster(
    spark, sample_dir, sales, family_mean_rmsle, tmp_path
):
    predicted = forecasts.forecast_by_cluster(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert sorted(predicted.id) == sorted(sales.id[sales.held_out])
    assert_valid_forecast(predicted.predicted_units)
    assert (
        rmsle(np.log1p(predicted.predicted_units), predicted.units)
        < 0.8 * family_mean_rmsle
    )

    cluster_count = predicted.store_cluster.nunique(dropna=False)
    assert (
        Warehouse(spark, str(tmp_path)).read("cluster_scores").count() == cluster_count
    )
    assert len(list(tmp_path.glob("models/cluster_models/coefficients/cluster=*"))) > 1


def test_cluster_model_trains_only_on_its_own_stores(spark, awkward_dir, tmp_path):
    training, holdout = split_holdout(Layers(spark, awkward_dir).model_history)
    in_cluster = F.col("store_cluster").eqNullSafe(1)
    full_predictions, cluster_predictions = (
        ClusterModels.fit(train_df, str(tmp_path / name)).predict(holdout, "predicted")
        for name, train_df in (("all", training), ("own", training.filter(in_cluster)))
    )
    assert_same_rows(
        full_predictions.filter(in_cluster).select("id", "predicted"),
        cluster_predictions.filter(in_cluster).select("id", "predicted"),
    )
    assert {
        row.predicted for row in cluster_predictions.filter(~in_cluster).collect()
    } == {0}

    # Stores 4 (never opened), 9 (unknown) and 140 have a null cluster.
    unclustered = full_predictions.filter(F.isnull("store_cluster")).collect()
    assert {(row.store_nbr, row.predicted > 0) for row in unclustered} == {
        (4, False),
        (9, True),
        (140, True),
    }


@pytest.fixture(scope="module")
def openings_dir(tmp_path_factory) -> str:
    """Write sales that are independent of store age. Store 2 opens during the holdout, store 3 the day before it starts."""
    rng = random.Random(11)
    opening_offsets = {1: 0, 5: 30, 6: 70, 2: 190, 3: 183}
    sales = [
        (day(offset), store, family, round(base_demand * rng.uniform(0.9, 1.1), 3), 0)
        for store, opening_offset in opening_offsets.items()
        for family, base_demand in (("RICE", 50), ("SALT", 2))
        for offset in range(opening_offset, 200)
    ]
    return write_chain(
        tmp_path_factory.mktemp("openings"),
        {**make_edge_case_chain(), "daily_sales": with_row_ids(sales)},
    )


@pytest.mark.parametrize(
    "query", [forecasts.forecast_holdout, forecasts.forecast_by_cluster]
)
def test_opening_day_is_used_in_training_and_gets_plausible_forecast(
    spark, openings_dir, query
):
    """Store 3 is the only store in its cluster, so its opening day is that model's only training data."""
    rice = query(spark, openings_dir).filter("family = 'RICE'").toPandas()
    assert {2, 3} < set(rice.store_nbr) and rice.predicted_units.between(40, 60).all()


def test_uninformative_feature_has_negligible_importance(spark, openings_dir):
    importance = dict(
        forecasts.forecast_feature_importance(spark, openings_dir)
        .drop("importance_rank")
        .collect()
    )
    assert importance["family"] > 0.99 and importance["days_since_store_open"] < 0.001
