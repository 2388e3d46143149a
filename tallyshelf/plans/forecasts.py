"""Queries for the baseline forecasts and trained demand models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.jobs import forecasting, preparation, procurement, reporting, stock
from tallyshelf.operators import baselines, features, forecast_review, merge
from tallyshelf.operators.demand_model import Boosting
from tallyshelf.plans.layers import Layers
from tallyshelf.session import run_concurrently
from tallyshelf.sources.filesystem import Location
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.scratch import get_application_folder, frees_scratch
from tallyshelf.sources.warehouse import Warehouse, gathered_by_month


def _model_pointer_location(layers: Layers) -> Location:
    """Return the location of the file recording where this application last saved a model for this input."""
    return (
        get_application_folder(layers.spark)
        / f"models/{layers.fingerprint(*forecasting.MODEL_SOURCES)}.json"
    )


def _train(
    layers: Layers, warehouse: Warehouse, boosting: Boosting = Boosting()
) -> Warehouse:
    forecasting.train_demand_model(
        warehouse, layers, *baselines.split_holdout(layers.model_history), boosting
    )
    _model_pointer_location(layers).write_json({"warehouse": warehouse.folder.uri})
    return warehouse


def _find_model_warehouse(layers: Layers, warehouse: Warehouse) -> Warehouse | None:
    last_warehouse = Warehouse(
        layers.spark, _model_pointer_location(layers).read_json().get("warehouse")
    )
    return next(
        (
            candidate
            for candidate in (warehouse, last_warehouse)
            if forecasting.has_model_of(candidate, layers)
        ),
        None,
    )


def _ensure_model_warehouse(layers: Layers, warehouse: Warehouse) -> Warehouse:
    """Return a warehouse with a saved model for this input. If none exists, train one and save it to `warehouse`."""
    return _find_model_warehouse(layers, warehouse) or _train(layers, warehouse)


def _publish(layers: Layers, warehouse: Warehouse) -> Warehouse:
    """Write the forecast to `warehouse` and return the warehouse containing the model used."""
    publish_frame = partial(
        preparation.publish_forecast_frame, warehouse, layers, layers.store_profiles
    )
    _, model_warehouse = run_concurrently(
        layers.spark, publish_frame, partial(_ensure_model_warehouse, layers, warehouse)
    )
    forecasting.publish_forecast(
        warehouse, warehouse.read("forecast_frame"), model_warehouse
    )
    return model_warehouse


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16-day holdout set with forecasts from the three baselines."""
    return baselines.holdout_forecasts(Inputs(spark, data_dir)["daily_sales"])


@frees_scratch
def baseline_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the holdout RMSLE of the three baselines."""
    warehouse = Warehouse(spark, output_dir)
    forecasting.publish_baseline_scores(
        warehouse, Inputs(spark, data_dir)["daily_sales"]
    )
    return warehouse.read("baseline_scores")


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's RMSLE in consecutive 16-day windows over the full history."""
    return baselines.backtest(Inputs(spark, data_dir)["daily_sales"])


def forecast_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, fixed-size sample of the training data."""
    return baselines.sample_training_data(Inputs(spark, data_dir)["daily_sales"])


@frees_scratch
def forecast_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save a new demand model, and return its holdout predictions."""
    return _train(Layers(spark, data_dir), Warehouse(spark, output_dir), boosting).read(
        "forecast_holdout"
    )


@frees_scratch
def forecast_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the demand model with the three baselines on the same holdout set."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if model_warehouse := _find_model_warehouse(layers, warehouse):
        holdout = model_warehouse.read("forecast_holdout")
        forecasting.publish_model_comparison(
            warehouse, baselines.baseline_scores(layers.sales), holdout
        )
    else:
        # Training also scores the three baselines and writes the comparison.
        _train(layers, warehouse)
    return warehouse.read("forecast_model_comparison")


@frees_scratch
def forecast_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feature's share of the demand model's total gain."""
    warehouse = Warehouse(spark, output_dir)
    model = forecasting.load_demand_model(
        _ensure_model_warehouse(Layers(spark, data_dir), warehouse)
    )
    warehouse.write("forecast_feature_importance", model.feature_importance(spark))
    return warehouse.read("forecast_feature_importance")


@frees_scratch
def forecast_error_by_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the demand model's holdout error and bias per family."""
    model_warehouse = _ensure_model_warehouse(
        Layers(spark, data_dir), Warehouse(spark, output_dir)
    )
    return forecast_review.errors_by(model_warehouse.read("forecast_holdout"), "family")


@frees_scratch
def forecast_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the saved demand model's predictions for the forecast horizon."""
    warehouse = Warehouse(spark, output_dir)
    _publish(Layers(spark, data_dir), warehouse)
    return warehouse.read("forecast_publish")


@frees_scratch
def actual_and_forecast_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily actual, validation and forecast totals aligned by date."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    validation = _publish(layers, warehouse).read("forecast_holdout")
    return forecast_review.daily_trend(
        layers.sales, validation, warehouse.read("forecast_publish")
    )


@frees_scratch
def forecast_vs_recent_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each family's forecast total with a projection of its trailing 28-day average."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    _publish(layers, warehouse)
    return forecast_review.against_recent_demand(
        warehouse.read("forecast_publish"), layers.sales, "family"
    )


@frees_scratch
def star_schema_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export actual and forecast sales as a star schema, and return one summary row per table."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    thresholds, _ = run_concurrently(
        spark,
        lambda: features.outlier_thresholds(layers.sales),
        lambda: _publish(layers, warehouse),
    )
    sales_with_transactions = merge.with_transactions(
        layers.sales, layers["store_transactions"], gathered_by_month
    )
    enriched_sales = merge.with_holidays(
        sales_with_transactions, layers["holiday_events"]
    )
    cleaned_sales = features.clean_sales(
        enriched_sales, layers.store_profiles, thresholds
    )
    reporting.publish_star_schema(
        warehouse,
        layers,
        cleaned_sales,
        warehouse.read("forecast_publish"),
        layers.sales,
    )
    return warehouse.read("star_schema_export")


@frees_scratch
def forecast_by_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model per store cluster and return the holdout predictions."""
    warehouse = Warehouse(spark, output_dir)
    forecasting.train_cluster_models(warehouse, Layers(spark, data_dir).model_history)
    return warehouse.read("forecast_by_cluster")


@frees_scratch
def forecast_order_proposal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose orders in whole lots to cover the published forecast, net of stock on hand and on order."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def publish_stock() -> None:
        procurement.publish_purchase_orders(warehouse, layers)
        orders = warehouse.read("purchase_order_fact")
        stock.publish_ledger(
            warehouse, layers.priceable_sales, orders, layers.price_rules
        )

    run_concurrently(spark, lambda: _publish(layers, warehouse), publish_stock)
    procurement.publish_order_proposal(warehouse, layers)
    return warehouse.read("forecast_order_proposal")


@frees_scratch
def forecast_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Backtest the demand model's weekly error in production, with retraining at the start of every quarter."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    forecasting.monitor_demand_model(warehouse, layers, layers.model_history, boosting)
    return warehouse.read("forecast_monitoring")
