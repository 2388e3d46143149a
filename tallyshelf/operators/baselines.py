"""Holdout split, three baseline forecasts, and the RMSLE scoring used to compare all models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.ratios import as_column, percent, ratio
from tallyshelf.keys import SERIES_KEY, SERIES_DAY_KEY
from tallyshelf.operators.frames import scalar_aggregate, union_all
from tallyshelf.operators.sampling import sample_fixed_size
from tallyshelf.sources.scratch import materialize

HOLDOUT_DAYS = 16
MOVING_AVERAGE_DAYS = 28
SAME_WEEKDAYS = 4
RECENT_DAYS = 2 * MOVING_AVERAGE_DAYS
BASELINES = ("naive", "weekday4", "ma28")

# RMSLE alert thresholds: green is on target; red means the model needs retraining.
GREEN_BELOW = 0.47
RED_ABOVE = 0.52

SAMPLE_ROWS = 900_000
SAMPLE_PERCENT = 30


def _get_last_date(sales: DataFrame) -> Column:
    """Return the latest sale_date as a literal to allow predicate pushdown."""
    return F.lit(sales.agg(F.max("sale_date")).first()[0]).cast("date")


def _in_last_days(days: int, last_date: Column) -> Column:
    return F.col("sale_date") > F.date_sub(last_date, days)


def split_holdout(
    rows: DataFrame, recent_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into a training set and a holdout of the last 16 calendar days.

    If given, `recent_df` must be a subset of `rows` covering those days, and the holdout is read from it.
    """
    recent_df = rows if recent_df is None else recent_df
    is_holdout = _in_last_days(HOLDOUT_DAYS, _get_last_date(recent_df))
    return rows.filter(~is_holdout), recent_df.filter(is_holdout)


def sample_training_data(sales: DataFrame, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return a deterministic 30% sample of the rows before the holdout, capped at `max_rows`."""
    train_df, _ = split_holdout(sales)
    row_count = train_df.count()
    return sample_fixed_size(
        train_df, min(max_rows, row_count * SAMPLE_PERCENT // 100), row_count
    )


def log_units(units: Column | str) -> Column:
    """Compute ln(1 + units), clipping negative units (returns) to 0. Models are trained and scored on this scale."""
    return F.log1p(F.greatest(as_column(units), F.lit(0.0)))


def _rolling_forecasts(rows: DataFrame, last_date: Column) -> DataFrame:
    """Compute the three baseline forecasts for each row from its series' history before its 16-day window.

    Windows are numbered in ascending order, ending at 0 for the holdout. Range frames over that index cover
    only earlier windows, so the full history is backtested in one shuffle without duplicating rows.
    """
    days_back = F.datediff(last_date, "sale_date")
    windowed = rows.withColumns(
        {
            "window": -F.floor(days_back / HOLDOUT_DAYS),
            "days_to_window_end": days_back % HOLDOUT_DAYS,
            "weekday": F.weekday("sale_date"),
        }
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("window")
    weekday_window = Window.partitionBy(*SERIES_KEY, "weekday")
    history_bounds = (Window.unboundedPreceding, -1)

    # The 28-day lookback covers the full previous window plus the last 12 days of the one before it.
    num_full_windows, tail_days = divmod(MOVING_AVERAGE_DAYS, HOLDOUT_DAYS)
    full_window = series_window.rangeBetween(-num_full_windows, -1)
    tail_window = series_window.rangeBetween(
        -num_full_windows - 1, -num_full_windows - 1
    )
    tail_units = F.when(F.col("days_to_window_end") < tail_days, F.col("units"))
    zero = F.lit(0.0)
    lookback_units = F.coalesce(F.sum("units").over(full_window), zero) + F.coalesce(
        F.sum(tail_units).over(tail_window), zero
    )
    lookback_count = F.count("units").over(full_window) + F.count(tail_units).over(
        tail_window
    )

    trailing_mean = F.avg("units").over(
        weekday_window.orderBy("window", "sale_date").rowsBetween(1 - SAME_WEEKDAYS, 0)
    )
    mean_before_window = F.max_by("trailing_mean", "sale_date").over(
        weekday_window.orderBy("window").rangeBetween(*history_bounds)
    )
    return (
        windowed.withColumns(
            {
                "naive": F.max_by("units", "sale_date").over(
                    series_window.rangeBetween(*history_bounds)
                ),
                "ma28": ratio(lookback_units, lookback_count),
            }
        )
        .withColumn("trailing_mean", trailing_mean)
        .withColumn("weekday4", mean_before_window)
        .select(
            *rows.columns,
            F.date_add(
                "sale_date", F.col("days_to_window_end") - (HOLDOUT_DAYS - 1)
            ).alias("window_start"),
            *(F.greatest(name, zero).alias(name) for name in BASELINES),
        )
    )


def holdout_forecasts(sales: DataFrame) -> DataFrame:
    """Return the holdout rows with their naive, same-weekday and 28-day moving average forecasts.

    Recent weeks provide enough history for nearly all series. Older rows are shuffled only for the few
    series with too few recent observations of a weekday.
    """
    rows = sales.select("id", *SERIES_DAY_KEY, "units")
    last_date = _get_last_date(sales)
    is_holdout = _in_last_days(HOLDOUT_DAYS, last_date)
    is_recent = _in_last_days(HOLDOUT_DAYS + RECENT_DAYS, last_date)
    sparse_series = (
        rows.filter(is_recent)
        .groupBy(*SERIES_KEY, F.weekday("sale_date"))
        .agg(
            (F.bool_or(is_holdout) & (F.count_if(~is_holdout) < SAME_WEEKDAYS)).alias(
                "is_short"
            )
        )
        .filter("is_short")
        .select(*SERIES_KEY)
        .distinct()
    )
    older_rows = rows.filter(~is_recent).join(
        materialize(sparse_series), SERIES_KEY, "left_semi"
    )
    return (
        _rolling_forecasts(union_all([rows.filter(is_recent), older_rows]), last_date)
        .filter(is_holdout)
        .drop("window_start")
    )


def moving_averages(sales: DataFrame) -> DataFrame:
    """Compute the `ma28` forecast for future dates, for each series with rows in the last 28 days of `sales`."""
    recent_sales = sales.filter(
        _in_last_days(MOVING_AVERAGE_DAYS, _get_last_date(sales))
    )
    return recent_sales.groupBy(*SERIES_KEY).agg(
        F.greatest(F.avg("units"), F.lit(0.0)).alias("ma28")
    )


def rmsle(forecast_col: str) -> Column:
    """Return an aggregate expression for the root mean squared logarithmic error of a forecast against units."""
    return F.sqrt(F.avg((log_units(forecast_col) - log_units("units")) ** 2))


def score_forecasts(
    forecasts: DataFrame, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute scored_rows and rmsle per model. Each entry in `models` names a forecast column."""
    rmsle_exprs = [rmsle(model).alias(model) for model in models]
    scores = forecasts.groupBy(*by).agg(F.count("*").alias("scored_rows"), *rmsle_exprs)
    model_scores = scores.unpivot([*by, "scored_rows"], list(models), "model", "rmsle")
    return model_scores.select(*by, "model", "scored_rows", "rmsle")


def status() -> Column:
    """Map the rmsle column to a green, amber or red alert status."""
    error = F.col("rmsle")
    return (
        F.when(error < GREEN_BELOW, "green")
        .when(error > RED_ABOVE, "red")
        .otherwise("amber")
        .alias("status")
    )


def _is_best_model() -> Column:
    """Flag the lowest RMSLE, breaking ties by model name. The unpartitioned window covers only a few models."""
    return F.row_number().over(Window.orderBy("rmsle", "model")) == 1


def baseline_scores(sales: DataFrame) -> DataFrame:
    """Compute the holdout RMSLE of the three baselines and flag the best one."""
    return score_forecasts(holdout_forecasts(sales), BASELINES).withColumn(
        "is_best", _is_best_model()
    )


def backtest(sales: DataFrame) -> DataFrame:
    """Compute baseline RMSLE and alert status for each 16-day window with at least 28 days of prior history."""
    forecasts = _rolling_forecasts(
        sales.select(*SERIES_DAY_KEY, "units"),
        scalar_aggregate(sales, F.max("sale_date")),
    )
    history_days = F.datediff(
        "window_start", scalar_aggregate(sales, F.min("sale_date"))
    )
    scores = score_forecasts(forecasts, BASELINES, by=["window_start"])
    return scores.filter(history_days >= MOVING_AVERAGE_DAYS).select("*", status())


def compare_models(model_scores: DataFrame) -> DataFrame:
    """Compare each model with the best baseline and flag the best model overall."""
    global_window = Window.orderBy("rmsle", "model").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best_baseline = F.min(F.when(F.col("model").isin(*BASELINES), F.col("rmsle"))).over(
        global_window
    )
    return model_scores.select(
        "model", "scored_rows", "rmsle", best_baseline.alias("best_baseline_rmsle")
    ).select(
        "*",
        percent(
            F.col("best_baseline_rmsle") - F.col("rmsle"), "best_baseline_rmsle"
        ).alias("improvement_pct"),
        status(),
        _is_best_model().alias("is_selected"),
    )
