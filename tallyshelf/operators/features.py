"""Data cleaning and feature engineering: calendar, store age and demand outliers. Cleaning never drops rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.calendar import calendar_features
from tallyshelf.functions.ratios import clip
from tallyshelf.operators.merge import join_store_attributes
from tallyshelf.operators.quantiles import exact_quantile
from tallyshelf.sources.scratch import materialize

OUTLIER_QUANTILE = 0.999


def store_openings(sales: DataFrame) -> DataFrame:
    """Return each store's first date with positive sales. Zero-unit rows start long before a store opens."""
    positive_sales = sales.filter(F.col("units") > 0)
    return positive_sales.groupBy("store_nbr").agg(
        F.min("sale_date").alias("store_first_active_date")
    )


def store_profiles(stores: DataFrame, opening_dates: DataFrame) -> DataFrame:
    """Combine store attributes and opening dates so that sales need only one join on store."""
    return materialize(stores.join(opening_dates, "store_nbr", "full"))


def with_features(df: DataFrame) -> DataFrame:
    """Add calendar features and store age. The age is null when store_first_active_date is null."""
    store_age_days = clip(F.datediff("sale_date", "store_first_active_date"), lower=0)
    return df.withColumns(
        {**calendar_features("sale_date"), "days_since_store_open": store_age_days}
    )


def outlier_thresholds(sales: DataFrame) -> DataFrame:
    """Compute an outlier `threshold` for units per family, since sales volumes vary widely between families."""
    quantiles = exact_quantile(sales, "family", "units", OUTLIER_QUANTILE)
    return materialize(quantiles.withColumnRenamed("quantile", "threshold"))


def find_outliers(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the rows whose units are strictly above their family's threshold, along with that threshold."""
    outliers = df.join(thresholds, "family").filter(F.col("units") > F.col("threshold"))
    return outliers.select(*df.columns, "threshold")


def flag_missing_transactions(merged: DataFrame) -> DataFrame:
    """Flag null transaction counts and fill them with 0."""
    return merged.withColumn(
        "transactions_missing", F.isnull("transaction_count")
    ).fillna({"transaction_count": 0})


def clean_sales(
    merged: DataFrame, opening_dates: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Clean the merged sales and add features. Outliers are real demand, so they are flagged and kept."""
    is_outlier = F.col("units") > F.col("threshold")
    flagged = (
        merged.join(thresholds, "family", "left")
        .withColumn("sales_outlier_flag", is_outlier)
        .drop("threshold")
    )
    return with_features(
        join_store_attributes(flag_missing_transactions(flagged), opening_dates)
    )
