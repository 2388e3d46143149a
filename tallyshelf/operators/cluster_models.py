"""One demand model per store cluster, all trained in the same pass.

The models are ridge regressions that use the same features and per-series baseline level as the chain-wide model.
Fitting only requires the cross-product (Gram) matrix, which tasks accumulate independently. No task has to hold
a whole cluster in memory, and the number of passes does not grow with the number of clusters.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.encoding import (
    INPUT_COLUMNS,
    CategoryEncodings,
    recency_weight,
    to_units,
    training_examples,
    usual_level,
    with_opened,
)

NO_CLUSTER = "none"
COEFFICIENTS_SCHEMA = "coefficients array<double>, opened boolean, cluster string"
# Weekdays and promotions have no effect before a store opens, so pre- and post-opening coefficients are separate.
REGIME_KEY = ["cluster", "opened"]

# L2 penalty on standardised features. It prevents large offsetting coefficients on collinear calendar features.
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class ClusterModels:
    """Encodings and coefficients for each cluster, fitted only on that cluster's stores."""

    encodings: CategoryEncodings
    coefficients: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, model_dir: str) -> "ClusterModels":
        """Fit one model per cluster using all rows of `train_df` and save the models to `model_dir`."""
        examples = _with_cluster(training_examples(train_df))
        encodings = CategoryEncodings.fit(
            examples, f"{model_dir}/encodings", within=["cluster"]
        )
        coefficients = _solve_ridge(
            _cross_products(encodings.encode(examples)), RIDGE_PENALTY
        )
        coefficients.write.parquet(
            f"{model_dir}/coefficients", mode="overwrite", partitionBy="cluster"
        )
        return cls.load(train_df.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClusterModels":
        """Load the models saved by `fit`."""
        coefficients = spark.read.schema(COEFFICIENTS_SCHEMA).parquet(
            f"{model_dir}/coefficients"
        )
        return cls(
            CategoryEncodings.load(spark, f"{model_dir}/encodings"), coefficients
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted units as `output_col`, defaulting to 0 for clusters without a model."""
        joined = self.encodings.encode(_with_cluster(with_opened(df))).join(
            self.coefficients, REGIME_KEY, "left"
        )
        predicted_residual = sum(
            term * F.get("coefficients", i)
            for i, term in enumerate(_regression_terms())
        )
        units = to_units(F.coalesce(usual_level() + predicted_residual, F.lit(0.0)))
        return joined.select(*df.columns, units.alias(output_col))


def _with_cluster(df: DataFrame) -> DataFrame:
    """Add the cluster column, assigning unknown and unclustered stores to a default cluster."""
    return df.withColumn(
        "cluster", F.coalesce(F.col("store_cluster").cast("string"), F.lit(NO_CLUSTER))
    )


def _regression_terms() -> list[Column]:
    """Return the intercept, the input features, and promotion and weekday indicators for nonlinear effects."""
    indicators = [
        F.col("onpromotion") > 0,
        *(F.col("day_of_week") == weekday for weekday in range(7)),
    ]
    return [
        F.lit(1.0),
        *map(F.col, INPUT_COLUMNS),
        *(indicator.cast("double") for indicator in indicators),
    ]


def _cross_products(examples: DataFrame) -> DataFrame:
    """Compute the weighted Gram matrix of the terms and the baseline residual, with one row per regime and `cell`."""

    def accumulate_products(batches):
        gram_matrices = {}
        for batch in batches:
            values = np.column_stack(
                batch.drop_columns([*REGIME_KEY, "weight"]).columns
            )
            weighted = values * batch["weight"].to_numpy()[:, None]
            for regime, row_indices in (
                batch.select(REGIME_KEY).to_pandas().groupby(REGIME_KEY).indices.items()
            ):
                gram_matrices[regime] = (
                    gram_matrices.get(regime, 0.0)
                    + values[row_indices].T @ weighted[row_indices]
                )
        for (cluster, opened), matrix in gram_matrices.items():
            yield pa.record_batch(
                {
                    "cluster": [cluster],
                    "opened": [bool(opened)],
                    "products": [matrix.ravel()],
                }
            )

    terms = (term.alias(f"term_{i}") for i, term in enumerate(_regression_terms()))
    residual = (F.col("target") - usual_level()).alias("rest")
    return (
        examples.select(*REGIME_KEY, recency_weight().alias("weight"), *terms, residual)
        .mapInArrow(
            accumulate_products,
            "cluster string, opened boolean, products array<double>",
        )
        .select(*REGIME_KEY, F.posexplode("products").alias("cell", "product"))
        .groupBy(*REGIME_KEY, "cell")
        .agg(F.sum("product").alias("product"))
    )


def _solve_ridge(cross_products: DataFrame, penalty: float) -> DataFrame:
    """Solve for each regime's coefficients from its small Gram matrix. The unpenalised intercept comes first."""

    def solve_regime(gram_pdf: pd.DataFrame) -> pd.DataFrame:
        products = gram_pdf.sort_values("cell")["product"].to_numpy()
        moments = products.reshape(round(len(products) ** 0.5), -1) / products[0]
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        variances = covariance.diagonal()[:-1]
        nonconstant_idx = np.flatnonzero(variances > 1e-10 * (1 + means[:-1] ** 2))
        slopes = np.zeros(len(variances))
        penalised_cov = covariance[np.ix_(nonconstant_idx, nonconstant_idx)] + np.diag(
            penalty * variances[nonconstant_idx]
        )
        slopes[nonconstant_idx] = np.linalg.solve(
            penalised_cov, covariance[nonconstant_idx, -1]
        )
        coefficients = [means[-1] - slopes @ means[:-1], *slopes]
        return gram_pdf[REGIME_KEY].head(1).assign(coefficients=[coefficients])

    return cross_products.groupBy(REGIME_KEY).applyInPandas(
        solve_regime, COEFFICIENTS_SCHEMA
    )
