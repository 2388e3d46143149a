"""Supplier assignments and terms, derived only from the product family and supplier master tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.operators.frames import scalar_aggregate

# Plausible range (inclusive) for each contract term.
TERM_BOUNDS = {
    "price_factor": (0.90, 1.10),
    "late_rate": (0.02, 0.40),
    "in_full_rate": (0.80, 0.99),
    "planned_lead_time_days": (1, 30),
}


def assign_family_suppliers(families: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Assign families to primary suppliers round-robin within each sourcing group, with the next one as secondary.

    A group with fewer than two suppliers cannot be dual-sourced, so both supplier IDs are null for its families.
    """
    group_window = Window.partitionBy("sourcing_group")
    supplier_window = group_window.orderBy("supplier_id")
    supplier_pairs = suppliers.select(
        "sourcing_group",
        F.count("*").over(group_window).alias("suppliers"),
        (F.row_number().over(supplier_window) - 1).alias("turn"),
        F.col("supplier_id").alias("primary_supplier_id"),
        F.coalesce(
            F.lead("supplier_id").over(supplier_window),
            F.min("supplier_id").over(group_window),
        ).alias("secondary_supplier_id"),
    ).filter(F.col("suppliers") > 1)
    group_sizes = supplier_pairs.filter(F.col("turn") == 0).select(
        "sourcing_group", "suppliers"
    )
    return (
        families.join(group_sizes, "sourcing_group", "left")
        .withColumn(
            "turn",
            (F.row_number().over(group_window.orderBy("family")) - 1)
            % F.col("suppliers"),
        )
        .join(supplier_pairs, ["sourcing_group", "turn"], "left")
        .select(
            "family", "sourcing_group", "primary_supplier_id", "secondary_supplier_id"
        )
    )


def build_supplier_dimension(suppliers: DataFrame, sourcing: DataFrame) -> DataFrame:
    """Enrich the supplier master with primary family counts, price/punctuality trade-offs and a bounds check."""

    def has_higher_price_and_lower_late_rate(other: Column) -> Column:
        return (other["price_factor"] > F.col("price_factor")) & (
            other["late_rate"] < F.col("late_rate")
        )

    primary_family_counts = sourcing.groupBy(
        F.col("primary_supplier_id").alias("supplier_id")
    ).count()
    within_bounds = [
        F.col(term).between(*bounds) for term, bounds in TERM_BOUNDS.items()
    ]
    return (
        suppliers.withColumn(
            "all_terms",
            scalar_aggregate(
                suppliers, F.collect_list(F.struct("price_factor", "late_rate"))
            ),
        )
        .join(primary_family_counts, "supplier_id", "left")
        .select(
            *suppliers.columns,
            F.coalesce("count", F.lit(0)).alias("families_primary"),
            F.size(F.filter("all_terms", has_higher_price_and_lower_late_rate))
            .cast("long")
            .alias("dearer_but_more_punctual"),
            F.least(*within_bounds).alias("terms_in_bounds"),
        )
    )
