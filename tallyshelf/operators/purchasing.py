"""Purchase order line metrics (value, price variance, delivery performance) and supplier scorecards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.quantities import sum_or_zero
from tallyshelf.functions.ratios import percent, percent_true, ratio
from tallyshelf.operators.frames import expand_for_cube

# Quantities within this tolerance are treated as equal.
QUANTITY_TOLERANCE = 1e-6
ISSUE_TYPES = ("unknown_supplier", "receipt_before_order", "over_delivery")

# HyperLogLog with 2^14 registers has a standard error of 0.8%, a sixth of the stated 5% error bound.
HLL_LG_CONFIG_K = 14


def purchase_order_id() -> Column:
    """Build a line's purchase order ID from its store, supplier and order date."""
    store = F.col("store_nbr").cast("string")
    padded_store = F.when(F.length(store) < 2, F.lpad(store, 2, "0")).otherwise(store)
    return F.concat_ws(
        "-",
        F.lit("PO"),
        padded_store,
        "supplier_id",
        F.date_format("order_date", "yyyyMMdd"),
    )


def has_quantity() -> Column:
    """Return a predicate matching lines with a positive ordered quantity, which excludes voided lines."""
    return F.col("ordered_qty") > 0


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Drop voided lines, deduplicate the rest and add line metrics."""
    # Rows sharing an ID are duplicates. Including the string columns in the key lets Spark deduplicate with
    # a hash aggregate before the shuffle, instead of falling back to a sort aggregate.
    deduplicated = (
        lines.drop("remark")
        .filter(has_quantity())
        .dropDuplicates(["po_line_id", "family", "supplier_id"])
    )
    return with_line_metrics(deduplicated)


def with_line_metrics(lines: DataFrame) -> DataFrame:
    """Add each line's order ID, ordered and received values, price variance, lead time and delivery flags."""
    ordered_qty = F.col("ordered_qty")
    received_qty = F.col("received_qty")
    unit_price = F.col("po_unit_price")
    price_variance = unit_price - F.col("standard_cost")
    return lines.withColumns(
        {
            "po_id": purchase_order_id(),
            "actual_lead_time_days": F.datediff("receipt_date", "order_date"),
            "po_value": ordered_qty * unit_price,
            "received_value": received_qty * unit_price,
            "ppv_per_unit": price_variance,
            "ppv_total": price_variance * received_qty,
            "on_time_flag": F.col("receipt_date") <= F.col("requested_delivery_date"),
            "in_full_flag": received_qty >= ordered_qty - QUANTITY_TOLERANCE,
        }
    )


def purchase_order_fact(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Build the order line fact table with planned lead times and each line's first data quality issue, if any."""
    conditions = [
        F.isnull("known_supplier"),
        F.col("receipt_date") < F.col("order_date"),
        F.col("received_qty") > F.col("ordered_qty") + QUANTITY_TOLERANCE,
    ]
    issue = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in zip(ISSUE_TYPES, conditions, strict=True)
        )
    )
    terms = suppliers.select(
        "supplier_id", "planned_lead_time_days", F.lit(True).alias("known_supplier")
    )
    return (
        clean_order_lines(lines)
        .join(terms, "supplier_id", "left")
        .withColumn("issue", issue)
        .drop("known_supplier")
    )


def count_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return a single row with the counts of duplicate source rows and lines without a quantity."""
    line_stats = lines.groupBy("po_line_id").agg(
        F.count("*").alias("rows"), F.bool_or(has_quantity()).alias("counts")
    )
    return line_stats.agg(
        sum_or_zero(F.col("rows") - 1).alias("repeated_rows"),
        F.count_if(~F.col("counts")).alias("lines_without_quantity"),
    )


def issue_counts() -> list[Column]:
    """Return aggregate expressions that count fact table lines by issue type."""
    return [F.count_if(F.col("issue") == name).alias(name) for name in ISSUE_TYPES]


def build_supplier_scorecard(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute spend, price variance, on-time and in-full rates, and lead time per supplier."""
    metrics = orders.groupBy("supplier_id").agg(
        F.count("*").alias("po_lines"),
        F.count_distinct("store_nbr", "order_date").alias("purchase_orders"),
        F.count_if(F.isnull("receipt_date")).alias("open_lines"),
        F.sum("po_value").alias("spend"),
        sum_or_zero("ppv_total").alias("ppv_total"),
        percent(sum_or_zero("ppv_total"), F.sum("po_value")).alias("ppv_pct_of_spend"),
        percent_true("on_time_flag").alias("on_time_pct"),
        percent_true("in_full_flag").alias("in_full_pct"),
        F.avg("actual_lead_time_days").alias("avg_lead_time_days"),
    )
    enriched = metrics.join(suppliers, "supplier_id", "left")
    return enriched.select(
        "supplier_id", "supplier_name", *metrics.columns[1:], "planned_lead_time_days"
    )


def compute_price_variance(orders: DataFrame, sourcing: DataFrame) -> DataFrame:
    """Compute purchase price variance (PPV) against standard cost per family and supplier, as ratios of sums."""
    totals = orders.groupBy("family", "supplier_id").agg(
        F.count("*").alias("po_lines"),
        F.sum("ordered_qty").alias("ordered_qty"),
        sum_or_zero("received_qty").alias("received_qty"),
        F.sum("po_value").alias("spend"),
        sum_or_zero("ppv_total").alias("ppv_total"),
    )
    roles = (
        F.when(F.col("supplier_id") == F.col(f"{role}_supplier_id"), role)
        for role in ("primary", "secondary")
    )
    return totals.join(sourcing, "family", "left").select(
        "family",
        "supplier_id",
        F.coalesce(*roles, F.lit("other")).alias("supplier_role"),
        *totals.columns[2:],
        ratio("spend", "ordered_qty").alias("avg_unit_price"),
        ratio("ppv_total", "received_qty").alias("ppv_per_unit"),
        percent("ppv_total", "spend").alias("ppv_pct_of_spend"),
    )


def approx_distinct_orders(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders and stores per supplier and month, with '(all)' rollups for both dimensions.

    HLL sketches ignore duplicates, so no deduplication is needed. Rollups merge sketches instead of rescanning lines.
    """
    sketch_inputs = {
        "purchase_orders": purchase_order_id(),
        "stores_served": F.col("store_nbr"),
    }
    sketches = (
        lines.filter(has_quantity())
        .groupBy(
            "supplier_id", F.date_format("order_date", "yyyy-MM").alias("order_month")
        )
        .agg(
            *(
                F.hll_sketch_agg(value, HLL_LG_CONFIG_K).alias(name)
                for name, value in sketch_inputs.items()
            )
        )
    )
    cube = expand_for_cube(sketches, "supplier_id", "order_month").groupBy(
        "supplier_id", "order_month"
    )
    return cube.agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        )
    )
