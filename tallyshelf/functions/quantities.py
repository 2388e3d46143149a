"""Sum aggregates and fixed-point arithmetic for quantities, in integer thousandths.

Goods sold by weight have three decimal places. Summing them as doubles adds order-dependent rounding
error, which breaks ties in rankings and turns zero stock into 1e-13. Sums of integer thousandths are
exact, and several times faster than decimal sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.ratios import as_column

QUANTITY_SCALE = 1000


def to_thousandths(quantity: Column | str) -> Column:
    """Convert a quantity to integer thousandths, rounding half away from zero."""
    scaled = as_column(quantity) * QUANTITY_SCALE
    return (scaled + F.signum(scaled) * 0.5).cast("long")


def from_thousandths(thousandths: Column | str) -> Column:
    """Convert integer thousandths back to a quantity."""
    return as_column(thousandths) / QUANTITY_SCALE


def exact_sum(quantity: Column | str) -> Column:
    """Sum a quantity exactly to three decimal places.

    The thousandths are summed as doubles. This is exact within a double's safe integer range and,
    unlike a sum of longs, does not overflow for larger totals.
    """
    return from_thousandths(F.sum(to_thousandths(quantity).cast("double")))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def exact_sum_columns(*names: str) -> list[Column]:
    """Return an `exact_sum` aggregate for each quantity column, aliased to the column's name."""
    return [exact_sum(name).alias(name) for name in names]


def snap_to_zero(amount: Column | str, tolerance: float) -> Column:
    """Replace amounts within `tolerance` of zero with 0 to remove floating-point residuals."""
    return F.when(F.abs(amount) <= tolerance, 0.0).otherwise(as_column(amount))
