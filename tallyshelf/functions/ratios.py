"""Safe ratio expressions. A null operand or zero denominator yields null, never an error or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of decimal places used when comparing computed rates.
RATE_DECIMALS = 9


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return ratio(as_column(numerator) * 100.0, denominator)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from `old` to `new`."""
    return (ratio(new, old) - 1) * 100


def percent_true(flag: Column | str) -> Column:
    """Return the percentage of a group's non-null `flag` values that are true."""
    return percent(F.count_if(flag), F.count(flag))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean of a group's non-null values."""
    value = as_column(value)
    weight = as_column(weight)
    return ratio(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def round_rate(rate: Column | str) -> Column:
    """Round a rate for comparison and ranking, since floating-point error can make equal margins differ."""
    return F.round(rate, RATE_DECIMALS)


def round_significant(amount: Column) -> Column:
    """Round to 11 significant digits. Like `round_rate`, but for amounts of any magnitude."""
    return F.format_string("%.10e", amount).cast("double")


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip `value` to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    clipped = value if lower is None else F.greatest(value, F.lit(lower))
    clipped = clipped if upper is None else F.least(clipped, F.lit(upper))
    return F.when(value.isNotNull(), clipped)
