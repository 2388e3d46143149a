"""Calendar attributes of a date, independent of the session time zone and locale."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallyshelf.functions.ratios import as_column

# Wages are paid on this day and on the last day of the month.
MID_MONTH_PAYDAY = 15
SATURDAY = 5
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= SATURDAY


def is_month_start(date: Column | str) -> Column:
    """Return whether the date is the first day of its month."""
    return F.dayofmonth(date) == 1


def is_month_end(date: Column | str) -> Column:
    """Return whether the date is the last day of its month."""
    return F.last_day(date) == as_column(date)


def is_payday(date: Column | str) -> Column:
    """Return whether the date is a mid-month or month-end payday."""
    return (F.dayofmonth(date) == MID_MONTH_PAYDAY) | is_month_end(date)


# Features shared by historical data and the forecast horizon. Monday is day 0 and weeks are ISO weeks.
CALENDAR_FEATURES = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "day_of_week": F.weekday,
    "day_of_year": F.dayofyear,
    "week_of_year": F.weekofyear,
    "quarter": F.quarter,
    "is_weekend": is_weekend,
    "is_month_start": is_month_start,
    "is_month_end": is_month_end,
    "is_payday": is_payday,
}


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return the eleven calendar features of a date, keyed by column name."""
    return {name: feature(date) for name, feature in CALENDAR_FEATURES.items()}


def day_name(day_of_week: Column | str) -> Column:
    """Return the English name for a weekday index (Monday = 0)."""
    return F.get(F.lit(DAY_NAMES), day_of_week)


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def first_complete_year(first_date: Column | str) -> Column:
    """Return the earliest year that begins on or after `first_date`."""
    return F.year(F.date_sub(first_date, 1)) + 1


def last_complete_year(last_date: Column | str) -> Column:
    """Return the latest year that ends on or before `last_date`."""
    return F.year(F.date_add(last_date, 1)) - 1


def calendar_window(period: str) -> WindowSpec:
    """Return an unpartitioned window ordered by `period`.

    Use only on DataFrames with one row per day, month or year. Their row count is bounded by the
    date range regardless of the size of the retail chain, so they fit in a single partition.
    """
    return Window.orderBy(period)


def unbounded_calendar_window(period: str) -> WindowSpec:
    """Return a `calendar_window` with an unbounded frame that spans all periods."""
    return calendar_window(period).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
