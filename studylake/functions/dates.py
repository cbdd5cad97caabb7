"""Date arithmetic helpers. None of them convert to timestamps or depend on a time zone."""

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    add_months,
    date_add,
    lag,
    lit,
    month,
    trunc,
    when,
    year,
)

# Sentinel that source systems use when a required date is unknown.
PLACEHOLDER_DATE = date(1900, 1, 1)


def date_literal(day: date) -> Column:
    """Return `day` as a date literal."""
    return lit(day.isoformat()).cast("date")


def nullify_implausible_date(day: Column, max_date: Column | date) -> Column:
    """Return `day`, or null if it is on or before `PLACEHOLDER_DATE` or after `max_date`."""
    max_date = date_literal(max_date) if isinstance(max_date, date) else max_date
    return when((day > date_literal(PLACEHOLDER_DATE)) & (day <= max_date), day)


def shift_date(day: Column, offset_days: Column | int) -> Column:
    """Shift `day` by a positive or negative number of whole days."""
    return date_add(day, offset_days)


def format_iso_date(day: Column) -> Column:
    """Format `day` as a `yyyy-MM-dd` string."""
    return day.cast("string")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate `day` to the first day of its month."""
    return trunc(day, "month")


def month_index(day: Column) -> Column:
    """Return an absolute month number, so that consecutive months differ by one."""
    return year(day) * 12 + month(day)


def previous_month_value(
    value_col: str, month_col: str, month_window: WindowSpec
) -> Column:
    """Return `value_col` for the previous calendar month, or null if that month has no row."""
    is_consecutive = lag(month_col).over(month_window) == add_months(month_col, -1)
    return when(is_consecutive, lag(value_col).over(month_window))
