"""Expressions for percentages, rounding and the site risk score."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, zeroifnull


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `100 * part / whole` unrounded, or null when `whole` is null or 0."""
    return try_divide(_as_column(part) * 100.0, _as_column(whole))


def round_one_decimal(value: Column) -> Column:
    """Round `value` to one decimal place, half away from zero.

    Scaling first ensures a weighted sum that misses a tie only by floating-point error is rounded as a tie.
    """
    return F.round(value * 10) / 10


def round_one_decimal_half_even(value: Column) -> Column:
    """Round `value` to one decimal place, half to even."""
    return rint(value * 10) / 10


def safe_pct(part: Column | str, whole: Column | str) -> Column:
    """Return a percentage rounded to one decimal place for reporting, or null when `whole` is null or 0."""
    return round_one_decimal(percent(part, whole))


def weighted_sum(rates: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted sum of `rates`, treating null rates as 0."""
    return reduce(
        add,
        (
            zeroifnull(rate) * float(weight)
            for rate, weight in zip(rates, weights, strict=True)
        ),
    )


def risk_score(rates: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted sum of unrounded percentages, rounded once at the end."""
    return round_one_decimal(weighted_sum(rates, weights))
