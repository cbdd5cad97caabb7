"""Parsers for dates, statuses, flags and numbers in raw strings. Unparseable dates and numbers become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    try_to_date,
    when,
)

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets and statistics packages write to CSV.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NULL_TOKEN_ARRAY = "array(" + ", ".join(f"'{token}'" for token in NULL_TOKENS) + ")"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_NUMBER = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"


def null_if_token(text: Column) -> Column:
    """Replace values that exactly match one of `NULL_TOKENS` with null."""
    return when(~array_contains(expr(_NULL_TOKEN_ARRAY), text), text)


def normalize_status(text: Column, known_statuses: Sequence[str] = ()) -> Column:
    """Trim and lowercase a status. Values in `known_statuses` are already clean and skip normalization."""
    normalized = lower(btrim(text, lit(WHITESPACE)))
    return (
        when(text.isin(*known_statuses), text).otherwise(normalized)
        if known_statuses
        else normalized
    )


def parse_late_flag(text: Column) -> Column:
    """Return true only for the string `true`, ignoring case. `1`, `yes`, padded strings and null are false."""
    return lower(text).eqNullSafe("true")


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse `text` as a strict `yyyy-MM-dd` date, falling back to `extra_formats`.

    The format is checked first because a plain cast also accepts `2024` and `2024-05-01 approx`.
    """
    iso_date = when(text.rlike(_ISO_DATE), text.try_cast("date"))
    fallback_dates = [try_to_date(text, pattern) for pattern in extra_formats]
    return coalesce(iso_date, *fallback_dates) if fallback_dates else iso_date


def try_cast_int(text: Column) -> Column:
    """Cast a numeric string such as `60.0`, ` 40 ` or `2e1` to a 32-bit integer, rounding half away from zero.

    The double cast only guards against magnitudes a decimal cannot represent; the decimal cast rounds exactly.
    """
    magnitude = F.abs(text.try_cast("double"))
    rounded = text.try_cast("decimal(12, 0)").try_cast("int")
    return when(
        text.rlike(_DECIMAL_NUMBER),
        when(magnitude < 0.1, 0).when(magnitude < 1e11, rounded),
    )
