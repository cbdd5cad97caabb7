"""Locale-independent display formatting for metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. `12345` as `12,345`."""
    return format_number(count, 0)


def format_percent(value: Column) -> Column:
    """Format a percentage, e.g. `1250.04` as `1250.0%`, rounding half to even. Null is `N/A`; zero is unsigned."""
    formatted = replace(format_number(value, 1), lit(","))
    normalized = when(formatted == "-0.0", "0.0").otherwise(formatted)
    return coalesce(concat(normalized, lit("%")), lit("N/A"))
