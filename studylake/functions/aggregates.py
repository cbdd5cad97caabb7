"""Aggregation helpers shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull


def count_rows(alias: str) -> Column:
    """Return the row count as a column named `alias`."""
    return count(lit(1)).alias(alias)


def count_statuses(status_col: str, suffix: str, *statuses: str) -> list[Column]:
    """Count the rows where `status_col` equals each of `statuses`, as columns named `<status>_<suffix>`."""
    return [
        count_if(col(status_col) == status).alias(f"{status}_{suffix}")
        for status in statuses
    ]


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if there are no non-null values."""
    return [zeroifnull(F.sum(name)).alias(name) for name in col_names]
