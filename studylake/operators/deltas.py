"""Update stored counts incrementally from added and removed records, avoiding a full recompute."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from studylake.operators.joins import lookup

# 1 for a record added to the counts, and -1 for a retracted record.
SIGN_COLUMN = "_sign"


def with_sign(records: DataFrame, sign: int) -> DataFrame:
    """Set `SIGN_COLUMN` to `sign` on every record."""
    return records.withColumn(SIGN_COLUMN, lit(sign))


def compute_net_change(
    signed_counts: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum the counts per key, weighted by `SIGN_COLUMN`, and drop keys with no net change."""
    net_exprs = [
        zeroifnull(F.sum(col(name) * col(SIGN_COLUMN))).alias(name)
        for name in count_cols
    ]
    return (
        signed_counts.groupBy(*keys)
        .agg(*net_exprs)
        .filter(reduce(or_, (col(name) != 0 for name in count_cols)))
    )


def apply_change(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str], new_keys: bool
) -> DataFrame:
    """Add `deltas` to the counts in `stored` and return only the affected rows.

    With `new_keys`, keys missing from `stored` start from zero and the join is null-safe.
    Otherwise, deltas for missing or null keys are dropped.
    """
    delta_cols = {
        name: f"_change_{name}" for name in deltas.columns if name not in keys
    }
    joined = lookup(
        deltas.withColumnsRenamed(delta_cols),
        stored,
        keys,
        "left" if new_keys else "inner",
        new_keys,
    )
    updated = joined.withColumns(
        {
            name: zeroifnull(col(name)) + col(delta_col)
            for name, delta_col in delta_cols.items()
        }
    )
    return updated.select(*stored.columns)
