"""Helpers to union, label and unpivot DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union `tables`, adding each table's name in a leading `label_col` column."""
    return union_batches(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measure_cols: Sequence[str],
    name_col: str = "series",
    value_col: str = "amount",
) -> DataFrame:
    """Unpivot to one row per input row and measure, holding the measure's name and value."""
    return df.unpivot(list(id_cols), list(measure_cols), name_col, value_col)


def zero_fill_counts(df: DataFrame, count_cols: Iterable[str]) -> DataFrame:
    """Replace the nulls that an outer join leaves in count columns with 0."""
    return df.fillna(0, subset=list(count_cols))


def subtotals(
    df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    label_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate at several named grains in one pass.

    Keys that a grain does not use are null. `label_col` holds the grain name, which distinguishes
    a subtotal from a group whose key is actually null.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )

    grain_name = coalesce(
        *(
            when(F.grouping_id() == grouping_id(grain), grain_name)
            for grain_name, grain in grains.items()
        )
    )
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *keys)
    result = grouped.agg(*aggregates, grain_name.alias(label_col))
    return result.select(label_col, *result.columns[:-1])
