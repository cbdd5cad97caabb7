"""Ranks and running totals over ordered groups of any size.

A window processes each group in one task, which fails for a global window or a heavily skewed
key. Here the rows are range-partitioned evenly instead. Windows run within each partition, and a
group that spans a boundary merges in its aggregate from the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from studylake.operators.joins import lookup
from studylake.sources.scratch import checkpoint_table

_SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be combined with `aggregate` and `merge`."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of the non-null values up to and including the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum of the non-null values up to and including the current row."""
    return RunningAggregate(value, F.max, greatest)


def running_count() -> RunningAggregate:
    """Define a cumulative count, equal to the 1-based row number within the group."""
    return running_sum(lit(1))


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group, ordered by `order_by`, which must have no ties.

    Each step maps new column names to aggregates, and may reference columns from earlier steps.
    The range partitions are checkpointed eagerly because their boundaries are sampled, and every
    downstream read must see the same ones.
    """
    window_keys = [_SLICE_COLUMN, *group_cols]
    partitioned = checkpoint_table(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    rows = partitioned.withColumn("_sort_prefix", xxhash64(*window_keys))
    running_window = (
        Window.partitionBy("_sort_prefix", *window_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def apply_step(
        input_df: DataFrame,
        step: Mapping[str, RunningAggregate],
        prefix_aggs: DataFrame,
    ) -> DataFrame:
        local_aggs = input_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in step.items()
            }
        )
        return (
            lookup(local_aggs, broadcast(prefix_aggs), window_keys, match_nulls=True)
            .withColumns(
                {
                    name: agg.merge(col(f"_carried_{name}"), col(name))
                    for name, agg in step.items()
                }
            )
            .drop(*(f"_carried_{name}" for name in step))
        )

    # Only a partition's first group can start in an earlier partition, so both broadcast tables
    # have at most one row per shuffle partition, regardless of input size.
    boundary_rows = rows
    if group_cols:
        first_groups = (
            partitioned.groupBy(_SLICE_COLUMN)
            .agg(F.min(struct(*group_cols)).alias("first"))
            .select("first.*")
        )
        boundary_rows = lookup(
            rows, broadcast(first_groups), group_cols, "left_semi", match_nulls=True
        )
    for step in steps:
        prefix_aggs = _aggregate_preceding_slices(boundary_rows, group_cols, step)
        rows = apply_step(rows, step, prefix_aggs)
        boundary_rows = apply_step(boundary_rows, step, prefix_aggs)
    return rows.drop(_SLICE_COLUMN, "_sort_prefix")


def _aggregate_preceding_slices(
    df: DataFrame, group_cols: Sequence[str], step: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each partition that continues a group, return the group's aggregates over the preceding partitions."""
    totals = df.groupBy(_SLICE_COLUMN, *group_cols).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in step.items())
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = [
        agg.aggregate(name).over(preceding_window).alias(f"_carried_{name}")
        for name, agg in step.items()
    ]
    has_preceding = (count(_SLICE_COLUMN).over(preceding_window) > 0).alias(
        "_continued"
    )
    return (
        totals.select(_SLICE_COLUMN, *group_cols, *prefix_exprs, has_preceding)
        .filter("_continued")
        .drop("_continued")
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, per group or over the whole DataFrame."""
    return with_running_aggregates(df, group_cols, order_by, {name: running_count()})


def first_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based `rank_col` as the first column.

    Each partition keeps only its top `n` rows, which avoids a global sort and limits the window
    to `n` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")
