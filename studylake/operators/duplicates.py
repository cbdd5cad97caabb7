"""Deduplication and duplicate-key detection. Null keys are treated as equal throughout.

Each operator reduces a key's duplicates within every input partition before the shuffle, so a key
that occurs millions of times costs one shuffled row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64, zeroifnull

from studylake.functions.aggregates import count_rows
from studylake.operators.joins import lookup, lookup_few, split_by_bloom_filter


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, which must have no ties.

    Spark plans a filter on `row_number() = 1` as a group limit on both sides of the shuffle. A
    second function over the same window would disable that optimisation. The leading hash does not
    affect grouping; it speeds up the sorts, because IDs tend to share a long prefix.
    """
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the values of `keys` that occur in more than one row."""
    return (
        df.groupBy(*keys)
        .agg(count_rows("_copies"))
        .filter(col("_copies") > 1)
        .select(*keys)
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into all rows whose key may be duplicated and rows whose key is definitely unique.

    Only the keys are shuffled, so deduplicating just the first DataFrame shuffles few full rows.
    """
    return split_by_bloom_filter(df, find_duplicate_keys(df, *keys), keys)


def flag_duplicates(
    df: DataFrame,
    key: str,
    flag_col: str,
    reference_df: DataFrame | None = None,
    mostly_repeated: bool = False,
) -> DataFrame:
    """Add the boolean `flag_col`, true where the row's key is duplicated in `reference_df` (default: `df`).

    Set `mostly_repeated` for a stored table in which most keys are duplicated. The non-duplicate keys
    are then looked up instead, and only the rows that may match one are shuffled.
    """
    source_df = df if reference_df is None else reference_df
    if mostly_repeated:
        occurrences = source_df.select(key, lit(1).alias("_copies"))
        if reference_df is not None:
            occurrences = occurrences.union(df.select(key, lit(0)))
        non_duplicate_keys = (
            occurrences.groupBy(key)
            .agg((F.sum("_copies") > 1).alias(flag_col))
            .filter(~col(flag_col))
        )
        return lookup_few(df, non_duplicate_keys, [key], match_nulls=True).withColumn(
            flag_col, col(flag_col).isNull()
        )
    duplicate_keys = find_duplicate_keys(source_df, key).withColumn(flag_col, lit(True))
    return lookup(df, duplicate_keys, key, match_nulls=True).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def count_duplicate_keys(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `records`, `distinct_ids` and `duplicate_rows` (rows beyond each key's first) per group."""
    key_counts = df.groupBy(*group_cols, key).agg(count_rows("copies"))
    totals = key_counts.groupBy(*group_cols).agg(
        zeroifnull(F.sum("copies")).alias("records"), count_rows("distinct_ids")
    )
    return totals.withColumn("duplicate_rows", col("records") - col("distinct_ids"))
