"""Skew-tolerant many-to-one joins.

Neither side is forced into a broadcast: parent tables grow with the data, so Spark broadcasts one
only when its size is under the session's threshold, and shuffles it otherwise.

In a shuffle join, adaptive query execution (AQE) splits a skewed partition of the many side across
several tasks. It skips this if the join shares its partitioning with an adjacent operator: a parent
side just grouped by the key, or a downstream join or aggregate on it. Each lookup therefore also
joins on a hash of the key with its own seed, which matches the same rows but gives the join a
distinct partitioning. As the leading sort key, the hash also speeds up sorting IDs with a common prefix.
"""

import zlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3

# Number of keys at which `split_by_bloom_filter` has a false-positive rate of about 1%.
SCREEN_CAPACITY = 4 * _FILTER_WORDS


def lookup(
    records: DataFrame,
    parents: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `records` to `parents`, which must have at most one row per key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. Null keys never match unless
    `match_nulls` enables null-safe equality.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    parent_keys = {key: f"_parent_{key}" for key in keys}
    seed = lit(zlib.crc32(",".join([how, *parents.columns]).encode()))
    conditions = [xxhash64(seed, *keys) == xxhash64(seed, *parent_keys.values())]
    for key, parent_key in parent_keys.items():
        conditions.append(
            equal_null(key, parent_key) if match_nulls else col(key) == col(parent_key)
        )
    return records.join(parents.withColumnsRenamed(parent_keys), conditions, how).drop(
        *parent_keys.values()
    )


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `build_df` and rows whose key is definitely not.

    Only a Bloom filter is broadcast: at most 2^20 64-bit words, however large `build_df` is. Beyond about
    ten million keys it saturates and passes more false positives to the exact join that must follow.
    """
    bloom_filter, might_contain = _build_bloom_filter(build_df, keys)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def flag_bloom_matches(
    df: DataFrame, build_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the boolean `flag_col`, true where the row's key matches a Bloom filter built from `build_df`."""
    joined = df.join(*_build_bloom_filter(build_df, [key]), "left")
    return joined.withColumn(flag_col, col("_word").isNotNull()).drop("_word", "_bits")


def split_by_any_bloom_filter(
    df: DataFrame,
    build_dfs: Mapping[str, DataFrame],
    include_condition: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` like `split_by_bloom_filter`, using one filter per column in `build_dfs`.

    A row goes to the first DataFrame if it matches any filter or `include_condition`, which must never be null.
    """
    flagged = df.withColumn(
        "_likely", lit(False) if include_condition is None else include_condition
    )
    for key, build_df in build_dfs.items():
        flagged = flag_bloom_matches(flagged, build_df, key, "_hit")
        flagged = flagged.withColumn("_likely", greatest("_likely", "_hit")).drop(
            "_hit"
        )
    return flagged.filter("_likely").drop("_likely"), flagged.filter(
        "NOT _likely"
    ).drop("_likely")


def lookup_few(
    records: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run a `lookup` where few records match, shuffling only Bloom filter candidates. Both sides are read twice."""
    candidates, unmatched = split_by_bloom_filter(records, parents, keys)
    joined = lookup(candidates, parents, keys, how, match_nulls)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _build_bloom_filter(
    build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words and the join condition that tests a row's key for possible membership."""
    key_hash = xxhash64(*keys)
    # Spark treats a modulo as nullable, and its null check would prevent exchange reuse for `build_df`, so use a mask.
    word_index = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    bit_positions = [
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    words = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return broadcast(words), might_contain


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key`."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def find_orphan_keys(
    records: DataFrame, parents: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of `key` in `records` that are missing from `parents`, per group. Null never matches.

    Keys from both sides are partially aggregated within each input partition, then combined in a single shuffle.
    """
    parent_keys = parents.filter(col(key).isNotNull()).select(
        *group_cols, key, lit(True).alias("_known")
    )
    all_keys = parent_keys.union(records.select(*group_cols, key, lit(False)))
    return (
        all_keys.groupBy(*group_cols, key)
        .agg(bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )


def flag_parent_exists(
    records: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the boolean `flag_col`, true where the record's key exists in `parents`, which has one row per key.

    The flag references both sides, so the join stays an outer join under a later filter on it. The
    records are then always the streamed side, and only the narrow keys can be hashed or broadcast.
    """
    joined = lookup(records, parents.select(key, col(key).alias(flag_col)), key)
    return joined.withColumn(flag_col, coalesce(col(flag_col) == col(key), lit(False)))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form their own group.

    Equivalent to an unordered window, without moving a whole group into one task.
    """
    return lookup(df, df.groupBy(*keys).agg(*aggregates), keys, match_nulls=True)
