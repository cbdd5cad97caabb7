"""DataFrame helpers shared by several operators. All use built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, xxhash64

from studylake.operators.joins import lookup, split_by_bloom_filter
from studylake.sources.scratch import new_scratch_folder

_IDENTITY_COLUMNS = ("id", "text_hash")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a new Parquet table in the shared scratch directory and read it back."""
    path = str(new_scratch_folder(df.sparkSession, label))
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identity_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the `id` and `text_hash` columns, which distinguish documents even with null or duplicate ids."""
    return [
        col(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ]


def apply_dedup_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Deduplicate `docs_df` using `decisions_df`, which holds each row's `identity_columns`, `group_size` and `kept`.

    Documents in singleton groups pass through without a shuffle. At most one row is retained per
    id and text.
    """
    duplicates_df = (
        decisions_df.filter(col("group_size") > 1)
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(bool_or("kept").alias("kept"))
    )
    duplicates_df = stage(duplicates_df, "decisions")
    candidates_df, unique_df = split_by_bloom_filter(
        docs_df.select(struct("*").alias("row"), *identity_columns(id_col, text_col)),
        duplicates_df,
        _IDENTITY_COLUMNS,
    )
    retained_df = lookup(
        candidates_df,
        duplicates_df.filter(~col("kept")).hint("shuffle_hash"),
        _IDENTITY_COLUMNS,
        "left_anti",
        True,
    )
    return unique_df.unionByName(
        retained_df.dropDuplicates(list(_IDENTITY_COLUMNS))
    ).select("row.*")
