"""Bronze ingestion: load source records as string columns named from their headers, with lineage."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_union,
    col,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    when,
)

from studylake.datasets import LINEAGE_COLUMNS, Dataset, Tables
from studylake.functions.aggregates import count_rows
from studylake.functions.columns import column
from studylake.functions.parsing import null_if_token
from studylake.operators.joins import lookup, with_group_totals
from studylake.operators.reshape import union_labelled, zero_fill_counts
from studylake.sources.csv_splits import CsvFiles
from studylake.sources.raw_folder import extract_dataset_name

# Exceeding this many column names across all headers indicates that some files have no header row.
MAX_COLUMNS = 10_000


def extract_ingestion_date(source_file: Column) -> Column:
    """Extract the value of the innermost `ingestion_date=` partition directory, or null if there is none."""
    partition_pattern = r"(?s)\A(?:.*/)?ingestion_date=([^/]*)/"
    return when(
        source_file.rlike(partition_pattern),
        regexp_extract(source_file, partition_pattern, 1),
    )


def with_ingestion_timestamp(records: DataFrame, run_time: str) -> DataFrame:
    """Add `ingested_at_utc`. The timestamp is passed in so that every table in a run gets the same value."""
    return records.withColumn("ingested_at_utc", lit(run_time))


def map_column_names(dataset: Dataset, header_names: Sequence[str]) -> dict[str, str]:
    """Map header names to Bronze column names, with declared columns first.

    Spark column names are case-insensitive, and a leading underscore is reserved for this library's
    internal columns. Undeclared columns that could collide are prefixed so that they are not lost.
    """
    mapping = {
        name: name
        for name in dataset.columns
        if name in header_names or name not in dataset.optional
    }
    used_names = {*dataset.columns, *LINEAGE_COLUMNS}
    for name in header_names:
        if name not in mapping:
            candidate = name
            while candidate.lower() in used_names or candidate.startswith("_"):
                candidate = f"delivered_{candidate}"
            used_names.add(candidate.lower())
            mapping[name] = candidate
    return mapping


def landed_records(files: CsvFiles, dataset: Dataset, run_time: str) -> DataFrame:
    """Return a dataset's Bronze records, with one string column per header name plus lineage columns."""
    if len(files.names) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_COLUMNS} columns; do some files lack a header?"
        )
    mapping = map_column_names(dataset, files.names)
    records = files.records(
        ingestion_date=extract_ingestion_date(col("source_file")),
        indexes=array(
            *(array_position("columns", name).cast("int") - 1 for name in mapping)
        ),
    )
    values = [
        null_if_token(get("fields", col("indexes")[i])).alias(name)
        for i, name in enumerate(mapping.values())
    ]
    return with_ingestion_timestamp(records, run_time).select(*values, *LINEAGE_COLUMNS)


def detect_schema_drift(files: CsvFiles) -> DataFrame:
    """Compare each file's header with that of its dataset's first file, and count non-null values.

    Each column is classified as `missing`, `added`, `moved` (to another position) or `same`.
    """
    headers = files.headers.withColumn(
        "dataset", extract_dataset_name(col("source_file"))
    )
    headers = with_group_totals(
        headers, ["dataset"], min_by("columns", "source_file").alias("baseline")
    )
    name = col("column_name")
    position = array_position("columns", name)
    baseline_position = array_position("baseline", name)
    drift = (
        when(position == 0, "missing")
        .when(baseline_position == 0, "added")
        .when(position != baseline_position, "moved")
    )
    column_drift = headers.withColumn(
        "column_name", explode(array_union("columns", "baseline"))
    ).select(
        "dataset",
        "source_file",
        name,
        when(position > 0, position.cast("int")).alias("header_position"),
        drift.otherwise("same").alias("drift"),
    )
    non_null_counts = (
        files.records()
        .select("source_file", posexplode("fields").alias("index", "value"))
        .groupBy("source_file", (col("index") + 1).alias("header_position"))
        .agg(count(null_if_token(col("value"))).alias("filled_values"))
    )
    return zero_fill_counts(
        lookup(column_drift, non_null_counts, ["source_file", "header_position"]),
        ["filled_values"],
    )


def text_length(column_names: Iterable[str]) -> Column:
    """Return the total length in code points of a row's string columns, counting nulls as 0."""
    return length(concat_ws("", *map(column, column_names)))


def summarize_landed_files(bronze: Tables) -> DataFrame:
    """Return per-file control totals to reconcile with the sender's: records, non-null values and text length."""

    def summarize_table(table: DataFrame) -> DataFrame:
        data_columns = [name for name in table.columns if name not in LINEAGE_COLUMNS]
        return table.groupBy("source_file", "ingestion_date").agg(
            count_rows("records"),
            F.sum(size(array_compact(array(*map(column, data_columns))))).alias(
                "filled_values"
            ),
            F.sum(text_length(data_columns)).alias("text_length"),
        )

    return union_labelled(
        {name: summarize_table(table) for name, table in bronze.items()}, "dataset"
    )
