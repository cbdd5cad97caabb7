"""Helpers for reading and writing plain Parquet, and for streaming files from folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from studylake.datasets import DATASETS, Tables
from studylake.lazy import LazyMapping
from studylake.sources.files import Location


def scan_parquet(
    spark: SparkSession, folder: str | Location, name: str, schema: str | None = None
) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`, which may be a file or a folder of files."""
    return spark.read.load(f"{folder}/{name}.parquet", "parquet", schema)


def scan_bronze_folder(
    spark: SparkSession, folder: str | Location, include_undeclared: bool = False
) -> Tables:
    """Read the six bronze datasets, each stored in `folder` as `<dataset>.parquet`.

    Uses the declared schemas to avoid schema inference. Set `include_undeclared` to read all columns.
    """
    schemas = {
        name: None if include_undeclared else dataset.landed_schema
        for name, dataset in DATASETS.items()
    }
    return LazyMapping(
        DATASETS, lambda name: scan_parquet(spark, folder, name, schemas[name])
    )


def sink_parquet(
    table: DataFrame, path: str | Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Snappy Parquet to a path that does not exist yet, and return the stored copy."""
    table.write.partitionBy(*partition_by).parquet(str(path), compression="snappy")
    return table.sparkSession.read.schema(table.schema).parquet(str(path))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that picks up files as they arrive in a folder.

    By default, Spark skips files more than a week older than the newest it has seen. Late-arriving
    files often keep their original modification time, so `maxFileAge` is effectively disabled.
    """
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
