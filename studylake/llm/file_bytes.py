"""Stream raw file bytes through Spark tasks without loading whole files into memory.

Spark's binary reader loads each file as a single value. Its text reader streams and leaves bytes
unchanged, so files are read as lines and the separators are reinserted. Hadoop's PassthroughCodec
prevents the text reader from decompressing or splitting the file.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from studylake.sources.files import Location
from studylake.workers import Batches, map_batches

# Line separator for each streamed file extension: a byte that occurs frequently in that format.
_SEPARATORS = {".gz": "\0", ".warc": "\n"}


def map_files(
    spark: SparkSession,
    path: str | Location,
    func: Callable[[str, Iterator[bytes]], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Build a DataFrame by calling `func` with the URI and ordered byte chunks of each file under `path`.

    `*.gz` and `*.warc` files can be any size and have their byte order mark stripped, if present. Other
    files are read as a single chunk, which Spark limits to 2 GB. Empty files are skipped.
    """

    def process_partition(batches: Batches) -> Batches:
        slices = (
            file_slice for batch in batches for file_slice in _split_by_file(batch)
        )
        for uri, file_slices in groupby(
            slices, lambda file_slice: file_slice["file"][0].as_py()
        ):
            yield from func(uri, _chunks(file_slices))

    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(path))
    )
    for extension in _SEPARATORS:
        binary_files = binary_files.filter(
            ~col("_metadata.file_name").endswith(extension)
        )
    scans = [
        _select_chunks(binary_files, col("content"), ""),
        *(_lines(spark, path, extension) for extension in _SEPARATORS),
    ]
    return map_batches(reduce(DataFrame.union, scans), process_partition, schema)


def _lines(spark: SparkSession, path: str | Location, extension: str) -> DataFrame:
    codec_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": extension,
        # The same setting, as named in the shaded Hadoop client that ships with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
    }
    reader = spark.read.options(
        **codec_options, recursiveFileLookup=True, pathGlobFilter=f"*{extension}"
    )
    return _select_chunks(
        reader.text(str(path), lineSep=_SEPARATORS[extension]),
        col("value"),
        _SEPARATORS[extension],
    )


def _select_chunks(scan: DataFrame, chunk: Column, separator: str) -> DataFrame:
    return scan.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        lit(separator.encode()).alias("separator"),
        chunk.cast("binary").alias("piece"),
    )


def _split_by_file(batch: pa.RecordBatch) -> Batches:
    run_ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
    return (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _chunks(batches: Batches) -> Iterator[bytes]:
    """Yield one file's bytes with separators restored. A trailing separator can only be inferred from the file size."""
    separator, bytes_read = b"", 0
    for batch in batches:
        prefix = separator
        separator = batch["separator"][0].as_py()
        chunk = prefix + separator.join(batch["piece"].to_numpy(zero_copy_only=False))
        bytes_read += len(chunk)
        yield chunk
    missing_bytes = batch["size"][0].as_py() - bytes_read
    if missing_bytes in (1, 1 + len(BOM_UTF8)):
        yield separator
    elif missing_bytes not in (0, len(BOM_UTF8)):
        raise OSError(
            f"{batch['file'][0]} has {batch['size'][0]} bytes, but {bytes_read} were read; did it change?"
        )
