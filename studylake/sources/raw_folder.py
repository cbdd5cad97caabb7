"""Read the drop folder: every `.csv` file at any depth under `<raw>/<dataset>/`.

Spark's file listing skips names that start with `_` or `.`, so the folder is listed through Hadoop's
FileSystem API. Senders deliver a file atomically by writing it with another extension and then
renaming it. The temporary folders of in-progress Spark writes are ignored, as are this library's own
staging folders and its backups of replaced batches.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, split_part, substr

from studylake.datasets import DATASETS
from studylake.session import clone_session
from studylake.sources.csv_splits import CsvFiles
from studylake.sources.files import Location
from studylake.sources.line_archive import list_continuation_parts
from studylake.sources.replacing import INTERNAL_FOLDER_PATTERN
from studylake.sources.tables import file_stream_reader

_SCHEME_AND_HOST = re.compile("^[^/]*:(//[^/]*)?")
_HIDDEN_PATH = re.compile("/[_.]")
_UNCOMMITTED_PATH = re.compile(
    rf"/(_temporary/\d+|\.spark-staging-[0-9a-f-]{{36}}|{INTERNAL_FOLDER_PATTERN})/"
)
_LISTING_SCHEMA = pa.schema([("source_file", pa.string()), ("bytes", pa.int64())])
_MIN_SPLIT_BYTES = 4 << 20


class RawFolder:
    """A drop folder. Set `restored` if it uses the escaped names and part files written by `line_archive`."""

    def __init__(
        self, spark: SparkSession, path: str | Location, restored: bool = False
    ):
        self.spark = spark
        self.path = Location(spark, path).absolute()
        self._prefix_length = len(str(self.path))
        self._restored = restored

    def scan_datasets(self, names: Iterable[str] = tuple(DATASETS)) -> CsvFiles:
        """Scan all CSV files of the named datasets. Each dataset must have at least one file."""
        files_by_dataset = {
            name: list(self._csv_files(self.path / name)) for name in names
        }
        for name in files_by_dataset:
            if not files_by_dataset[name]:
                raise FileNotFoundError(
                    f"Dataset {name} has no CSV file under {self.path}"
                )
        return self.scan_csv_batches(
            file for files in files_by_dataset.values() for file in files
        )

    def scan_csv_batches(self, files: Iterable[Location]) -> CsvFiles:
        """Scan the given CSV files in this folder."""
        parts = {
            part: (self.source_file(file), index)
            for file in files
            for index, part in enumerate(self._parts(file))
        }
        # Spark skips hidden files, so read them under aliases defined in a ViewFs mount table.
        mount_table = uuid.uuid4().hex
        aliases = {
            part: f"/{index}.csv"
            for index, part in enumerate(parts)
            if part.name.startswith(("_", "."))
        }
        mount_options = {
            f"fs.viewfs.mounttable.{mount_table}.link.{alias}": part.uri
            for part, alias in aliases.items()
        }
        mounted_paths = {
            part: Location(self.spark, f"viewfs://{mount_table}{alias}")
            for part, alias in aliases.items()
        }
        paths = {
            mounted_paths.get(part, part): part_info
            for part, part_info in parts.items()
        }

        reader = self._splitting_alike(sum(part.size() for part in parts)).read.options(
            **mount_options
        )
        lines_df = reader.text(
            [path.literal for path in paths], lineSep="\n", recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("start"),
            make_valid_utf8("value").alias("text"),
        )
        part_info_by_path = {
            _SCHEME_AND_HOST.sub("", str(path)): part_info
            for path, part_info in paths.items()
        }
        return CsvFiles(
            lines_df,
            lambda uri: part_info_by_path[unquote(_SCHEME_AND_HOST.sub("", uri))],
        )

    def source_file(self, file: Location) -> str:
        """Return a file's relative path, starting with this folder's name."""
        relative_path = str(file).split("/", str(self.path).count("/"))[-1]
        return unquote(relative_path) if self._restored else relative_path

    def list_files(self) -> DataFrame:
        """List the `dataset`, `source_file` and size in `bytes` of every CSV file, without reading its content."""
        files = list(self._csv_files(self.path))
        sizes = [sum(part.size() for part in self._parts(file)) for file in files]
        files_df = self.spark.createDataFrame(
            pa.table(
                [list(map(self.source_file, files)), sizes], schema=_LISTING_SCHEMA
            )
        )
        return files_df.select(
            extract_dataset_name(col("source_file")).alias("dataset"), "*"
        )

    def watch_files(self, journal: Location, files_per_batch: int) -> DataFrame:
        """Return a stream that emits the `path` of each CSV file once, when it arrives.

        Spark's file source skips paths with a segment that starts with `_` or `.`. Any that are new at
        the time of this call are recorded in the `journal` folder, which the stream also reads.
        """
        hidden_paths = [
            path
            for path in map(str, self._csv_files(self.path))
            if _HIDDEN_PATH.search(path, self._prefix_length)
        ]
        journal.make_folder()
        if hidden_paths:
            journal_df = self.spark.read.schema("path string").parquet(journal.literal)
            new_paths_df = self.spark.createDataFrame(
                pa.table({"path": hidden_paths})
            ).join(journal_df, "path", "left_anti")
            if not new_paths_df.isEmpty():
                new_paths_df.write.parquet(str(journal), mode="append")

        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = file_stream_reader(self.spark, files_per_batch).option(
            "pathGlobFilter", "*.csv"
        )
        files_df = reader.load(self.path.literal, "binaryFile", schema).select("path")
        visible_df = files_df.filter(
            ~substr("path", lit(self._prefix_length + 1)).rlike(_HIDDEN_PATH.pattern)
        )
        return visible_df.union(
            file_stream_reader(self.spark)
            .schema("path string")
            .parquet(journal.literal)
        )

    def _csv_files(self, folder: Location) -> Iterator[Location]:
        csv_files = (file for file in folder.walk() if file.name.endswith(".csv"))
        return (
            file
            for file in csv_files
            if not _UNCOMMITTED_PATH.search(str(file), self._prefix_length)
        )

    def _parts(self, file: Location) -> list[Location]:
        return [file, *list_continuation_parts(file)] if self._restored else [file]

    def _splitting_alike(self, total_bytes: int) -> SparkSession:
        """Clone the session with a fixed split size, unaffected by executor count changes or file pruning."""
        max_partition_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        split_bytes = min(
            max_partition_bytes, max(total_bytes // parallelism + 1, _MIN_SPLIT_BYTES)
        )
        conf = {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": str(split_bytes // 32),
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.ignoreMissingFiles": "false",
            "spark.sql.files.ignoreCorruptFiles": "false",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
        }
        return clone_session(self.spark, conf)


def extract_dataset_name(source_file: Column) -> Column:
    """Extract the dataset name from a source file path."""
    return split_part(source_file, lit("/"), lit(2))
