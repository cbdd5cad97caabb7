"""Restore drop folders from an archive table with one row per line of each file.

Hadoop does not allow colons in file names, so colons and `%` are percent-encoded in restored names.
A file can have only one writer, so large files are restored in parts: the first under the file's
name, and the rest in a sibling folder. A `RawFolder` opened with `restored=True` reverses both.
"""

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import sha2

from studylake.sources.files import Location
from studylake.sources.scratch import workspace

ARCHIVE_SCHEMA = "source_file string, line_no bigint, line_text string"

_RENAME_BATCH_SIZE = 256


def restore_files(archive_df: DataFrame, target: Location) -> None:
    """Write each archived file to `<target>/<source_file>`, which must not exist yet.

    Lines are range-partitioned evenly across file boundaries, and each task writes one partition.
    A file's first part is renamed into place last, so the file appears atomically. `target` must be
    on the same file system as the checkpoint folder.
    """
    file_key = sha2("source_file", 256)
    lines_df = archive_df.withColumn("file_key", file_key)
    with workspace(archive_df.sparkSession, "restore") as staging_path:
        sorted_df = lines_df.repartitionByRange(
            "file_key", "line_no"
        ).sortWithinPartitions("file_key", "line_no")
        writer = (
            sorted_df.select("file_key", "line_text")
            .write.partitionBy("file_key")
            .option("maxRecordsPerFile", 0)
        )
        writer.text(str(staging_path / "files"), compression="none", lineSep="\n")

        def commit_file(row: Row) -> None:
            first_part, *remaining_parts = _sort_part_files(
                (staging_path / f"files/file_key={row.file_key}").glob("part-*")
            )
            target_file = target / _escape_file_name(row.source_file)
            for part in remaining_parts:
                part.move_to(_parts_folder(target_file) / part.name)
            first_part.move_to(target_file)

        _rename_concurrently(
            archive_df.select("source_file")
            .distinct()
            .withColumn("file_key", file_key),
            commit_file,
        )


def list_continuation_parts(file: Location) -> list[Location]:
    """List the parts of a restored file after the first, in order."""
    return _sort_part_files(_parts_folder(file).glob("part-*"))


def move_files(files_df: DataFrame, source: Location, target: Location) -> None:
    """Move each restored `source_file` in `files_df`, along with its parts, from `source` to `target`."""

    def move_file(row: Row) -> None:
        old_path, new_path = (
            folder / _escape_file_name(row.source_file) for folder in (source, target)
        )
        if _parts_folder(old_path).exists():
            _parts_folder(old_path).move_to(_parts_folder(new_path))
        old_path.move_to(new_path)

    _rename_concurrently(files_df, move_file)


def _rename_concurrently(files_df: DataFrame, rename_fn: Callable[[Row], None]) -> None:
    """Run the I/O-bound renames in a thread pool, fetching file names one partition at a time."""
    rows = files_df.toLocalIterator(prefetchPartitions=True)
    with ThreadPoolExecutor(max_workers=8) as pool:
        while batch := list(islice(rows, _RENAME_BATCH_SIZE)):
            list(pool.map(rename_fn, batch))


def _parts_folder(file: Location) -> Location:
    return file.parent / f"{file.name}%parts"


def _sort_part_files(parts: list[Location]) -> list[Location]:
    return sorted(parts, key=lambda part: int(part.name.split("-")[1]))


def _escape_file_name(source_file: str) -> str:
    path = PurePosixPath(source_file)
    if path.is_absolute() or ".." in path.parts:
        raise ValueError(f"Archived path {source_file!r} would leave the target folder")
    return re.sub("[%:]", lambda match: f"%{ord(match[0]):02X}", str(path))
