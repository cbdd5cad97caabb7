"""Overwrite folders safely, using staged writes with backup and rollback.

Spark's overwrite mode deletes a folder before writing, so a failed job loses the data. Here the new
data is written to a sibling staging folder and renamed into place once complete. The previous data
is kept under `BACKUP_FOLDER`. Spark readers skip both folders because their names start with a dot.
The target is missing only between the two renames. Assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from studylake.sources.files import Location

BACKUP_FOLDER = ".studylake-replaced"
_STAGING_PREFIX = ".studylake-draft-"

INTERNAL_FOLDER_PATTERN = (
    f"{re.escape(BACKUP_FOLDER)}|{re.escape(_STAGING_PREFIX)}[0-9a-f]{{32}}"
)


@contextmanager
def replacing(target: Location) -> Iterator[Location]:
    """Yield a staging path whose contents replace `target` if the block succeeds."""
    target = target.absolute()
    target.check_replaceable()
    with _staging_folder(target.parent) as staging_path:
        yield staging_path
        _swap_with_rollback(staging_path, target, _version())


@contextmanager
def replacing_partitions(root: Location) -> Iterator[Location]:
    """Yield a staging path for a partitioned write, then overwrite only the matching partitions in `root`."""
    with _staging_folder(root) as staging_path:
        yield staging_path
        partitions = staging_path.glob("*=*")
        version = _version()
        for partition in partitions:
            (root / partition.name).check_replaceable()
        for partition in partitions:
            _swap_with_rollback(partition, root / partition.name, version)


@contextmanager
def _staging_folder(folder: Location) -> Iterator[Location]:
    staging_path = folder / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, path = staging_path.hadoop()
        fs.delete(path, True)


def _swap_with_rollback(staging_path: Location, target: Location, version: str) -> None:
    if not target.exists():
        staging_path.move_to(target)
        return
    backup_path = target.parent / BACKUP_FOLDER / version / target.name
    target.move_to(backup_path)
    try:
        staging_path.move_to(target)
    except BaseException:
        backup_path.move_to(target)
        raise


def _version() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
