"""Working space in the folder that the cluster names in `spark.checkpoint.dir`.

Every executor can reach that folder and it outlives any of them, so nothing kept there is lost
with a machine.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from studylake.sources.files import Location
from studylake.sources.tables import sink_parquet

# Takes an intermediate result and returns the DataFrame that downstream steps should use instead.
Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="studylake-")
            )
    return Location(spark, context.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the checkpoint folder."""
    return get_checkpoint_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary folder for a job's intermediate tables, and delete it on exit."""
    folder = new_scratch_folder(spark, purpose).make_folder()
    try:
        yield folder
    finally:
        fs, path = folder.hadoop()
        fs.delete(path, True)


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def make_parquet_materializer(folder: Location) -> Materializer:
    """Return a materializer that writes results as Parquet in `folder`.

    Unlike `checkpoint_table`, this allows column pruning and gives Spark accurate size statistics, so
    a small result is broadcast without first shuffling the other side of the join.
    """
    return lambda table: sink_parquet(table, folder / uuid.uuid4().hex)


def stay_lazy(table: DataFrame) -> DataFrame:
    """Return `table` without materializing it, so downstream steps extend its query plan."""
    return table
