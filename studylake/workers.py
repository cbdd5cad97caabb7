"""Helpers for running this library's functions in Python workers on the executors."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from studylake.sources.scratch import get_checkpoint_folder

Batches = Iterator[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], output_schema: pa.Schema
) -> DataFrame:
    """Ship this library to the executors and apply `func` to each partition's Arrow record batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(output_schema))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            pending = [(resources.files(__package__), PurePosixPath(__package__))]
            for entry, entry_path in pending:
                if entry.is_dir():
                    pending.extend(
                        (child, entry_path / child.name) for child in entry.iterdir()
                    )
                elif entry_path.suffix == ".py":
                    archive.writestr(str(entry_path), entry.read_bytes())
        zip_path = (
            get_checkpoint_folder(spark) / f"{__package__}-{uuid.uuid4().hex}.zip"
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)
