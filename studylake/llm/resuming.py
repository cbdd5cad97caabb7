"""Checkpoint intermediate tables so that a long-running job can resume after an application failure."""

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from studylake.sources.files import Location
from studylake.sources.replacing import replacing


class CheckpointStore:
    """Named table checkpoints derived from the same Parquet `inputs`. Each is committed atomically.

    The input file names and total size are recorded on first use. Reopening the directory with
    different inputs raises an error, which prevents mixing their results.
    """

    def __init__(
        self, spark: SparkSession, path: str | Location, inputs: Sequence[str]
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        manifest_file = self._folder / "inputs.json"
        manifest = json.dumps([self._signature(source) for source in inputs])
        if not self._folder.glob("*/_SUCCESS"):
            manifest_file.write_text(manifest)
        if not manifest_file.exists() or manifest_file.read_text() != manifest:
            raise ValueError(
                f"{self._folder} holds results of other input files; choose a new folder"
            )

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the named checkpoint, calling `compute` to create it only if it is missing."""
        checkpoint_dir = self._folder / name
        if not (checkpoint_dir / "_SUCCESS").exists():
            with replacing(checkpoint_dir) as tmp_dir:
                compute().write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                ).parquet(str(tmp_dir))
            # Directory renames are not atomic on object stores, so write the success marker after the rename.
            (checkpoint_dir / "_SUCCESS").write_text("")
        return self._spark.read.parquet(checkpoint_dir.literal)

    def _signature(self, path: str) -> dict:
        table = Location(self._spark, path)
        files = "\n".join(sorted(self._spark.read.parquet(table.literal).inputFiles()))
        return {
            "table": table.name,
            "files": hashlib.sha256(files.encode()).hexdigest(),
            "bytes": table.size(),
        }
