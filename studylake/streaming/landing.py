"""Streaming ingestion of CSV files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from studylake.datasets import DATASETS
from studylake.jobs.refresh import running_stage, utc_now
from studylake.plans.bronze import landed_records
from studylake.session import map_concurrently
from studylake.sources.files import Location
from studylake.sources.lake import Lake
from studylake.sources.raw_folder import RawFolder
from studylake.sources.scratch import Materializer
from studylake.streaming.runner import foreach_batch_writer


def ingest_new_files(
    raw_folder: RawFolder, lake: Lake, files_per_batch: int = 10_000
) -> DataStreamWriter:
    """Append each new CSV file to its `bronze_<dataset>` table, exactly once.

    A stream's schema is fixed at startup, but later files may add columns. The stream therefore carries
    only file paths, at most `files_per_batch` at a time, and each micro-batch reads its own headers.
    Paths with a segment that starts with `_` or `.` are discovered only when this function is called, so
    call it for each incremental run rather than leaving one stream running.
    """
    if any(lake.was_written_whole(f"bronze_{name}") for name in DATASETS):
        raise ValueError(
            f"{lake.root} was landed by a full refresh, whose files a stream would land again"
        )

    def process_batch(
        batch_df: DataFrame, label: str, materialize: Materializer
    ) -> None:
        run_time = utc_now()
        files_by_dataset: dict[str, list[Location]] = {}
        for file in (
            Location(raw_folder.spark, row.path) for row in batch_df.collect()
        ):
            files_by_dataset.setdefault(
                raw_folder.source_file(file).split("/")[1], []
            ).append(file)

        def append_to_bronze(name: str) -> None:
            bronze_df = landed_records(
                raw_folder.scan_csv_batches(files_by_dataset[name]),
                DATASETS[name],
                run_time,
            )
            lake.append_batch(f"bronze_{name}", label, bronze_df)

        with running_stage(lake, "land"):
            map_concurrently(
                lake.spark, append_to_bronze, files_by_dataset.keys() & DATASETS
            )

    file_stream = raw_folder.watch_files(
        lake.checkpoint_path("hidden-files"), files_per_batch
    )
    return foreach_batch_writer(file_stream, lake, "landing", process_batch)
