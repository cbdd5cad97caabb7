"""Structured Streaming helpers for reading ingested records, running queries and replaying stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from studylake.datasets import ARRIVAL_ORDER_COLUMNS
from studylake.session import UNSORTED_WRITE_CONF, with_session_conf, map_concurrently
from studylake.sources.files import Location
from studylake.sources.lake import Lake
from studylake.sources.scratch import Materializer, make_parquet_materializer, workspace
from studylake.sources.tables import file_stream_reader

# Batch label for the write that initialises a table before the first micro-batch.
INITIAL_BATCH_LABEL = "initial"


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of `stream_df`."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)


def read_parquet_stream(
    spark: SparkSession, folder: str | Location, schema: StructType
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, such as the directory of an append-only table."""
    return file_stream_reader(spark).schema(schema).parquet(str(folder))


def foreach_batch_writer(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    batch_handler: Callable[[DataFrame, str, Materializer], None],
) -> DataStreamWriter:
    """Return a writer that calls `batch_handler` with each micro-batch, its label and a materializer for staging results."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(lake.spark, name) as staging_dir:
            batch_handler(
                batch_df, f"{name}-{batch_id}", make_parquet_materializer(staging_dir)
            )

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(lake.checkpoint_path(name))
    )


def drain(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    tables: Sequence[DataFrame],
    build_writer: Callable[..., DataStreamWriter],
    waves: int = 3,
) -> None:
    """Replay stored records through a streaming job in `waves` rounds, restarting from the checkpoint each time.

    `build_writer` receives one stream per table, in order. Records are hash-partitioned into waves, so
    corrections can arrive before their originals, as they do in production. Use this to test a job.
    """
    spark = tables[0].sparkSession
    feeds = {f"feed-{i}": df for i, df in enumerate(tables)}
    with workspace(spark, "replay") as folder:

        def stage_feed(feed: str) -> None:
            waves_df = feeds[feed].withColumn(
                "wave", pmod(xxhash64(*ARRIVAL_ORDER_COLUMNS), waves)
            )
            with_session_conf(waves_df, UNSORTED_WRITE_CONF).write.partitionBy(
                "wave"
            ).parquet(str(folder / "held" / feed))

        map_concurrently(spark, stage_feed, feeds)
        writer = build_writer(
            *(
                read_parquet_stream(
                    spark, (folder / feed).make_folder(), feeds[feed].schema
                )
                for feed in feeds
            )
        )
        for wave in range(waves):
            for partition_dir in folder.glob(f"held/*/wave={wave}"):
                partition_dir.move_to(
                    folder / partition_dir.parent.name / f"wave-{wave}"
                )
            drain(writer)
