"""Queries and exports for raw Bronze deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, VISITS
from studylake.functions.aggregates import count_rows
from studylake.functions.parsing import parse_date
from studylake.jobs import exports
from studylake.operators.reshape import union_labelled
from studylake.plans import deliveries
from studylake.plans.bronze import text_length
from studylake.queries.inputs import load_bronze
from studylake.session import build_small_task_session
from studylake.sources import csv_exports
from studylake.sources.scratch import new_scratch_folder


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with duplicate keys within each source file."""
    return deliveries.count_duplicates_per_file(load_bronze(spark, data_dir))


def silent_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw dates, targets and flags that fail to parse and are discarded without being quarantined."""
    return deliveries.count_silent_parse_failures(load_bronze(spark, data_dir))


def data_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery date and longest delivery gap for each site and dataset."""
    return deliveries.data_freshness(load_bronze(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's null count, maximum length and approximate distinct count."""
    return deliveries.profile_columns(load_bronze(spark, data_dir))


def first_rows_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first ten records of each dataset as a CSV sample and list the sampled records."""
    samples = exports.export_samples(
        spark, load_bronze(spark, data_dir), new_scratch_folder(spark, "samples")
    )
    sampled_records = {
        name: sample.select(
            "arrival_position",
            col(DATASETS[name].key).alias("record_id"),
            "study_id",
            *ARRIVAL_ORDER_COLUMNS
        )
        for name, sample in samples.items()
    }
    return union_labelled(sampled_records, "dataset")


def derive_correction_batch(
    spark: SparkSession, data_dir: str, day: date = date(2026, 7, 14)
) -> DataFrame:
    """Write the first completed visits as a batch of late-arriving corrections dated `day`."""
    return exports.write_correction_batch(
        load_bronze(spark, data_dir)["visits"], new_scratch_folder(spark, "raw"), day
    )


def sink_dated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visits as CSV batches by ingestion date, deduplicate the latest, and return totals per batch."""
    spark = build_small_task_session(
        spark, lambda session: load_bronze(session, data_dir)["visits"]
    )
    visits = load_bronze(spark, data_dir)["visits"]
    output_dir = new_scratch_folder(spark, "visits")
    csv_exports.sink_dated_batch(
        VISITS.complete(visits).select(*VISITS.columns, "ingestion_date"), output_dir
    )
    batch_dates = visits.select("ingestion_date").distinct()
    latest_date = batch_dates.agg(F.max(parse_date(col("ingestion_date")))).first()[0]
    if latest_date:
        exports.rewrite_deduplicated_batch(visits, VISITS, output_dir, latest_date)
    return (
        csv_exports.scan_dated_batches(spark, output_dir, VISITS.columns)
        .groupBy("ingestion_date")
        .agg(
            count_rows("records"),
            count_distinct("visit_id").alias("visit_ids"),
            F.sum(text_length(VISITS.columns)).alias("text_length"),
        )
    )
