"""Individual ingestion and storage steps, exposed as queries for debugging a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, size

from studylake.datasets import ARRIVAL_ORDER_COLUMNS
from studylake.functions.aggregates import count_rows
from studylake.jobs import inventory, refresh
from studylake.operators import ordered, reshape
from studylake.plans import bronze, gold
from studylake.queries.inputs import load_bronze, restore_raw_folder, load_silver
from studylake.queries.reports import gold_trial_enrolment, gold_visit_compliance
from studylake.sources import csv_exports, tables
from studylake.sources.lake import Lake
from studylake.sources.raw_folder import extract_dataset_name
from studylake.sources.scratch import new_scratch_folder


def scan_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw CSV field with its column name, before null tokens are converted to null."""
    records = (
        restore_raw_folder(spark, data_dir)
        .scan_datasets()
        .records(dataset=extract_dataset_name(col("source_file")))
    )
    fields = inline(arrays_zip(F.slice("columns", 1, size("fields")), "fields")).alias(
        "column_name", "raw_value"
    )
    return records.select("dataset", *ARRIVAL_ORDER_COLUMNS, fields).fillna(
        "", subset=["raw_value"]
    )


def stamp_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CSV file in the landing directory with its `source_file` value and size."""
    return restore_raw_folder(spark, data_dir).list_files()


def extract_ingestion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the batch date from the path of each ingested file."""
    paths = {
        name: table.select("source_file")
        for name, table in load_bronze(spark, data_dir).items()
    }
    files = (
        reshape.union_labelled(paths, "dataset")
        .groupBy("dataset", "source_file")
        .agg(count_rows("records"))
    )
    return files.withColumn(
        "ingestion_date", bronze.extract_ingestion_date(col("source_file"))
    )


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set every visit's ingestion timestamp to the same current time, as a full refresh would."""
    return bronze.with_ingestion_timestamp(
        load_bronze(spark, data_dir)["visits"], refresh.utc_now()
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all Bronze tables by column name, for tracing an ID across datasets."""
    return reshape.union_labelled(load_bronze(spark, data_dir), "dataset")


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return the first `n` completed visits in arrival order, as selected for a correction batch."""
    completed_visits = load_bronze(spark, data_dir)["visits"].filter(
        col("completion_status") == "completed"
    )
    return ordered.first_n_rows(
        completed_visits, n, ARRIVAL_ORDER_COLUMNS, "arrival_position"
    )


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated lab results as Snappy-compressed Parquet and read them back."""
    return tables.sink_parquet(
        load_silver(spark, data_dir)["lab_results"],
        new_scratch_folder(spark, "lab-results"),
    )


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated subjects to a named table and return it."""
    return Lake.scratch(spark).sink_table(
        "silver_subjects", load_silver(spark, data_dir)["subjects"]
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Bronze deviations and read them back by table name through a new catalog database."""
    lake = Lake.scratch(spark)
    lake.sink_table(
        "bronze_protocol_deviations",
        load_bronze(spark, data_dir)["protocol_deviations"],
    )
    return Lake(spark, lake.root, f"{lake.database}_reopened").scan_table(
        "bronze_protocol_deviations"
    )


def refresh_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch lake's Bronze layer with the ingested tables and return its table inventory."""
    lake = Lake.scratch(spark)
    refresh.store_bronze(load_bronze(spark, data_dir, undeclared=True), lake)
    return inventory.table_inventory(lake)


def sink_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the compliance report as CSV and return the control totals of the export."""
    exported_report = _round_trip_csv(
        gold.COMPLIANCE, gold_visit_compliance(spark, data_dir)
    )
    return gold.compute_control_totals({gold.COMPLIANCE.name: exported_report})


def scan_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enrolment report as CSV and read it back."""
    return _round_trip_csv(gold.ENROLMENT, gold_trial_enrolment(spark, data_dir))


def _round_trip_csv(report: gold.Report, df: DataFrame) -> DataFrame:
    output_dir = new_scratch_folder(df.sparkSession, "export")
    csv_exports.sink_report_csv(report.sort(df), output_dir)
    return csv_exports.scan_report_csv(df.sparkSession, output_dir, report.schema)
