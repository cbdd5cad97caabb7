"""Queries that ingest raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, get_declared_columns
from studylake.functions.aggregates import sums
from studylake.jobs import refresh
from studylake.operators.reshape import union_batches, union_labelled
from studylake.plans import bronze, gold
from studylake.queries.inputs import restore_raw_folder
from studylake.sources.lake import Lake
from studylake.sources.line_archive import move_files
from studylake.sources.scratch import new_scratch_folder, checkpoint_table


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files into six Bronze tables and return the union of their records."""
    lake = Lake.scratch(spark)
    refresh.land(restore_raw_folder(spark, data_dir), lake)
    bronze_tables = {
        name: DATASETS[name].declared(table)
        for name, table in lake.layer("bronze").items()
    }
    lineage_columns = [*ARRIVAL_ORDER_COLUMNS, "ingestion_date", "ingested_at_utc"]
    return union_labelled(bronze_tables, "dataset").select(
        "dataset", *lineage_columns, *get_declared_columns(*DATASETS.values())
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness and each raw file's schema drift from its dataset's first file."""
    return bronze.detect_schema_drift(
        restore_raw_folder(spark, data_dir).scan_datasets()
    )


def raw_to_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, validation and reporting on the raw files and return the stored site risk report."""
    lake = Lake.scratch(spark)
    refresh.refresh(restore_raw_folder(spark, data_dir), lake)
    return lake.scan_table(gold.SITE_RISK.name)


def late_batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare compliance counts from refreshes with and without the late-arriving visit correction files."""
    raw_folder = restore_raw_folder(spark, data_dir)
    lake = Lake.scratch(spark)
    staging_dir = new_scratch_folder(spark, "late")
    headers = raw_folder.scan_datasets(["visits"]).headers
    late_files = checkpoint_table(
        headers.filter(array_contains("columns", "is_late_arriving")).select(
            "source_file"
        )
    )

    def refresh_compliance_counts(suffix: str) -> DataFrame:
        refresh.refresh(raw_folder, lake)
        return lake.scan_table(gold.COMPLIANCE.name).select(
            *gold.COMPLIANCE_KEY,
            col("total_visits").alias(f"total_{suffix}"),
            col("completed_visits").alias(f"completed_{suffix}"),
            col("on_time_completed_visits").alias(f"on_time_{suffix}"),
            (col("missed_visits") + col("overdue_visits")).alias(
                f"noncompliant_{suffix}"
            ),
        )

    move_files(late_files, raw_folder.path.parent, staging_dir)
    baseline_counts = checkpoint_table(refresh_compliance_counts("before"))
    move_files(late_files, staging_dir, raw_folder.path.parent)
    combined_counts = union_batches(
        [baseline_counts, refresh_compliance_counts("after")]
    )
    return combined_counts.groupBy(*gold.COMPLIANCE_KEY).agg(
        *sums(*combined_counts.columns[len(gold.COMPLIANCE_KEY) :])
    )
