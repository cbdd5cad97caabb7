"""Queries that replay stored data through a streaming job, with restarts, and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, LAB_RESULTS
from studylake.jobs.incremental import ARRIVAL_QUARANTINE
from studylake.plans.bronze import summarize_landed_files
from studylake.plans.outcomes import KEPT
from studylake.plans.silver import Silver
from studylake.queries.inputs import (
    read_line_archive,
    load_bronze,
    restore_raw_folder,
    load_silver,
    make_scratch_materializer,
)
from studylake.session import ROCKSDB_STATE_CONF, clone_session
from studylake.sources.lake import Lake
from studylake.sources.line_archive import move_files
from studylake.sources.raw_folder import RawFolder
from studylake.sources.scratch import new_scratch_folder
from studylake.streaming import landing, reports, validation
from studylake.streaming.runner import drain, replay


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Ingest raw files as they arrive in a watched directory in `waves` batches, and return totals per file."""
    staging_folder = restore_raw_folder(spark, data_dir)
    lake = Lake.scratch(spark)
    watched_folder = RawFolder(
        spark,
        (new_scratch_folder(spark, "drop") / staging_folder.path.name).make_folder(),
        restored=True,
    )
    files = read_line_archive(spark, data_dir).select("source_file").distinct()
    for batch_index in range(waves):
        move_files(
            files.filter(pmod(xxhash64("source_file"), waves) == batch_index),
            staging_folder.path.parent,
            watched_folder.path.parent,
        )
        drain(landing.ingest_new_files(watched_folder, lake))
    bronze_tables = {
        name.removeprefix("bronze_"): lake.scan_table(name) for name in lake.names()
    }
    return summarize_landed_files(
        {name: dataset.nothing_landed(spark) for name, dataset in DATASETS.items()}
        | bronze_tables
    )


def stream_lab_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed lab results to Silver or quarantine and return the union of both tables."""
    silver = load_silver(spark, data_dir)
    lake = Lake.scratch(spark)
    subjects = _materialize_valid_subjects(silver)
    replay(
        [silver.bronze["lab_results"]],
        lambda labs: validation.validate_lab_results(labs, subjects, lake),
    )

    output_columns = ["outcome", *LAB_RESULTS.columns, *ARRIVAL_ORDER_COLUMNS]
    valid_labs = lake.scan_table(validation.LIVE_LAB_RESULTS).withColumn(
        "outcome", lit(KEPT)
    )
    quarantined_labs = lake.scan_table(ARRIVAL_QUARANTINE).withColumns(
        {
            "outcome": col("failure_rule"),
            "collection_date": col("collection_date").cast("date"),
        }
    )
    return valid_labs.select(*output_columns).union(
        quarantined_labs.select(*output_columns)
    )


def stream_visit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current version of each visit from a stream of original records and corrections."""
    silver = load_silver(spark, data_dir)
    lake = Lake.scratch(spark)
    subjects = _materialize_valid_subjects(silver)
    sites = silver.bronze["sites"]
    replay(
        [silver.bronze["visits"]],
        lambda visits: validation.track_current_visits(visits, subjects, sites, lake),
    )
    return lake.scan_table(validation.LIVE_VISITS)


def stream_trial_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update study enrolment from a stream of subjects, retracting any that are redelivered."""
    silver = load_silver(spark, data_dir)
    lake = Lake.scratch(spark)
    studies = silver["studies"]
    sites = silver.bronze["sites"]
    replay(
        [silver.bronze["subjects"]],
        lambda subjects: reports.track_enrolment(subjects, studies, sites, lake),
    )
    return lake.scan_table(reports.LIVE_ENROLMENT)


def stream_site_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update site risk scores from streams of visits and protocol deviations."""
    silver = load_silver(spark, data_dir)
    lake = Lake.scratch(spark)
    subjects = _materialize_valid_subjects(silver)
    sites = make_scratch_materializer(spark)(silver["sites"])
    replay(
        [silver.bronze["visits"], silver.bronze["protocol_deviations"]],
        lambda visits, deviations: reports.track_site_risk(
            visits, deviations, subjects, sites, lake
        ),
    )
    return lake.scan_table(reports.LIVE_SITE_RISK).drop("screen_failed_subjects")


def stream_weekly_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed protocol deviations per site and week, including late-arriving records."""
    changelog_checkpoint_conf = {
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
    }
    bronze = load_bronze(
        clone_session(spark, ROCKSDB_STATE_CONF | changelog_checkpoint_conf), data_dir
    )
    lake = Lake.scratch(spark)
    deviations = bronze["protocol_deviations"]
    sites = bronze["sites"]
    replay(
        [deviations],
        lambda stream: reports.count_weekly_deviations(stream, sites, lake),
    )
    return lake.scan_table(reports.LIVE_WEEKLY_DEVIATIONS)


def _materialize_valid_subjects(silver: Silver) -> DataFrame:
    """Materialize the validated subjects to avoid revalidating them in every micro-batch."""
    subjects = silver["subjects"].select(
        "subject_id", "study_id", "site_id", "subject_status"
    )
    return make_scratch_materializer(subjects.sparkSession)(subjects)
