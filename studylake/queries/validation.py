"""Queries for the Silver tables and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.jobs import refresh, reprocessing
from studylake.plans import audits, outcomes, repairs
from studylake.plans.silver import QUARANTINE, QUARANTINE_COLUMNS
from studylake.queries.inputs import (
    load_bronze,
    get_lake_if_current,
    load_settings,
    load_silver,
    make_scratch_materializer,
)
from studylake.settings import load_packaged_profiles, parse_profiles
from studylake.sources.files import Location
from studylake.sources.lake import Lake


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return each record's outcome, read from the seven persisted tables."""
    lake = Lake.scratch(spark)
    refresh.validate(
        load_bronze(spark, data_dir, undeclared=True),
        lake,
        load_settings(spark, data_dir),
    )
    return audits.record_outcomes(lake.layer("silver"), lake.scan_table(QUARANTINE))


def silver_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-arriving record for each study, with a parsed start date."""
    return load_silver(spark, data_dir)["studies"]


def silver_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-arriving record for each site, with a parsed date and a normalised status."""
    return load_silver(spark, data_dir)["sites"]


def silver_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects that reference a known site and have no duplicates."""
    return load_silver(spark, data_dir)["subjects"]


def silver_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked valid version of each visit, preferring late-arriving corrections."""
    return load_silver(spark, data_dir)["visits"]


def silver_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results that reference a validated subject and have a supported status."""
    return load_silver(spark, data_dir)["lab_results"]


def silver_protocol_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return protocol deviations that reference a known site."""
    return load_silver(spark, data_dir)["protocol_deviations"]


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist every rule violation with its record and failure reason, and return the quarantine table."""
    if lake := get_lake_if_current(spark, data_dir, "validate"):
        return lake.scan_table(QUARANTINE).select(*QUARANTINE_COLUMNS)
    return Lake.scratch(spark).sink_table(
        QUARANTINE, load_silver(spark, data_dir).quarantine()
    )


def quarantine_reprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair misspelt site and subject references, revalidate, and report which records are recovered to Silver."""
    bronze = load_bronze(spark, data_dir, undeclared=True)
    settings = load_settings(spark, data_dir)
    lake = Lake.scratch(spark)
    materialize = make_scratch_materializer(spark)
    repaired = reprocessing.reprocess(bronze, lake, materialize, settings)
    repair_log_df = lake.scan_table(reprocessing.REPAIR_LOG)
    return repairs.reprocessing_outcomes(repaired.original, repaired, repair_log_df)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each rule, per dataset."""
    if lake := get_lake_if_current(spark, data_dir, "validate"):
        return outcomes.quarantine_summary(lake.scan_table(QUARANTINE))
    outcome_counts_df = outcomes.predict_rule_outcomes(load_silver(spark, data_dir))
    violation_counts_df = outcome_counts_df.filter(
        ~col("outcome").isin(outcomes.LANDED, outcomes.KEPT)
    )
    return violation_counts_df.withColumnRenamed("outcome", "failure_rule")


def configured_validation(
    spark: SparkSession, data_dir: str, config: str | None = None
) -> DataFrame:
    """Compare validation outcomes across the profiles in a JSON file, defaulting to the packaged profiles."""
    profiles = (
        parse_profiles(Location(spark, config).read_text())
        if config
        else load_packaged_profiles()
    )
    return outcomes.compare_profiles(load_bronze(spark, data_dir), profiles)
