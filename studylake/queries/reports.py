"""Queries for the Gold reports and the lake's table inventory."""

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs import inventory, refresh
from studylake.plans import gold
from studylake.queries.inputs import load_bronze, load_reports, load_settings
from studylake.sources.lake import Lake


def gold_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Bronze, write and export the four reports, and return control totals for the reloaded exports."""
    bronze = load_bronze(spark, data_dir, undeclared=True)
    lake = Lake.scratch(spark)
    refresh.validate(bronze, lake, load_settings(spark, data_dir))
    refresh.report(bronze, lake, refresh.load_stored_settings(lake))
    return gold.compute_control_totals(refresh.load_exported_reports(lake))


def gold_trial_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's subject counts by status and its progress against planned enrolment."""
    return load_reports(spark, data_dir)[gold.ENROLMENT.name]


def gold_visit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed, missed, overdue and on-time visit counts per study, site and visit name."""
    return load_reports(spark, data_dir)[gold.COMPLIANCE.name]


def gold_site_operational_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's risk score, based on overdue visits, screen failures and protocol deviations."""
    return load_reports(spark, data_dir)[gold.SITE_RISK.name]


def gold_data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of ingested records, retained records and rule violations per dataset."""
    return load_reports(spark, data_dir)[gold.QUALITY_AUDIT.name]


def top_risk_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sites with the highest risk scores."""
    return gold.top_risk_sites(gold_site_operational_risk(spark, data_dir))


def query_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers as named tables and list each table with its size using ad hoc SQL."""
    lake = Lake.scratch(spark)
    refresh.store_bronze(load_bronze(spark, data_dir, undeclared=True), lake)
    refresh.refresh(
        None, lake, load_settings(spark, data_dir), stages=["validate", "report"]
    )
    return inventory.table_inventory(lake)
