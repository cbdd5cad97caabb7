"""Audit queries that explain validation results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.plans import audits
from studylake.queries.inputs import DEFAULT_AS_OF_DATE, load_silver


def report_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each row of the site risk report back to its source files, batches and runs."""
    return audits.site_risk_lineage(load_silver(spark, data_dir))


def quarantine_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root cause for each visit and lab result rejected for an unknown subject."""
    return audits.quarantine_root_causes(load_silver(spark, data_dir))


def approx_frequent_rejected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invalid subject and site ids that cause a large share of rejections (heavy hitters)."""
    return audits.frequent_rejected_keys(load_silver(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's records as retained, rejected or dropped as duplicates."""
    return audits.layer_reconciliation(load_silver(spark, data_dir))


def hierarchy_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validated records whose study or site conflicts with their parent record's."""
    return audits.hierarchy_conflicts(load_silver(spark, data_dir))


def late_correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff between each applied late correction and the original visit."""
    return audits.late_correction_changes(load_silver(spark, data_dir))


def chronology_audit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find visits and samples that predate consent, and consents and activations that predate their site or study."""
    return audits.chronology_conflicts(load_silver(spark, data_dir), as_of)


def repeated_subject_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate subjects as resends or conflicts, and count the child records rejected with each."""
    return audits.duplicate_subject_triage(load_silver(spark, data_dir))
