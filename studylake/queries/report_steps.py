"""Individual report and dashboard steps, exposed as queries for tracing a metric to its underlying counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.functions import labels, rates
from studylake.operators import reshape
from studylake.plans import dashboard, gold
from studylake.queries.inputs import load_bronze, load_silver
from studylake.queries.reports import (
    gold_data_quality_audit,
    gold_site_operational_risk,
    gold_trial_enrolment,
    gold_visit_compliance,
)


def study_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validated subjects by study ID and status, including unknown study IDs."""
    return gold.study_status_counts(load_silver(spark, data_dir)["subjects"])


def join_study_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each study's planned enrolment to its subject counts, including studies with no subjects."""
    return gold.join_study_subjects(
        load_silver(spark, data_dir)["studies"], study_status_counts(spark, data_dir)
    )


def flag_on_time_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each visit was completed on time."""
    output_columns = ["visit_id", "scheduled_date", "actual_date", "completion_status"]
    return load_silver(spark, data_dir)["visits"].select(
        *output_columns, gold.flag_on_time_visit().alias("on_time")
    )


def visit_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit counts used to compute compliance rates."""
    return gold.visit_status_counts(load_silver(spark, data_dir)["visits"])


def site_subject_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subjects by study and site, including pairs missing from the sites table."""
    return gold.aggregate_subjects_by_site(load_silver(spark, data_dir)["subjects"])


def site_visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits by study and site, including pairs missing from the sites table."""
    return gold.aggregate_visits_by_site(load_silver(spark, data_dir)["visits"])


def site_deviation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deviations by study and site, including pairs missing from the sites table."""
    return gold.aggregate_deviations_by_site(
        load_silver(spark, data_dir)["protocol_deviations"]
    )


def join_site_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site with the five counts used to compute its risk score."""
    return gold.site_activity(load_silver(spark, data_dir)).select(
        *gold.SITE_KEY, *gold.RISK_COUNTS
    )


def zero_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count protocol deviations per site, filling in 0 for sites with none."""
    sites = load_silver(spark, data_dir)["sites"].select(*gold.SITE_KEY)
    joined = sites.join(
        site_deviation_rollup(spark, data_dir), list(gold.SITE_KEY), "left"
    )
    return reshape.zero_fill_counts(joined, ["protocol_deviations"])


def safe_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's enrolment progress percentage, or null if the target is unparseable or 0."""
    sites = gold.join_site_rollups(
        load_silver(spark, data_dir)["sites"], site_subject_rollup(spark, data_dir)
    )
    progress = rates.safe_pct("enrolled_subjects", "target_enrolment").alias(
        "enrolment_progress_pct"
    )
    return sites.select("site_id", "enrolled_subjects", "target_enrolment", progress)


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's risk score and the unrounded percentages used to compute it."""
    unrounded_rates = [rate.alias(name) for name, rate in gold.risk_rates().items()]
    score = gold.compute_risk_score().alias("operational_risk_score")
    return join_site_rollups(spark, data_dir).select("site_id", *unrounded_rates, score)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the compliance report in export order."""
    return gold.sort_report(gold_visit_compliance(spark, data_dir), gold.COMPLIANCE_KEY)


def rank_sites_by_risk(
    spark: SparkSession, data_dir: str, ascending: bool = False
) -> DataFrame:
    """Return the site risk report ordered by risk score."""
    return gold.rank_sites_by_risk(
        gold_site_operational_risk(spark, data_dir), ascending
    )


def layer_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze records in each dataset."""
    return gold.count_layer_records(load_bronze(spark, data_dir), "bronze_records")


def union_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze and Silver record counts, one row per layer and dataset."""
    silver = load_silver(spark, data_dir)
    layers = {"bronze": silver.bronze, "silver": silver}
    return reshape.union_labelled(
        {name: gold.count_layer_records(layers[name], "records") for name in layers},
        "layer",
    )


def retention_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records removed by validation and the percentage retained, per dataset."""
    retention = dashboard.retention_metrics(gold_data_quality_audit(spark, data_dir))
    return retention.select("dataset", "records_removed", "silver_retention_pct")


def study_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's study selector."""
    return dashboard.study_options(load_silver(spark, data_dir)["studies"])


def filter_by_study(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Filter the dashboard's compliance rows to the selected study (all studies by default)."""
    studies = load_silver(spark, data_dir)["studies"]
    return dashboard.filter_by_study(
        gold_visit_compliance(spark, data_dir), studies, study_name
    )


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the site risk report columns shown in the dashboard's risk table."""
    return dashboard.project_report(gold_site_operational_risk(spark, data_dir), "risk")


def kpi_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum planned and enrolled subjects across all studies."""
    return gold_trial_enrolment(spark, data_dir).agg(*dashboard.kpi_enrolment())


def kpi_visits(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Count visits by status for the selected study (all studies by default)."""
    return filter_by_study(spark, data_dir, study_name).agg(*dashboard.kpi_visits())


def kpi_top_risk(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Return the maximum risk score for the selected study (all studies by default)."""
    silver = load_silver(spark, data_dir)
    site_risk = dashboard.filter_by_study(
        gold.site_operational_risk(silver), silver["studies"], study_name
    )
    return site_risk.agg(dashboard.kpi_max_risk())


def kpi_quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality rule violations across all datasets."""
    return dashboard.kpi_quality_violations(gold_data_quality_audit(spark, data_dir))


def format_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each study's enrolment KPIs for display; progress is `N/A` without a valid target."""
    return gold_trial_enrolment(spark, data_dir).select(
        "study_id",
        labels.format_count(col("enrolled_subjects")).alias("enrolled_label"),
        labels.format_percent(col("enrolment_progress_pct")).alias("progress_label"),
    )


def compliance_by_visit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compliance by visit type for each study selection."""
    silver = load_silver(spark, data_dir)
    return dashboard.compliance_by_visit_type(
        gold.visit_compliance(silver["visits"]), silver["studies"]
    )


def rank_visit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank visit types within each study selection by descending noncompliance, as on the dashboard."""
    ranked = dashboard.rank_visit_types(compliance_by_visit_type(spark, data_dir))
    sort_columns = ["selection", "noncompliance_position"]
    return ranked.select(*sort_columns, "visit_name", "noncompliance_rate_pct").orderBy(
        *sort_columns
    )


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the compliance counts to long format, one row per group and measure."""
    return reshape.unpivot_measures(
        visit_status_counts(spark, data_dir),
        gold.COMPLIANCE_KEY,
        gold.COMPLIANCE_COUNTS,
    )
