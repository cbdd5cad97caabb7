"""Queries for the dashboard's cards, tables and charts."""

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs import refresh
from studylake.plans import dashboard, gold
from studylake.queries.inputs import (
    load_bronze,
    get_lake_if_current,
    load_reports,
    load_settings,
    load_silver,
    load_materialized_reports,
)
from studylake.sources.lake import Lake


def dashboard_kpis(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Compute KPIs from the four materialized reports, for every study selection or only `study_name`."""
    return dashboard.kpis(load_materialized_reports(spark, data_dir), study_name)


def dashboard_kpi_cards(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Format the five KPI cards as display text, for every study selection or only `study_name`."""
    return dashboard.format_kpi_cards(dashboard_kpis(spark, data_dir, study_name))


def dashboard_study_overview(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Return the study selector's options in order, each with its enrolment table."""
    return dashboard.study_overview(
        load_reports(spark, data_dir)[gold.ENROLMENT.name], study_name
    )


def dashboard_site_risk_ranking(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Rank sites by risk, across all studies and within each study name."""
    site_risk = load_reports(spark, data_dir)[gold.SITE_RISK.name]
    studies = load_silver(spark, data_dir)["studies"]
    return dashboard.site_risk_ranking(site_risk, studies, study_name)


def dashboard_visit_type_compliance(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Rank visit types by compliance, lowest first, for every study selection or only `study_name`."""
    compliance = load_reports(spark, data_dir)[gold.COMPLIANCE.name]
    studies = load_silver(spark, data_dir)["studies"]
    return dashboard.ranked_visit_types(compliance, studies, study_name)


def dashboard_quality_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records removed by validation and the retention rate for each dataset."""
    return dashboard.retention_metrics(
        load_reports(spark, data_dir)[gold.QUALITY_AUDIT.name]
    )


def dashboard_chart_series(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Return visit status counts and per-layer record counts in long format for multi-series charts."""
    reports = load_materialized_reports(spark, data_dir)
    compliance = reports[gold.COMPLIANCE.name]
    studies = reports[gold.ENROLMENT.name]
    visit_types = dashboard.compliance_by_visit_type(compliance, studies, study_name)
    return dashboard.build_chart_series(visit_types, reports[gold.QUALITY_AUDIT.name])


def dashboard_from_stored_reports(
    spark: SparkSession, data_dir: str, study_name: str | None = None
) -> DataFrame:
    """Build every dashboard table and chart using only the stored reports and the quarantine table."""
    lake = get_lake_if_current(spark, data_dir, "report")
    if not lake:
        bronze = load_bronze(spark, data_dir)
        settings = load_settings(spark, data_dir)
        lake = Lake.scratch(spark)
        refresh.validate(bronze, lake, settings)
        refresh.report(bronze, lake, settings)
    return dashboard.union_views(refresh.load_stored_reports(lake), study_name)
