"""Queries for site risk analysis and predictive models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.models import (
    anomalies,
    attendance,
    forecast,
    peer_groups,
    risk_weights,
    shrinkage,
)
from studylake.plans import gold, risk
from studylake.queries.inputs import load_reports, load_silver


def risk_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore and rerank all sites with alternative weights for sensitivity analysis."""
    return risk.score_weight_scenarios(gold.site_activity(load_silver(spark, data_dir)))


def site_monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly risk score over a trailing three-month window."""
    silver = load_silver(spark, data_dir)
    return risk.monthly_risk_trend(silver, weights=silver.settings.risk_weights)


def regional_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up site risk to the country, region and portfolio levels."""
    silver = load_silver(spark, data_dir)
    return risk.regional_rollup(
        gold.site_activity(silver), silver.settings.risk_weights
    )


def site_overdue_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overdue rates, shrinking those of small sites towards a prior fitted to all sites."""
    silver = load_silver(spark, data_dir)
    return shrinkage.shrink_overdue_rates(silver["sites"], silver["visits"])


def site_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four peer groups with similar risk factors."""
    return peer_groups.cluster_sites(load_reports(spark, data_dir)[gold.SITE_RISK.name])


def risk_weight_fit(
    spark: SparkSession, data_dir: str, split: date = date(2024, 7, 1)
) -> DataFrame:
    """Fit risk weights to predict later noncompliance and compare them with the current weights."""
    silver = load_silver(spark, data_dir)
    return risk_weights.fit_risk_weights(
        silver, split, current=silver.settings.risk_weights
    )


def site_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's visit, lab and deviation anomalies against its peers, including unusually good results."""
    return anomalies.detect_site_anomalies(
        anomalies.site_indicator_counts(load_silver(spark, data_dir))
    )


def visit_noncompliance_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the probability that each visit on or after `cutoff` is missed or overdue."""
    silver = load_silver(spark, data_dir)
    return attendance.predict_noncompliance(
        silver["visits"], silver["subjects"], cutoff
    )


def subject_withdrawal_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict withdrawal probability for subjects from `cutoff` onwards, based on their first two visits."""
    silver = load_silver(spark, data_dir)
    return attendance.predict_withdrawal(silver["subjects"], silver["visits"], cutoff)


def enrolment_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Forecast each study's new enrolments for the 90 days from `cutoff`."""
    silver = load_silver(spark, data_dir)
    return forecast.forecast_enrolment(
        silver["studies"], silver["sites"], silver["subjects"], cutoff
    )
