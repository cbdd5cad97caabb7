"""Queries for daily trial operations: enrolment, visits, labs and deviations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.datasets import SUBJECT_EXITS
from studylake.plans import enrolment, retention, sites, visits
from studylake.queries.inputs import DEFAULT_AS_OF_DATE, load_bronze, load_silver
from studylake.session import build_small_task_session
from studylake.sources.lake import Lake
from studylake.sources.tables import scan_parquet


def sites_behind_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites below their enrolment target and their share of each study's shortfall."""
    silver = load_silver(spark, data_dir)
    return enrolment.sites_behind_enrolment(silver["sites"], silver["subjects"])


def monthly_enrolment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's new and cumulative monthly enrolment with its planned enrolment."""
    silver = load_silver(spark, data_dir)
    return enrolment.monthly_enrolment_trend(silver["studies"], silver["subjects"])


def enrolment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each study's enrolment and screen failures by age band and sex, with subtotals."""
    return enrolment.enrolment_demographics(load_silver(spark, data_dir)["subjects"])


def expand_visit_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the protocol's expected visits and due dates for each validated subject."""
    return visits.expand_visit_schedule(load_silver(spark, data_dir)["subjects"])


def visit_schedule_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find visits that are missing, duplicated, rescheduled or unplanned relative to the expected schedule."""
    silver = load_silver(
        build_small_task_session(
            spark, lambda session: load_bronze(session, data_dir)["visits"]
        ),
        data_dir,
    )
    return visits.find_visit_schedule_gaps(
        visits.expand_visit_schedule(silver["subjects"]), silver["visits"], as_of
    )


def visit_follow_up_worklist(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """List each missed or overdue visit with its age and the subject's streak of noncompliant visits."""
    silver = load_silver(spark, data_dir)
    return visits.follow_up_worklist(silver["visits"], silver["subjects"], as_of)


def unreported_missed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed visits that the site did not report as a deviation within two weeks."""
    silver = load_silver(spark, data_dir)
    return visits.find_unreported_missed_visits(
        silver["visits"], silver["protocol_deviations"]
    )


def approx_visit_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of completed visit delays for each study."""
    return visits.visit_delay_quantiles(load_silver(spark, data_dir)["visits"])


def approx_subjects_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attendance sketches per study and month, and use them to estimate distinct subject counts."""
    sketches = visits.build_attendance_sketches(load_silver(spark, data_dir)["visits"])
    return visits.estimate_distinct_subjects(
        Lake.scratch(spark).sink_table("gold_attendance_sketches", sketches)
    )


def site_subject_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's subjects with their visit and lab totals."""
    silver = load_silver(spark, data_dir)
    return sites.subject_drilldown(
        silver["sites"], silver["subjects"], silver["visits"], silver["lab_results"]
    )


def lab_completeness_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, pending and missing lab results per site and test."""
    silver = load_silver(spark, data_dir)
    return sites.lab_completeness(silver["subjects"], silver["lab_results"])


def deviation_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize protocol deviations by study and category, including prevalence and open deviations."""
    return sites.deviation_categories(
        load_silver(spark, data_dir)["protocol_deviations"]
    )


def site_recruitment_status(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each site's time to first enrolment and whether recruitment has stalled or never started."""
    silver = load_silver(spark, data_dir)
    return enrolment.site_recruitment_status(silver["sites"], silver["subjects"], as_of)


def study_attendance_funnel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute the attendance rate among subjects due for each scheduled visit, per study."""
    silver = load_silver(spark, data_dir)
    return visits.attendance_funnel(silver["subjects"], silver["visits"], as_of)


def site_open_item_backlog(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Report each site's open lab results and deviations and their age, based on each item's latest record."""
    return sites.open_item_backlog(load_silver(spark, data_dir), as_of)


def subject_retention_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute each study's subject retention rate by days since consent, using `subject_exits.parquet`."""
    silver = load_silver(spark, data_dir)
    exits = scan_parquet(
        spark, data_dir, SUBJECT_EXITS.name, SUBJECT_EXITS.landed_schema
    )
    return retention.retention_curve(
        retention.build_survival_observations(
            silver["subjects"], exits, as_of, silver.settings
        )
    )


def site_data_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each site takes over 30 days to report a completed visit."""
    return sites.data_entry_lag(load_silver(spark, data_dir).checked["visits"].valid)
