"""Enrolment reports: site shortfalls, recruitment status, monthly trends and demographics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, datediff, desc, when, zeroifnull

from studylake.functions.aggregates import count_rows, count_statuses, sums
from studylake.functions.dates import (
    date_literal,
    month_start,
    nullify_implausible_date,
    previous_month_value,
)
from studylake.functions.parsing import try_cast_int
from studylake.functions.rates import percent, safe_pct
from studylake.operators.joins import lookup, with_group_totals
from studylake.operators.ordered import (
    with_running_aggregates,
    running_count,
    running_sum,
)
from studylake.operators.reshape import subtotals
from studylake.plans.gold import SITE_KEY, join_site_rollups, aggregate_subjects_by_site


def sites_behind_enrolment(sites: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the sites below their enrolment target, ranked by descending shortfall within each study.

    `cumulative_share_pct` is the running share of the study's total shortfall, for Pareto analysis.
    """
    below_target = (
        join_site_rollups(sites, aggregate_subjects_by_site(subjects))
        .select(*SITE_KEY, "site_status", "target_enrolment", "enrolled_subjects")
        .withColumn("shortfall", col("target_enrolment") - col("enrolled_subjects"))
        .filter(col("shortfall") > 0)
    )
    ranked = with_running_aggregates(
        with_group_totals(
            below_target, ["study_id"], F.sum("shortfall").alias("study_shortfall")
        ),
        ["study_id"],
        [desc("shortfall"), asc_nulls_last("site_id")],
        {
            "study_position": running_count(),
            "shortfall_so_far": running_sum(col("shortfall")),
        },
    )
    cumulative_share = percent("shortfall_so_far", "study_shortfall")
    return ranked.select(
        *below_target.columns,
        "study_position",
        cumulative_share.alias("cumulative_share_pct"),
    )


def filter_consented_subjects(subjects: DataFrame) -> DataFrame:
    """Filter to enrolled subjects (non-null `subject_id`) with a known consent date."""
    return subjects.filter(
        col("subject_id").isNotNull() & col("consent_date").isNotNull()
    )


def site_recruitment_status(
    sites: DataFrame, subjects: DataFrame, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Return each site's days to first consent and its recruitment status on `as_of`.

    Sites with status `closed`, `on_hold` or `target_met` are not expected to recruit. Any other site with
    no consent for more than `idle_days` is `stalled`, or `never_enrolled` if it has had none since
    activation. The rest are `recruiting`, `starting_up` or `not_activated`. Placeholder and future dates
    are treated as null, and a site that cannot be classified without them is `undated`.
    """
    consent_date = nullify_implausible_date(col("consent_date"), as_of)
    activation_date = nullify_implausible_date(col("activation_date"), as_of)
    consent_stats = (
        subjects.filter(col("subject_id").isNotNull())
        .groupBy(*SITE_KEY)
        .agg(
            count_rows("enrolled"),
            F.min(consent_date).alias("first_consent"),
            F.max(consent_date).alias("last_consent"),
        )
    )
    site_status = col("site_status")
    enrolled = zeroifnull(col("enrolled"))
    target = try_cast_int(col("target_enrolment"))
    days_since_activity = datediff(
        date_literal(as_of),
        when(enrolled > 0, col("last_consent")).otherwise(activation_date),
    )
    recruitment_status = (
        when(site_status.isin("closed", "on_hold"), site_status)
        .when(target.between(1, enrolled), "target_met")
        .when((enrolled == 0) & (site_status == "pending_activation"), "not_activated")
        .when(days_since_activity.isNull(), "undated")
        .when(
            enrolled > 0,
            when(days_since_activity > idle_days, "stalled").otherwise("recruiting"),
        )
        .otherwise(
            when(days_since_activity > idle_days, "never_enrolled").otherwise(
                "starting_up"
            )
        )
    )
    return sites.join(consent_stats, list(SITE_KEY), "left").select(
        *SITE_KEY,
        site_status,
        "activation_date",
        target.alias("target_enrolment"),
        enrolled.alias("enrolled_subjects"),
        datediff("first_consent", activation_date).alias("days_to_first_consent"),
        days_since_activity.alias("days_idle"),
        recruitment_status.alias("recruitment_status"),
    )


def monthly_enrolment_trend(studies: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return new and cumulative subject counts and progress against plan for each study and month with a consent.

    The window runs over monthly aggregates rather than subjects, so its size is bounded by the number of months.
    """
    monthly = filter_consented_subjects(subjects).groupBy(
        "study_id", month_start(col("consent_date")).alias("month_start")
    )
    planned_enrolment = studies.select(
        "study_id", try_cast_int(col("planned_enrolment")).alias("planned")
    )
    month_window = Window.partitionBy("study_id").orderBy("month_start")
    cumulative = F.sum("new_subjects").over(month_window)
    return (
        monthly.agg(count_rows("new_subjects"))
        .join(planned_enrolment, "study_id")
        .select(
            "study_id",
            "month_start",
            "new_subjects",
            zeroifnull(
                previous_month_value("new_subjects", "month_start", month_window)
            ).alias("previous_month_subjects"),
            cumulative.alias("cumulative_subjects"),
            safe_pct(cumulative, "planned").alias("cumulative_progress_pct"),
        )
    )


def enrolment_demographics(subjects: DataFrame) -> DataFrame:
    """Count each study's subjects and screen failures by age band and sex, with subtotals for each and a total."""
    base_counts = subjects.groupBy("study_id", "age_band", "sex").agg(
        count_rows("subjects"),
        *count_statuses("subject_status", "subjects", "screen_failed"),
    )
    grouping_sets = {
        "age_and_sex": ["study_id", "age_band", "sex"],
        "age": ["study_id", "age_band"],
        "sex": ["study_id", "sex"],
        "total": ["study_id"],
    }
    counts = subtotals(
        base_counts,
        grouping_sets,
        "breakdown",
        sums("subjects", "screen_failed_subjects"),
    )
    totals = base_counts.groupBy("study_id").agg(
        F.sum("subjects").alias("study_subjects")
    )
    return lookup(counts, totals, "study_id", match_nulls=True).select(
        "study_id",
        "breakdown",
        "age_band",
        "sex",
        "subjects",
        "screen_failed_subjects",
        percent("subjects", "study_subjects").alias("study_share_pct"),
    )
