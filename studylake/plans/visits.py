"""Visit compliance with the protocol: expected schedules, schedule gaps and follow-up worklists."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    percentile_approx,
    posexplode,
    when,
    zeroifnull,
)

from studylake.functions.aggregates import count_rows, sums
from studylake.functions.dates import date_literal, month_start, shift_date
from studylake.functions.rates import safe_pct
from studylake.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from studylake.operators.asof import with_next_date
from studylake.operators.joins import lookup
from studylake.operators.ordered import (
    with_running_aggregates,
    running_count,
    running_max,
)
from studylake.operators.reshape import union_batches, union_labelled
from studylake.plans.gold import is_completed, is_noncompliant, visit_delay
from studylake.sources.scratch import checkpoint_table

# The protocol's visit sequence, the interval between visits, and the expected visit count per early-exit status.
VISIT_PLAN = ("Screening", "Baseline", "Week 4", "Week 8", "Week 12")
DAYS_BETWEEN_VISITS = 28
VISITS_BEFORE_EXIT = {"screen_failed": 1, "withdrawn": 3}


def attended_on() -> Column:
    """Return `actual_date` for completed visits, and null otherwise."""
    return when(is_completed(), col("actual_date"))


def expand_visit_schedule(
    subjects: DataFrame,
    plan: Sequence[str] = VISIT_PLAN,
    interval_days: int = DAYS_BETWEEN_VISITS,
    visits_before_exit: Mapping[str, int] = VISITS_BEFORE_EXIT,
) -> DataFrame:
    """Return one row per subject and expected protocol visit, due every `interval_days` from the consent date."""
    visit_limits = [
        when(col("subject_status") == status, count)
        for status, count in visits_before_exit.items()
    ]
    expected_visits = F.slice(
        lit(list(plan)), 1, coalesce(*visit_limits, lit(len(plan)))
    )
    id_columns = ["subject_id", "site_id", "study_id"]
    steps = subjects.select(
        *id_columns,
        "consent_date",
        posexplode(expected_visits).alias("plan_step", "visit_name"),
    )
    due_date = shift_date(col("consent_date"), col("plan_step") * interval_days)
    return steps.select(
        *id_columns, "plan_step", "visit_name", due_date.alias("expected_date")
    )


def find_visit_schedule_gaps(
    schedule: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Return the (subject, visit name) pairs whose recorded visits do not match the schedule.

    The `finding` is `unplanned`, `not_recorded` (if due before `as_of`), `repeated`, or
    `rescheduled`. The two inputs are unioned and grouped, which needs one shuffle and no join.
    """
    group_keys = ["subject_id", "visit_name"]
    combined = union_batches(
        [
            schedule.select(*group_keys, "expected_date", lit(True).alias("planned")),
            visits.select(*group_keys, "scheduled_date", lit(False).alias("planned")),
        ]
    )
    aggregated = combined.groupBy(*group_keys).agg(
        F.min("expected_date").alias("expected_date"),
        F.min("scheduled_date").alias("first_scheduled_date"),
        count_if(~col("planned")).alias("recorded_visits"),
        bool_or("planned").alias("planned"),
    )
    recorded_count = col("recorded_visits")
    expected_date = col("expected_date")
    finding = (
        when(~col("planned"), "unplanned")
        .when(
            (recorded_count == 0) & (expected_date < date_literal(as_of)),
            "not_recorded",
        )
        .when(recorded_count > 1, "repeated")
        .when(col("first_scheduled_date") != expected_date, "rescheduled")
    )
    return (
        aggregated.withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .drop("planned")
    )


def attendance_funnel(subjects: DataFrame, visits: DataFrame, as_of: date) -> DataFrame:
    """Count the subjects due before `as_of`, and how many of them attended, per study and plan step.

    The compliance report only covers recorded visits. Here, withdrawn subjects remain due for every
    step, so the rate shows how much of the data required by the protocol is being collected.
    """
    schedule = expand_visit_schedule(subjects, visits_before_exit={"screen_failed": 1})
    due = schedule.filter(col("expected_date") < date_literal(as_of))
    attended = (
        visits.filter(is_completed())
        .groupBy("subject_id", "visit_name")
        .agg(count_rows("times"))
    )
    return (
        due.join(attended, ["subject_id", "visit_name"], "left")
        .groupBy("study_id", "plan_step", "visit_name")
        .agg(count_rows("subjects_due"), F.count("times").alias("subjects_attended"))
        .withColumn("attendance_pct", safe_pct("subjects_attended", "subjects_due"))
    )


def follow_up_worklist(
    visits: DataFrame, subjects: DataFrame, as_of: date
) -> DataFrame:
    """Return every missed or overdue visit, with the days since it was due and the subject's attendance history.

    `failed_streak` counts consecutive missed or overdue visits up to and including this one, and
    `last_attended_date` is the subject's latest attendance among the visits scheduled before it.
    """
    output_columns = [
        "visit_id",
        "subject_id",
        "site_id",
        "visit_name",
        "scheduled_date",
        "completion_status",
    ]
    visit_history = with_running_aggregates(
        visits.select(*output_columns, attended_on().alias("attended_on")),
        ["subject_id"],
        [asc_nulls_last("scheduled_date"), asc_nulls_last("visit_id")],
        {
            "place": running_count(),
            "last_attended_date": running_max(col("attended_on")),
        },
        {"last_break": running_max(when(~is_noncompliant(), col("place")))},
    )
    noncompliant = lookup(
        visit_history.filter(is_noncompliant()),
        subjects.select("subject_id", "subject_status"),
        "subject_id",
    )
    return noncompliant.select(
        *output_columns,
        "subject_status",
        datediff(date_literal(as_of), "scheduled_date").alias("days_since_due"),
        (col("place") - zeroifnull(col("last_break"))).alias("failed_streak"),
        "last_attended_date",
    )


def find_unreported_missed_visits(
    visits: DataFrame, deviations: DataFrame, within_days: int = 14
) -> DataFrame:
    """Return missed visits whose site reported no missed-visit deviation in the following `within_days` days."""
    missed = visits.filter(
        (col("completion_status") == "missed") & col("scheduled_date").isNotNull()
    )
    missed_visit_deviations = deviations.filter(col("category") == "missed_visit")
    matched = with_next_date(
        checkpoint_table(
            missed.select("visit_id", "subject_id", "site_id", "scheduled_date")
        ),
        missed_visit_deviations,
        key="site_id",
        day="scheduled_date",
        event_day="reported_date",
        name="next_report_date",
    )
    with_report_lag = matched.withColumn(
        "days_to_report", datediff("next_report_date", "scheduled_date")
    )
    return with_report_lag.filter(
        ~(col("days_to_report") <= within_days).eqNullSafe(True)
    )


def visit_delay_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of completed visits' delay in days, per study.

    Estimates come from a mergeable quantile sketch with a rank error of about 0.05% of the study's visits.
    """
    measured = visits.filter(is_completed() & visit_delay().isNotNull())
    estimates = percentile_approx(
        visit_delay(), [percentile / 100 for percentile in percentiles], 2000
    )
    per_study = measured.groupBy("study_id").agg(
        count_rows("measured_visits"), estimates.alias("estimates")
    )
    percentile_columns = [
        col("estimates")[index].alias(f"p{percentile}_delay_days")
        for index, percentile in enumerate(percentiles)
    ]
    return per_study.select("study_id", "measured_visits", *percentile_columns)


def build_attendance_sketches(visits: DataFrame) -> DataFrame:
    """Count completed visits and build a distinct-count sketch of attending subjects, per study and month."""
    attended = visits.filter(attended_on().isNotNull())
    return attended.groupBy(
        "study_id", month_start(col("actual_date")).alias("month_start")
    ).agg(
        count_rows("completed_visits"), distinct_sketch("subject_id").alias("subjects")
    )


def estimate_distinct_subjects(sketches: DataFrame) -> DataFrame:
    """Roll up `build_attendance_sketches` output to four grains. A subject seen in several months counts once."""
    grains = {
        "study_month": ["study_id", "month_start"],
        "study": ["study_id"],
        "month": ["month_start"],
        "all": [],
    }
    aggregations = [
        *sums("completed_visits"),
        estimate_distinct_count(merge_sketches("subjects")).alias("approx_subjects"),
    ]
    return union_labelled(
        {
            grain: sketches.groupBy(*keys).agg(*aggregations)
            for grain, keys in grains.items()
        },
        "grain",
    )
