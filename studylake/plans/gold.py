"""The four Gold reports: enrolment, visit compliance, site risk and the data quality audit.

Records are aggregated before being joined to their parent table. This keeps the joins one-to-one,
avoids fan-out, and lets partial aggregation absorb the skew from a very large site or study.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    length,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from studylake.datasets import DATASETS, SITES, Tables
from studylake.functions.aggregates import count_rows, count_statuses, sums
from studylake.functions.parsing import try_cast_int
from studylake.functions.rates import round_one_decimal, percent, risk_score, safe_pct
from studylake.lazy import LazyMapping
from studylake.operators.ordered import first_n_rows
from studylake.operators.reshape import union_batches, union_labelled, zero_fill_counts
from studylake.plans.outcomes import KEPT, LANDED
from studylake.settings import DEFAULTS, RiskWeights, Settings

# A record counts towards a site only if its study_id also matches the site's.
SITE_KEY = ("study_id", "site_id")

COMPLIANCE_KEY = ("study_id", "site_id", "visit_name")
COMPLIANCE_COUNTS = (
    "total_visits",
    "completed_visits",
    "missed_visits",
    "overdue_visits",
    "on_time_completed_visits",
)
ENROLMENT_COUNTS = (
    "enrolled_subjects",
    "active_subjects",
    "completed_subjects",
    "withdrawn_subjects",
    "screen_failed_subjects",
)
RISK_COUNTS = (
    "enrolled_subjects",
    "screen_failed_subjects",
    "total_visits",
    "overdue_visits",
    "protocol_deviations",
)

NONCOMPLIANT_STATUSES = ("missed", "overdue")


def is_completed() -> Column:
    """Return whether the visit was completed."""
    return col("completion_status").eqNullSafe("completed")


def is_noncompliant() -> Column:
    """Return whether the source reports the visit as missed or overdue. This is never derived from dates."""
    return col("completion_status").isin(*NONCOMPLIANT_STATUSES).eqNullSafe(True)


def visit_delay() -> Column:
    """Return the days from a visit's scheduled date to its actual date, or null if either is missing."""
    return datediff("actual_date", "scheduled_date")


def flag_on_time_visit(days: int = DEFAULTS.on_time_days) -> Column:
    """Return whether the visit was completed at most `days` after its scheduled date."""
    return is_completed() & (visit_delay() <= days).eqNullSafe(True)


def study_status_counts(subjects: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count subjects per study and status. Any subject with an id counts as enrolled, including screen failures."""
    return subjects.groupBy("study_id", *extra_keys).agg(
        count("subject_id").alias("enrolled_subjects"),
        *count_statuses(
            "subject_status",
            "subjects",
            "active",
            "completed",
            "withdrawn",
            "screen_failed",
        ),
    )


def join_study_subjects(studies: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join subject counts to studies, casting planned enrolment to int and filling missing counts with 0."""
    typed_studies = studies.select(
        "study_id",
        "study_name",
        "therapeutic_area",
        "phase",
        try_cast_int(col("planned_enrolment")).alias("planned_enrolment"),
    )
    return zero_fill_counts(
        typed_studies.join(counts, "study_id", "left"), ENROLMENT_COUNTS
    )


def with_enrolment_progress(studies: DataFrame) -> DataFrame:
    """Add each study's enrolled subjects as a percentage of its planned enrolment."""
    return studies.withColumn(
        "enrolment_progress_pct", safe_pct("enrolled_subjects", "planned_enrolment")
    )


def trial_enrolment(studies: DataFrame, subjects: DataFrame) -> DataFrame:
    """Build the enrolment report: one row per study with subject counts by status and enrolment progress."""
    return with_enrolment_progress(
        join_study_subjects(studies, study_status_counts(subjects))
    )


def visit_status_counts(
    visits: DataFrame, *extra_keys: Column, on_time_days: int = DEFAULTS.on_time_days
) -> DataFrame:
    """Count visits by status for each study, site and visit name."""
    return visits.groupBy(*COMPLIANCE_KEY, *extra_keys).agg(
        count_rows("total_visits"),
        *count_statuses(
            "completion_status", "visits", "completed", "missed", "overdue"
        ),
        count_if(flag_on_time_visit(on_time_days)).alias("on_time_completed_visits"),
    )


def with_compliance_rates(
    counts: DataFrame, rate_fn: Callable[[Column, str], Column] = safe_pct
) -> DataFrame:
    """Add the visit completion rate and the noncompliance (missed or overdue) rate."""
    return counts.withColumns(
        {
            "completion_rate_pct": rate_fn(col("completed_visits"), "total_visits"),
            "noncompliance_rate_pct": rate_fn(
                col("missed_visits") + col("overdue_visits"), "total_visits"
            ),
        }
    )


def visit_compliance(
    visits: DataFrame, on_time_days: int = DEFAULTS.on_time_days
) -> DataFrame:
    """Build the compliance report: one row per study, site and visit name, as recorded on the visits."""
    return with_compliance_rates(visit_status_counts(visits, on_time_days=on_time_days))


def aggregate_subjects_by_site(subjects: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count enrolled, screen-failed and withdrawn subjects per site."""
    return subjects.groupBy(*SITE_KEY, *extra_keys).agg(
        count_rows("enrolled_subjects"),
        *count_statuses("subject_status", "subjects", "screen_failed", "withdrawn"),
    )


def aggregate_visits_by_site(visits: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count total, overdue and missed visits per site."""
    return visits.groupBy(*SITE_KEY, *extra_keys).agg(
        count_rows("total_visits"),
        *count_statuses("completion_status", "visits", "overdue", "missed"),
    )


def aggregate_deviations_by_site(
    deviations: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Count protocol deviations per site, regardless of category or status."""
    return deviations.groupBy(*SITE_KEY, *extra_keys).agg(
        count_rows("protocol_deviations")
    )


def join_site_rollups(sites: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Left join `rollups` to sites, casting target enrolment to int and filling missing counts with 0."""
    joined = sites.select(*SITES.columns).withColumn(
        "target_enrolment", try_cast_int(col("target_enrolment"))
    )
    for rollup in rollups:
        joined = joined.join(rollup, list(SITE_KEY), "left")
    return zero_fill_counts(
        joined,
        (name for rollup in rollups for name in rollup.columns if name not in SITE_KEY),
    )


def site_activity(silver: Tables, compliance: DataFrame | None = None) -> DataFrame:
    """Return every site with the counts used in its risk score. Pass a `compliance` report to avoid scanning visits."""
    if compliance is None:
        visits = aggregate_visits_by_site(silver["visits"])
    else:
        visits = compliance.groupBy(*SITE_KEY).agg(
            *sums("total_visits", "overdue_visits", "missed_visits")
        )
    subjects = aggregate_subjects_by_site(silver["subjects"])
    deviations = aggregate_deviations_by_site(silver["protocol_deviations"])
    return join_site_rollups(silver["sites"], subjects, visits, deviations)


def risk_rates() -> dict[str, Column]:
    """Return the unrounded percentages used in the risk score, in `RiskWeights` order."""
    return {
        "overdue_visit_rate_pct": percent("overdue_visits", "total_visits"),
        "screen_failure_rate_pct": percent(
            "screen_failed_subjects", "enrolled_subjects"
        ),
        "deviation_rate_pct": percent("protocol_deviations", "total_visits"),
    }


def compute_risk_score(weights: RiskWeights = DEFAULTS.risk_weights) -> Column:
    """Compute the risk score from the `RISK_COUNTS` columns."""
    return risk_score(list(risk_rates().values()), weights)


def score_sites(
    activity: DataFrame, weights: RiskWeights, also: Sequence[str] = ()
) -> DataFrame:
    """Build risk report rows from the output of `site_activity`, appending the columns in `also`."""
    return activity.select(
        *SITE_KEY,
        "country",
        "region",
        "target_enrolment",
        "enrolled_subjects",
        safe_pct("enrolled_subjects", "target_enrolment").alias(
            "enrolment_progress_pct"
        ),
        "total_visits",
        "overdue_visits",
        "missed_visits",
        "protocol_deviations",
        *(round_one_decimal(rate).alias(name) for name, rate in risk_rates().items()),
        compute_risk_score(weights).alias("operational_risk_score"),
        *also,
    )


def site_operational_risk(
    silver: Tables, weights: RiskWeights = DEFAULTS.risk_weights
) -> DataFrame:
    """Build the risk report: one row per site, scored on overdue visits, screen failures and protocol deviations."""
    return score_sites(site_activity(silver), weights)


def risk_sort_order(score_col: str = "operational_risk_score") -> list[Column]:
    """Return the sort order shared by all risk rankings: score descending, then site id."""
    return [desc(score_col), asc_nulls_last("site_id")]


def rank_sites_by_risk(site_risk: DataFrame, ascending: bool = False) -> DataFrame:
    """Sort the risk report by score, breaking ties by site id."""
    by_score, by_site = risk_sort_order()
    return site_risk.orderBy(
        asc("operational_risk_score") if ascending else by_score, by_site
    )


def top_risk_sites(site_risk: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` highest-risk sites."""
    summary = site_risk.select(
        "site_id",
        "country",
        "operational_risk_score",
        "overdue_visit_rate_pct",
        "protocol_deviations",
    )
    return first_n_rows(summary, k, risk_sort_order(), "risk_position")


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report by `keys` in ascending order, nulls last."""
    return report.orderBy(*map(asc_nulls_last, keys))


def count_layer_records(tables: Tables, count_col: str) -> DataFrame:
    """Return one row per dataset with its row count in `count_col`."""
    return union_labelled(
        {dataset: tables[dataset].agg(count_rows(count_col)) for dataset in DATASETS},
        "dataset",
    )


def data_quality_audit(outcomes: DataFrame) -> DataFrame:
    """Build the audit report: one row per dataset with Bronze, Silver and rule violation counts.

    The three counts need not reconcile. A record can violate several rules, the selected version of a
    visit is both kept and quarantined, and duplicate studies and sites are dropped without being quarantined.
    """
    is_landed = col("outcome") == LANDED
    is_kept = col("outcome") == KEPT
    outcome_counts = outcomes.select(
        "dataset",
        when(is_landed, col("records")).alias("bronze_records"),
        when(is_kept, col("records")).alias("silver_records"),
        when(~is_landed & ~is_kept, col("records")).alias("quarantine_rule_violations"),
    )
    dataset_names = explode(lit(list(DATASETS))).alias("dataset")
    counts = union_batches(
        [
            outcome_counts,
            outcomes.sparkSession.range(1, numPartitions=1).select(dataset_names),
        ]
    )
    return counts.groupBy("dataset").agg(
        *sums("bronze_records", "silver_records", "quarantine_rule_violations")
    )


class Report(NamedTuple):
    """A published report's table name, schema and export sort order."""

    name: str
    schema: str
    sort: Callable[[DataFrame], DataFrame]


ENROLMENT = Report(
    "gold_trial_enrolment",
    """study_id string, study_name string, therapeutic_area string, phase string, planned_enrolment int,
    enrolled_subjects bigint, active_subjects bigint, completed_subjects bigint, withdrawn_subjects bigint,
    screen_failed_subjects bigint, enrolment_progress_pct double""",
    lambda report: sort_report(report, ["study_id"]),
)

COMPLIANCE = Report(
    "gold_visit_compliance",
    """study_id string, site_id string, visit_name string, total_visits bigint, completed_visits bigint,
    missed_visits bigint, overdue_visits bigint, on_time_completed_visits bigint,
    completion_rate_pct double, noncompliance_rate_pct double""",
    lambda report: sort_report(report, COMPLIANCE_KEY),
)

SITE_RISK = Report(
    "gold_site_operational_risk",
    """study_id string, site_id string, country string, region string, target_enrolment int,
    enrolled_subjects bigint, enrolment_progress_pct double, total_visits bigint, overdue_visits bigint,
    missed_visits bigint, protocol_deviations bigint, overdue_visit_rate_pct double,
    screen_failure_rate_pct double, deviation_rate_pct double, operational_risk_score double""",
    rank_sites_by_risk,
)

QUALITY_AUDIT = Report(
    "gold_data_quality_audit",
    "dataset string, bronze_records bigint, silver_records bigint, quarantine_rule_violations bigint",
    lambda report: sort_report(report, ["dataset"]),
)

REPORTS = {
    report.name: report for report in (ENROLMENT, COMPLIANCE, SITE_RISK, QUALITY_AUDIT)
}


def build_reports(
    silver: Tables,
    get_outcomes: Callable[[], DataFrame],
    settings: Settings = DEFAULTS,
    store: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Tables:
    """Return the four reports keyed by table name, each built lazily on first access.

    If `store` is given, each report is passed through it, and site risk reuses the stored compliance report.
    """

    def build_site_risk() -> DataFrame:
        return score_sites(
            site_activity(silver, reports[COMPLIANCE.name] if store else None),
            settings.risk_weights,
        )

    builders = {
        ENROLMENT.name: lambda: trial_enrolment(silver["studies"], silver["subjects"]),
        COMPLIANCE.name: lambda: visit_compliance(
            silver["visits"], settings.on_time_days
        ),
        SITE_RISK.name: build_site_risk,
        QUALITY_AUDIT.name: lambda: data_quality_audit(get_outcomes()),
    }
    reports = LazyMapping(
        builders,
        lambda name: store(name, builders[name]()) if store else builders[name](),
    )
    return reports


def compute_control_totals(reports: Tables) -> DataFrame:
    """Compute control totals per report and column, used to verify that a copy is complete.

    `control_total` is the sum of a numeric column or the total length of a string column. Sums use
    decimal arithmetic, so they do not depend on row order.
    """

    def build_column_totals(name: str, dtype: str) -> Column:
        value = nullif(length(name), lit(0)) if dtype == "string" else col(name)
        return struct(
            lit(name).alias("column_name"),
            count_rows("report_rows"),
            count(value).alias("filled_values"),
            zeroifnull(F.sum(value.cast("decimal(28, 1)")).cast("double")).alias(
                "control_total"
            ),
        )

    def summarise(report: DataFrame) -> DataFrame:
        column_totals = array(
            *(build_column_totals(name, dtype) for name, dtype in report.dtypes)
        )
        return report.agg(column_totals.alias("columns")).select(inline("columns"))

    return union_labelled(
        {name: summarise(report) for name, report in reports.items()}, "report"
    )
