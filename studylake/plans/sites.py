"""Site drill-down reports on subjects, lab results and protocol deviations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnull,
    struct,
    when,
)

from studylake.datasets import (
    ARRIVAL_ORDER_COLUMNS,
    LAB_RESULTS,
    LINEAGE_COLUMNS,
    PROTOCOL_DEVIATIONS,
    SUBJECTS,
    Dataset,
    Tables,
)
from studylake.functions.aggregates import count_rows, count_statuses, sums
from studylake.functions.dates import date_literal, nullify_implausible_date, week_start
from studylake.functions.parsing import parse_date
from studylake.functions.rates import percent, safe_pct
from studylake.operators.duplicates import dedupe_keep_first
from studylake.operators.joins import lookup, with_group_totals
from studylake.operators.reshape import union_labelled, zero_fill_counts
from studylake.plans.gold import is_completed
from studylake.plans.visits import attended_on
from studylake.sources.scratch import checkpoint_table


def is_unresolved() -> Column:
    """Return a predicate for deviations that are open or under review."""
    return col("deviation_status").isin("open", "under_review")


def is_outstanding() -> Column:
    """Return a predicate for lab results that are pending or missing."""
    return col("lab_status").isin("pending", "missing")


def subject_drilldown(
    sites: DataFrame, subjects: DataFrame, visits: DataFrame, lab_results: DataFrame
) -> DataFrame:
    """Return one row per subject, with the site's country and the subject's visit and lab result totals."""
    visit_totals = visits.groupBy("subject_id").agg(
        count_rows("total_visits"),
        *count_statuses(
            "completion_status", "visits", "completed", "missed", "overdue"
        ),
        F.max(attended_on()).alias("last_attended_date"),
    )
    lab_totals = lab_results.groupBy("subject_id").agg(
        count_rows("total_labs"), count_if(is_outstanding()).alias("outstanding_labs")
    )
    metric_columns = [*visit_totals.columns[1:], *lab_totals.columns[1:]]
    joined = (
        lookup(
            subjects.select(*SUBJECTS.columns),
            sites.select("site_id", "country"),
            "site_id",
        )
        .join(visit_totals, "subject_id", "left")
        .join(lab_totals, "subject_id", "left")
        .select(
            "study_id",
            "site_id",
            "country",
            "subject_id",
            "subject_status",
            *metric_columns,
        )
    )
    return zero_fill_counts(
        joined, (name for name in metric_columns if name != "last_attended_date")
    )


def lab_completeness(subjects: DataFrame, lab_results: DataFrame) -> DataFrame:
    """Count lab results by status, and tested subjects with no complete result, per site and test.

    Each result is attributed to its subject's site.
    """
    count_columns = (
        "total_results",
        "complete_results",
        "pending_results",
        "missing_results",
    )
    per_subject = lab_results.groupBy("subject_id", "test_code").agg(
        count_rows("total_results"),
        *count_statuses("lab_status", "results", "complete", "pending", "missing"),
    )
    return (
        lookup(per_subject, subjects.select("subject_id", "site_id"), "subject_id")
        .groupBy("site_id", "test_code")
        .agg(
            *sums(*count_columns),
            count_rows("subjects_tested"),
            count_if(col("complete_results") == 0).alias("subjects_without_complete"),
        )
        .withColumn("completeness_pct", safe_pct("complete_results", "total_results"))
    )


def open_items(
    records: DataFrame, dataset: Dataset, is_open: Column, as_of: date
) -> DataFrame:
    """Count each site's items whose latest record matches `is_open`, and summarise their age on `as_of`.

    Lab results and deviations are resent when resolved, and Silver keeps both records, so counting
    open records would overstate the backlog. Each record with a null id counts as a separate item.
    Items without a plausible date have a null age and are counted as `undated_items`.
    """
    has_id = col(dataset.key).isNotNull()
    latest_first = [desc(name) for name in ("ingested_at_utc", *ARRIVAL_ORDER_COLUMNS)]
    items = records.withColumn(
        "_unnamed", when(~has_id, struct(*ARRIVAL_ORDER_COLUMNS))
    )
    latest = dedupe_keep_first(items, [dataset.key, "_unnamed"], latest_first)
    age = datediff(
        date_literal(as_of), nullify_implausible_date(col(dataset.dates[0]), as_of)
    )
    return (
        latest.filter(is_open)
        .groupBy("site_id")
        .agg(
            count_rows("open_items"),
            count_if(age > 30).alias("open_over_30_days"),
            F.max(age).alias("oldest_days"),
            count_if(age.isNull()).alias("undated_items"),
        )
    )


def open_item_backlog(silver: Tables, as_of: date) -> DataFrame:
    """Return each site's `open_items` for lab results and protocol deviations, labelled by dataset."""
    subject_sites = silver["subjects"].select("subject_id", "site_id")
    labs = lookup(
        LAB_RESULTS.declared(silver["lab_results"]), subject_sites, "subject_id"
    )
    backlogs = {
        "lab_results": open_items(labs, LAB_RESULTS, is_outstanding(), as_of),
        "protocol_deviations": open_items(
            silver["protocol_deviations"], PROTOCOL_DEVIATIONS, is_unresolved(), as_of
        ),
    }
    return union_labelled(backlogs, "dataset")


def deviation_categories(deviations: DataFrame) -> DataFrame:
    """Summarise deviations by study and category: status counts, reporting sites and oldest unresolved date."""
    categories = deviations.groupBy("study_id", "category").agg(
        count_rows("deviations"),
        *count_statuses(
            "deviation_status", "deviations", "open", "under_review", "closed"
        ),
        count_distinct("site_id").alias("reporting_sites"),
        F.min(when(is_unresolved(), col("reported_date"))).alias(
            "oldest_unresolved_date"
        ),
    )
    with_study_totals = with_group_totals(
        categories, ["study_id"], F.sum("deviations").alias("study_deviations")
    )
    share = percent("deviations", "study_deviations").alias("study_share_pct")
    return with_study_totals.select(
        *categories.columns[:-1], share, "oldest_unresolved_date"
    )


def weekly_deviations(deviations: DataFrame) -> DataFrame:
    """Count total and unresolved deviations per site and reporting week. Weeks start on Monday."""
    dated = deviations.filter(col("reported_date").isNotNull())
    return dated.groupBy(
        "site_id", week_start(col("reported_date")).alias("week_start")
    ).agg(
        count_rows("deviations"),
        count_if(is_unresolved()).alias("unresolved_deviations"),
    )


def data_entry_lag(valid_versions: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Summarise, per site, the lag in days between a completed visit and the batch that first reported it.

    Slow data entry hides problems from every other report. Sites with no completed visits are omitted.
    `completed_visits` counts all completed visits, and `measured_visits` those with a known lag. The lag
    is unknown for visits first reported in the initial load (the earliest batch across all sites) or in
    an undated backfill, and for visits without a plausible date.
    """
    batch_date = col("batch_date")
    versions = valid_versions.withColumn(
        "batch_date", parse_date(col("ingestion_date"))
    )
    versions = checkpoint_table(
        versions.select(
            "visit_id",
            "site_id",
            "actual_date",
            "completion_status",
            batch_date,
            *LINEAGE_COLUMNS,
        )
    )
    completed = versions.filter(is_completed()).withColumn(
        "_unnamed", when(isnull("visit_id"), struct(*ARRIVAL_ORDER_COLUMNS))
    )
    first_completed = dedupe_keep_first(
        completed,
        ["visit_id", "_unnamed"],
        ["ingested_at_utc", batch_date, *ARRIVAL_ORDER_COLUMNS],
    )
    initial_load_date = versions.agg(F.min(batch_date)).scalar()
    lag = when(
        batch_date > initial_load_date,
        datediff(batch_date, nullify_implausible_date(col("actual_date"), batch_date)),
    )
    per_site = (
        first_completed.select("site_id", lag.alias("lag"))
        .groupBy("site_id")
        .agg(
            count_rows("completed_visits"),
            count("lag").alias("measured_visits"),
            count_if(col("lag") > late_after_days).alias("late_entries"),
            F.max("lag").alias("longest_lag_days"),
        )
    )
    return per_site.withColumn(
        "late_entry_pct", safe_pct("late_entries", "measured_visits")
    )
