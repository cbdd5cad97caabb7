"""Operations dashboard metrics, computed for every study selector option at once.

A selection is either `All studies` or a study name, which matches every study with that name. Report
rows with an unknown study are excluded from all selections. A `studies` argument is any table with one
row per study and its name, such as the Silver studies table or the enrolment report. An `only` argument
restricts the result to a single selection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from studylake.datasets import Tables
from studylake.functions.aggregates import sums
from studylake.functions.labels import format_count, format_percent
from studylake.functions.rates import round_one_decimal_half_even, percent
from studylake.operators.joins import lookup
from studylake.operators.ordered import with_row_number
from studylake.operators.reshape import union_batches, union_labelled, unpivot_measures
from studylake.plans import gold
from studylake.plans.outcomes import quarantine_summary
from studylake.plans.silver import QUARANTINE

ALL_STUDIES = "All studies"

VISIT_TOTALS = ("total_visits", "completed_visits", "missed_visits", "overdue_visits")

_RISK_COLUMNS = (
    "site_id",
    "country",
    "region",
    "enrolled_subjects",
    "enrolment_progress_pct",
    "overdue_visits",
    "missed_visits",
    "protocol_deviations",
    "operational_risk_score",
)

# Columns displayed in each dashboard table.
VIEWS = {
    "enrolment": (
        "study_id",
        "study_name",
        "therapeutic_area",
        "phase",
        "planned_enrolment",
        *gold.ENROLMENT_COUNTS,
        "enrolment_progress_pct",
    ),
    "risk": _RISK_COLUMNS,
    "risk_chart": (*_RISK_COLUMNS, "overdue_visit_rate_pct", "deviation_rate_pct"),
    "quality": (
        "dataset",
        "bronze_records",
        "silver_records",
        "records_removed",
        "quarantine_rule_violations",
        "silver_retention_pct",
    ),
}


def project_report(
    report: DataFrame, view_name: str, *leading_columns: str
) -> DataFrame:
    """Select `leading_columns` followed by the columns in `VIEWS[view_name]`."""
    return report.select(*leading_columns, *VIEWS[view_name])


def filter_by_study(
    report: DataFrame, studies: DataFrame, study_name: str | None = None
) -> DataFrame:
    """Filter `report` to one selection, defaulting to `All studies`."""
    if study_name not in (None, ALL_STUDIES):
        studies = studies.filter(col("study_name") == study_name)
    return lookup(
        report, studies.select("study_id"), "study_id", "left_semi", match_nulls=True
    )


def _with_selections(df: DataFrame, only: str | None = None) -> DataFrame:
    """Explode each row into its `All studies` and `study_name` selections, or filter to the `only` selection."""
    if only is not None:
        filtered = df if only == ALL_STUDIES else df.filter(col("study_name") == only)
        return filtered.withColumn("selection", lit(only))
    all_studies = lit(ALL_STUDIES)
    selections = when(
        col("study_name") != all_studies, array(all_studies, "study_name")
    )
    return df.withColumn("selection", explode(selections.otherwise(array(all_studies))))


def explode_by_selection(
    report: DataFrame, studies: DataFrame, only: str | None = None
) -> DataFrame:
    """Return each row of `report` once per `selection` it belongs to (at most two)."""
    study_names = studies.select("study_id", "study_name")
    return _with_selections(
        lookup(report, study_names, "study_id", "inner", match_nulls=True), only
    ).drop("study_name")


def study_options(studies: DataFrame) -> DataFrame:
    """Return the selector options with their `option_position`: `All studies`, then the sorted study names."""
    options = _with_selections(studies).select("selection").distinct()
    return with_row_number(
        options, "option_position", [col("selection") != ALL_STUDIES, "selection"]
    )


def study_overview(enrolment: DataFrame, only: str | None = None) -> DataFrame:
    """Return the enrolment table for each selector option."""
    overview = lookup(
        _with_selections(enrolment, only), study_options(enrolment), "selection"
    )
    return project_report(overview, "enrolment", "selection", "option_position")


def kpi_enrolment() -> list[Column]:
    """Return enrolment aggregates: total planned, total enrolled and percent enrolled (0 if none are planned)."""
    planned, enrolled = (
        zeroifnull(F.sum(name)) for name in ("planned_enrolment", "enrolled_subjects")
    )
    return [
        planned.alias("total_planned"),
        enrolled.alias("total_enrolled"),
        zeroifnull(percent(enrolled, planned)).alias("enrolment_pct"),
    ]


def kpi_visits() -> list[Column]:
    """Return compliance aggregates: visit counts by status and percent completed (0 if there are no visits)."""
    completion = zeroifnull(percent(F.sum("completed_visits"), F.sum("total_visits")))
    totals = sums("total_visits", "completed_visits", "overdue_visits", "missed_visits")
    return [*totals, completion.alias("completion_pct")]


def kpi_max_risk() -> Column:
    """Return an aggregate for the maximum site risk score (0 if there are no sites)."""
    return zeroifnull(F.max("operational_risk_score")).alias("top_risk_score")


def kpi_quality_violations(audit: DataFrame) -> DataFrame:
    """Return one row with the total rule violations. The audit has no study dimension, so no selection applies."""
    return audit.agg(
        zeroifnull(F.sum("quarantine_rule_violations")).alias("quality_violations")
    )


def kpis(reports: Tables, study_name: str | None = None) -> DataFrame:
    """Compute the KPIs for every selection, or only for `study_name` if given."""
    enrolment = reports[gold.ENROLMENT.name]
    measures = union_batches(
        [
            enrolment.select("study_id", "planned_enrolment", "enrolled_subjects"),
            reports[gold.COMPLIANCE.name].select("study_id", *VISIT_TOTALS),
            reports[gold.SITE_RISK.name].select("study_id", "operational_risk_score"),
        ]
    )
    per_study = measures.groupBy("study_id").agg(
        *sums("planned_enrolment", "enrolled_subjects", *VISIT_TOTALS),
        F.max("operational_risk_score").alias("operational_risk_score"),
    )
    default_selection = enrolment.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_STUDIES).alias("selection")
    )
    selected = union_batches(
        [explode_by_selection(per_study, enrolment), default_selection]
    )
    if study_name is not None:
        selected = selected.filter(col("selection") == study_name)
    metrics = selected.groupBy("selection").agg(
        *kpi_enrolment(), *kpi_visits(), kpi_max_risk()
    )
    return metrics.withColumn(
        "quality_violations",
        kpi_quality_violations(reports[gold.QUALITY_AUDIT.name]).scalar(),
    )


def format_kpi_cards(metrics: DataFrame) -> DataFrame:
    """Format each row of `kpis` as display text for the five KPI cards."""

    def format_total(name: str) -> Column:
        return format_count(col(name))

    def build_card(title: str, value: Column, *detail_parts: Column) -> Column:
        detail_label = (
            concat(*detail_parts) if detail_parts else lit(None).cast("string")
        )
        return struct(
            lit(title).alias("card"),
            value.alias("value_label"),
            detail_label.alias("detail_label"),
        )

    enrolment = format_percent(col("enrolment_pct"))
    completion = format_percent(col("completion_pct"))
    cards = array(
        build_card(
            "Enrolled subjects",
            format_total("total_enrolled"),
            enrolment,
            lit(" of plan"),
        ),
        build_card(
            "Visit completion",
            completion,
            format_total("completed_visits"),
            lit(" of "),
            format_total("total_visits"),
        ),
        build_card("Overdue visits", format_total("overdue_visits")),
        build_card("Missed visits", format_total("missed_visits")),
        build_card("Quality violations", format_total("quality_violations")),
    )
    return metrics.select("selection", inline(cards))


def site_risk_ranking(
    site_risk: DataFrame, studies: DataFrame, only: str | None = None
) -> DataFrame:
    """Return the sites in each selection with their `risk_position`, highest risk first."""
    selected = project_report(
        explode_by_selection(site_risk, studies, only), "risk", "selection"
    )
    ranked = with_row_number(
        selected, "risk_position", gold.risk_sort_order(), ["selection"]
    )
    return project_report(ranked, "risk", "selection", "risk_position")


def risk_chart(
    site_risk: DataFrame, studies: DataFrame, only: str | None = None
) -> DataFrame:
    """Return each selection's sites with their score's component rates and `chart_position`, lowest risk first."""
    selected = project_report(
        explode_by_selection(site_risk, studies, only), "risk_chart", "selection"
    )
    order = ["operational_risk_score", asc_nulls_last("site_id")]
    return with_row_number(selected, "chart_position", order, ["selection"])


def compliance_by_visit_type(
    compliance: DataFrame, studies: DataFrame, only: str | None = None
) -> DataFrame:
    """Sum visit counts by selection and visit name, and compute unrounded rates from the totals."""
    named_visits = compliance.filter(col("visit_name").isNotNull())
    per_study = named_visits.groupBy("study_id", "visit_name").agg(*sums(*VISIT_TOTALS))
    totals = (
        explode_by_selection(per_study, studies, only)
        .groupBy("selection", "visit_name")
        .agg(*sums(*VISIT_TOTALS))
    )
    return gold.with_compliance_rates(totals, percent)


def rank_visit_types(summary: DataFrame) -> DataFrame:
    """Add each visit type's `noncompliance_position` within its selection, highest noncompliance rate first."""
    order = [desc("noncompliance_rate_pct"), "visit_name"]
    return with_row_number(summary, "noncompliance_position", order, ["selection"])


def ranked_visit_types(
    compliance: DataFrame, studies: DataFrame, only: str | None = None
) -> DataFrame:
    """Return `compliance_by_visit_type` ranked by `rank_visit_types`."""
    return rank_visit_types(compliance_by_visit_type(compliance, studies, only))


def retention_metrics(audit: DataFrame) -> DataFrame:
    """Return the audit with the number of records removed by validation and the retention rate, rounded half to even."""
    retention = {
        "records_removed": col("bronze_records") - col("silver_records"),
        "silver_retention_pct": round_one_decimal_half_even(
            percent("silver_records", "bronze_records")
        ),
    }
    return project_report(audit.withColumns(retention), "quality")


def build_chart_series(visit_types: DataFrame, audit: DataFrame) -> DataFrame:
    """Unpivot the visit status and layer size chart data to one row per category and series."""
    id_columns = ["selection", "category"]
    statuses = visit_types.withColumnRenamed("visit_name", "category")
    layers = audit.withColumnRenamed("dataset", "category").withColumn(
        "selection", lit(ALL_STUDIES)
    )
    charts = {
        "visit_status": unpivot_measures(
            statuses,
            id_columns,
            ["completed_visits", "missed_visits", "overdue_visits"],
        ),
        "layer_records": unpivot_measures(
            layers, id_columns, ["bronze_records", "silver_records"]
        ),
    }
    return union_labelled(charts, "chart")


# View name -> (builder function, stored input tables, whether it supports the study selection).
STORED_VIEWS = {
    "dashboard_study_overview": (study_overview, [gold.ENROLMENT.name], True),
    "dashboard_site_risk_ranking": (
        site_risk_ranking,
        [gold.SITE_RISK.name, gold.ENROLMENT.name],
        True,
    ),
    "risk_chart": (risk_chart, [gold.SITE_RISK.name, gold.ENROLMENT.name], True),
    "dashboard_visit_type_compliance": (
        ranked_visit_types,
        [gold.COMPLIANCE.name, gold.ENROLMENT.name],
        True,
    ),
    "dashboard_quality_retention": (
        retention_metrics,
        [gold.QUALITY_AUDIT.name],
        False,
    ),
    "top_risk_sites": (gold.top_risk_sites, [gold.SITE_RISK.name], False),
    "quarantine_summary": (quarantine_summary, [QUARANTINE], False),
}


def view(name: str, tables: Tables, only: str | None = None) -> DataFrame:
    """Build one of the `STORED_VIEWS`. Views that ignore the selection are labelled `All studies`."""
    builder, table_names, supports_selection = STORED_VIEWS[name]
    inputs = [tables[table_name] for table_name in table_names]
    return (
        builder(*inputs, only)
        if supports_selection
        else builder(*inputs).select(lit(ALL_STUDIES).alias("selection"), "*")
    )


def union_views(tables: Tables, only: str | None = None) -> DataFrame:
    """Union all `STORED_VIEWS` by column name, renaming each view's position column to `row_position`."""

    def align_columns(df: DataFrame) -> DataFrame:
        position_columns = [name for name in df.columns if name.endswith("_position")]
        position = coalesce(*position_columns, lit(None).cast("long")).alias(
            "row_position"
        )
        return df.select(
            "selection", position, *df.drop("selection", *position_columns).columns
        )

    return union_labelled(
        {name: align_columns(view(name, tables, only)) for name in STORED_VIEWS},
        "view_name",
    )
