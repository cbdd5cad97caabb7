"""Validation audits: record outcomes, rejection root causes, consistency checks and report lineage."""

import math
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from studylake.datasets import (
    ARRIVAL_ORDER_COLUMNS,
    DATASETS,
    LINEAGE_COLUMNS,
    SUBJECTS,
    VISITS,
    Tables,
)
from studylake.functions.aggregates import count_rows, sums
from studylake.functions.dates import nullify_implausible_date
from studylake.operators.duplicates import dedupe_keep_first, flag_duplicates
from studylake.operators.joins import lookup
from studylake.operators.reshape import union_batches, union_labelled, zero_fill_counts
from studylake.plans.gold import SITE_KEY
from studylake.plans.outcomes import KEPT
from studylake.plans.silver import (
    VALIDATED_DATASETS,
    DUPLICATE_SUBJECT,
    MISSING_SITE,
    QUARANTINE,
    UNKNOWN_SITE,
    UNKNOWN_SUBJECT,
    Checked,
    Silver,
    clean_records,
    resolve_late_visits,
)
from studylake.plans.visits import attended_on
from studylake.sources.scratch import checkpoint_table

# Maps the rule a subject failed to the root cause reported for its child records, in priority order.
_SUBJECT_CAUSES = {
    DUPLICATE_SUBJECT: "subject_repeated",
    MISSING_SITE: "subject_missing_site",
    UNKNOWN_SITE: "subject_unknown_site",
}

_CORRECTABLE_FIELDS = (
    "subject_id",
    "site_id",
    "study_id",
    "visit_name",
    "scheduled_date",
    "actual_date",
    "completion_status",
)


class _ParentComparison(NamedTuple):
    """A record's value, its parent's value, and the condition under which they conflict."""

    found: Column
    expected: Column
    conflict: Column


def _check_against_parents(
    silver: Tables,
    dataset_name: str,
    parent_fields: Mapping[str, str],
    checks: Mapping[str, _ParentComparison],
) -> DataFrame:
    """Return one row per record and failed check. Checks reference parent fields as `<parent>_<field>`."""
    records = silver[dataset_name]
    for parent, field in parent_fields.items():
        key = DATASETS[parent].key
        records = lookup(
            records,
            silver[parent].select(key, col(field).alias(f"{parent}_{field}")),
            key,
        )
    failed = [
        when(
            conflict,
            struct(
                lit(name).alias("check_name"),
                found.alias("found"),
                expected.alias("expected"),
            ),
        )
        for name, (found, expected, conflict) in checks.items()
    ]
    findings = records.select(
        col(DATASETS[dataset_name].key).alias("record_id"),
        *ARRIVAL_ORDER_COLUMNS,
        inline(array(*failed)),
    )
    return findings.filter(col("check_name").isNotNull())


def record_outcomes(silver: Tables, quarantine: DataFrame) -> DataFrame:
    """Return the table name, source record and validation outcome of each Silver and quarantine row."""

    def get_silver_outcomes(name: str) -> DataFrame:
        record_id = col(DATASETS[name].key).alias("record_id")
        return silver[name].select(
            lit(name).alias("dataset"),
            record_id,
            *ARRIVAL_ORDER_COLUMNS,
            lit(KEPT).alias("outcome"),
        )

    quarantined_id = coalesce(
        *(
            when(col("dataset") == dataset.name, col(dataset.key))
            for dataset in VALIDATED_DATASETS
        )
    )
    quarantined = quarantine.select(
        "dataset",
        quarantined_id.alias("record_id"),
        *ARRIVAL_ORDER_COLUMNS,
        col("failure_rule").alias("outcome"),
    )
    return union_labelled(
        {
            **{f"silver_{name}": get_silver_outcomes(name) for name in DATASETS},
            QUARANTINE: quarantined,
        },
        "table_name",
    )


def layer_reconciliation(silver: Silver) -> DataFrame:
    """Count the records kept, rejected and dropped as duplicates for each source file."""

    def count_per_file(records: DataFrame, count_column: str) -> DataFrame:
        return records.groupBy("source_file").agg(count_rows(count_column))

    def count_outcomes(name: str) -> DataFrame:
        if name not in silver.checked:
            layer_counts = [
                count_per_file(silver.bronze[name], "bronze_records"),
                count_per_file(silver[name], "kept_records"),
            ]
            return union_batches(layer_counts)

        checked = silver.checked[name]
        violation_count = col("faults")
        assessed = checked.records.withColumn(
            "faults", sum(rule.broken.cast("int") for rule in checked.rules)
        )
        counts = [
            count_rows("bronze_records"),
            count_if(violation_count > 0).alias("rejected_records"),
            F.sum(violation_count).alias("rule_violations"),
        ]
        if name != VISITS.name:
            return assessed.groupBy("source_file").agg(
                *counts, count_if(violation_count == 0).alias("kept_records")
            )

        assessed = checkpoint_table(
            assessed.select(
                "visit_id",
                "is_late_arriving",
                "ingested_at_utc",
                *ARRIVAL_ORDER_COLUMNS,
                violation_count,
            )
        )
        valid = assessed.filter(violation_count == 0)
        kept_counts = count_per_file(
            resolve_late_visits(valid, silver.settings), "kept_records"
        )
        duplicate_counts = count_per_file(
            flag_duplicates(valid, "visit_id", "repeated").filter("repeated"),
            "rule_violations",
        )
        return union_batches(
            [
                assessed.groupBy("source_file").agg(*counts),
                kept_counts,
                duplicate_counts,
            ]
        )

    counts = union_labelled(
        {name: count_outcomes(name) for name in DATASETS}, "dataset"
    )
    totals = counts.groupBy("dataset", "source_file").agg(
        *sums("bronze_records", "kept_records", "rejected_records", "rule_violations")
    )
    dropped = col("bronze_records") - col("kept_records") - col("rejected_records")
    return totals.select(
        *totals.columns[:-1], dropped.alias("dropped_repeats"), "rule_violations"
    )


def quarantine_root_causes(silver: Silver) -> DataFrame:
    """Return the root cause for each visit and lab result rejected for an unknown subject.

    If the id differs from a valid subject's only in case or leading/trailing spaces, suggest that subject's id.
    """
    rejected = union_batches(
        silver.checked[name]
        .only(UNKNOWN_SUBJECT)
        .violations.select("dataset", *ARRIVAL_ORDER_COLUMNS, "subject_id")
        for name in ("visits", "lab_results")
    )
    causes = [
        when(bool_or(col("failure_rule") == rule), cause)
        for rule, cause in _SUBJECT_CAUSES.items()
    ]
    subject_failures = (
        silver.checked["subjects"]
        .violations.groupBy("subject_id")
        .agg(coalesce(*causes).alias("fault"))
    )
    normalised_id = lower(trim("subject_id")).alias("folded_id")
    similar_ids = (
        silver["subjects"]
        .groupBy(normalised_id)
        .agg(F.min("subject_id").alias("similar_id"))
    )

    enriched = lookup(
        lookup(rejected, subject_failures, "subject_id").select("*", normalised_id),
        similar_ids,
        "folded_id",
    )
    root_cause = coalesce(
        when(col("subject_id").isNull(), "null_id"),
        "fault",
        when(col("similar_id").isNotNull(), "id_spelling").otherwise("never_delivered"),
    )
    suggestion = when(col("fault").isNull(), col("similar_id"))
    return enriched.select(
        *rejected.columns,
        root_cause.alias("root_cause"),
        suggestion.alias("suggested_subject_id"),
    )


def frequent_rejected_keys(silver: Silver, min_share: float = 0.015) -> DataFrame:
    """Return the unknown subject and site ids that each account for at least `min_share` of a rule's rejections.

    A frequent-items sketch finds them in one pass with bounded memory. It is sized so that each count's
    error is less than a tenth of `min_share` times the rule's rejection count.
    """
    key_by_rule = {UNKNOWN_SUBJECT: "subject_id", UNKNOWN_SITE: "site_id"}

    def get_rejected_ids(checked: Checked) -> DataFrame:
        keys = {
            rule.name: key_by_rule[rule.name]
            for rule in checked.rules
            if rule.name in key_by_rule
        }
        rejected_id = coalesce(
            *(when(col("failure_rule") == rule, col(key)) for rule, key in keys.items())
        )
        return checked.only(*keys).violations.select(
            "dataset", "failure_rule", rejected_id.alias("rejected_id")
        )

    rejections = union_batches(map(get_rejected_ids, silver.checked.values())).filter(
        col("rejected_id").isNotNull()
    )
    top_k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k", col("rejected_id"), lit(top_k), lit(20 * top_k)
    )
    return (
        rejections.groupBy("dataset", "failure_rule")
        .agg(count_rows("rule_records"), sketch.alias("frequent"))
        .select("*", inline("frequent").alias("rejected_id", "approx_records"))
        .filter(col("approx_records") >= min_share * col("rule_records"))
        .select(
            "dataset", "failure_rule", "rejected_id", "rule_records", "approx_records"
        )
    )


def hierarchy_conflicts(silver: Tables) -> DataFrame:
    """Return validated records whose study or site does not match their parent's.

    No rule rejects these, but they make reports inconsistent: a visit whose study differs from its
    site's is counted in the compliance report but not in the site risk report.
    """

    def build_mismatch_check(field: str, expected: str) -> _ParentComparison:
        return _ParentComparison(
            col(field), col(expected), ~equal_null(field, expected)
        )

    unknown_study_check = _ParentComparison(
        col("study_id"), col("studies_study_id"), col("studies_study_id").isNull()
    )
    site_study_checks = {
        "study_differs_from_site": build_mismatch_check("study_id", "sites_study_id")
    }
    checks = {
        "sites": ({"studies": "study_id"}, {"unknown_study": unknown_study_check}),
        "subjects": ({"sites": "study_id"}, site_study_checks),
        "visits": (
            {"sites": "study_id", "subjects": "site_id"},
            {
                **site_study_checks,
                "site_differs_from_subject": build_mismatch_check(
                    "site_id", "subjects_site_id"
                ),
            },
        ),
        "lab_results": (
            {"subjects": "study_id"},
            {
                "study_differs_from_subject": build_mismatch_check(
                    "study_id", "subjects_study_id"
                )
            },
        ),
        "protocol_deviations": ({"sites": "study_id"}, site_study_checks),
    }
    findings = {
        name: _check_against_parents(silver, name, *check)
        for name, check in checks.items()
    }
    return union_labelled(findings, "dataset").withColumnsRenamed(
        {"found": "found_id", "expected": "expected_id"}
    )


def chronology_conflicts(silver: Tables, as_of: date) -> DataFrame:
    """Return validated records that are dated before a prerequisite event.

    A procedure before informed consent, or a consent before site activation, is a serious finding if
    the dates are correct and a data entry error otherwise. `earliest_date` is the earliest allowed date.
    `implausible_date` flags findings based on a placeholder date or a date after `as_of`.
    """

    def build_date_check(event_date: Column, min_date_column: str) -> _ParentComparison:
        return _ParentComparison(
            event_date, col(min_date_column), event_date < col(min_date_column)
        )

    activation = {"sites": "activation_date"}
    consent = {"subjects": "consent_date"}
    checks = {
        "sites": (
            {"studies": "start_date"},
            {
                "activated_before_study_start": build_date_check(
                    col("activation_date"), "studies_start_date"
                )
            },
        ),
        "subjects": (
            activation,
            {
                "consent_before_activation": build_date_check(
                    col("consent_date"), "sites_activation_date"
                )
            },
        ),
        "visits": (
            consent,
            {
                "visit_before_consent": build_date_check(
                    attended_on(), "subjects_consent_date"
                )
            },
        ),
        "lab_results": (
            consent,
            {
                "sample_before_consent": build_date_check(
                    col("collection_date"), "subjects_consent_date"
                )
            },
        ),
    }
    findings = {
        name: _check_against_parents(silver, name, *check)
        for name, check in checks.items()
    }
    is_implausible = (
        nullify_implausible_date(col("found"), as_of).isNull()
        | nullify_implausible_date(col("expected"), as_of).isNull()
    )
    flagged = union_labelled(findings, "dataset").withColumn(
        "implausible_date", is_implausible
    )
    return flagged.withColumnsRenamed(
        {"found": "found_date", "expected": "earliest_date"}
    )


def duplicate_subject_triage(silver: Silver) -> DataFrame:
    """Return the conflicting fields and lost child record counts for each subject id rejected as a duplicate.

    Duplicates with no `conflicting_fields` are resends of the same record. Removing all but one would
    restore the subject's visits and lab results.
    """
    duplicates = (
        silver.checked["subjects"]
        .only(DUPLICATE_SUBJECT)
        .violations.filter(col("subject_id").isNotNull())
    )

    def detect_conflict(field: str) -> Column:
        is_partially_null = count(field).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(field) < F.max(field)), field)

    summary = duplicates.groupBy("subject_id").agg(
        count_rows("copies"),
        concat_ws(", ", *map(detect_conflict, SUBJECTS.columns[1:])).alias(
            "conflicting_fields"
        ),
        F.max("source_file").alias("last_source_file"),
    )
    count_columns = {"visits": "visit_records_lost", "lab_results": "lab_records_lost"}
    for child, count_column in count_columns.items():
        summary = summary.join(
            silver.bronze[child].groupBy("subject_id").agg(count_rows(count_column)),
            "subject_id",
            "left",
        )
    return zero_fill_counts(summary, count_columns.values())


def site_risk_lineage(silver: Tables) -> DataFrame:
    """Return the source files, batches and runs that contribute to each row of the site risk report."""
    lineage_keys = [
        *SITE_KEY,
        "dataset",
        "source_file",
        "ingestion_date",
        "ingested_at_utc",
    ]

    def aggregate_lineage(*names: str) -> DataFrame:
        records = union_labelled(
            {name: silver[name].select(*SITE_KEY, *LINEAGE_COLUMNS) for name in names},
            "dataset",
        )
        return records.groupBy(*lineage_keys).agg(
            count_rows("records"),
            F.min("source_row").alias("first_source_row"),
            F.max("source_row").alias("last_source_row"),
        )

    child_lineage = aggregate_lineage("subjects", "visits", "protocol_deviations")
    return aggregate_lineage("sites").union(
        lookup(child_lineage, silver["sites"].select(*SITE_KEY), SITE_KEY, "left_semi")
    )


def late_correction_changes(silver: Silver) -> DataFrame:
    """Return one row per field where an applied late correction differs from the visit's first non-late version."""

    def project_versions(
        versions: DataFrame, values_alias: str, file_alias: str, *extra_columns: str
    ) -> DataFrame:
        fields = struct(
            *(col(name).cast("string").alias(name) for name in _CORRECTABLE_FIELDS)
        )
        return versions.select(
            "visit_id",
            fields.alias(values_alias),
            col("source_file").alias(file_alias),
            *extra_columns,
        )

    is_late = col("is_late_arriving")
    # A valid correction takes precedence over every non-late version, so only corrections need to be ranked.
    corrections = resolve_late_visits(
        silver.checked["visits"].valid.filter(is_late), silver.settings
    )
    originals = clean_records(silver.bronze["visits"], VISITS, silver.settings).filter(
        ~is_late
    )
    candidates = lookup(
        project_versions(originals, "old", "original_file", "source_row"),
        project_versions(corrections, "new", "correction_file", "source_system"),
        "visit_id",
        "inner",
    )
    pairs = dedupe_keep_first(candidates, ["visit_id"], ["original_file", "source_row"])
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col("old")[name].alias("old_value"),
            col("new")[name].alias("new_value"),
        )
        for name in _CORRECTABLE_FIELDS
    ]
    fields = pairs.select(
        "visit_id",
        inline(array(*comparisons)),
        "original_file",
        "correction_file",
        "source_system",
    )
    return fields.filter(~col("old_value").eqNullSafe(col("new_value")))
