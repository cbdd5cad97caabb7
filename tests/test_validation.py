"""Tests for the ten validation rules and deduplication precedence."""

from datetime import date

import pytest

from studylake.datasets import DATASETS
from studylake.plans import outcomes
from studylake.plans.silver import QUARANTINE_COLUMNS, Silver
from studylake.settings import Settings
from tests.support import to_multiset, create_bronze_tables, values

SITE = {"site_id": "S", "study_id": "T"}
SUBJECT = {"subject_id": "P", **SITE}
VISIT = {
    "visit_id": "V",
    **SUBJECT,
    "scheduled_date": "2025-01-10",
    "actual_date": "2025-01-10",
}
CORRECTION = {**VISIT, "is_late_arriving": "True"}
LAB = {"subject_id": "P", "lab_status": "complete"}
NEXT_RUN = {"ingested_at_utc": "2025-02-01T00:00:00+00:00"}


def validate_records(spark, settings=Settings(), **records) -> Silver:
    return Silver(
        create_bronze_tables(
            spark, **{"sites": [SITE], "subjects": [SUBJECT], **records}
        ),
        settings,
    )


def violations(silver: Silver) -> list[tuple]:
    return values(silver.quarantine(), "dataset", "source_row", "failure_rule")


def test_valid_input_produces_empty_quarantine_with_full_schema(spark):
    quarantine_df = validate_records(
        spark, visits=[VISIT], lab_results=[LAB, LAB]
    ).quarantine()
    assert (quarantine_df.columns, quarantine_df.count()) == (
        list(QUARANTINE_COLUMNS),
        0,
    )


def test_site_deduplication_keeps_first_by_source_file_regardless_of_run(spark):
    sites = [
        {**SITE, "country": "later", "source_file": "a.csv"},
        {**SITE, **NEXT_RUN, "country": "first", "source_file": "B.csv"},
    ]
    silver = validate_records(spark, sites=sites)
    assert values(silver["sites"], "country") == ["first"]
    assert (silver["subjects"].count(), violations(silver)) == (1, [])


def test_duplicate_subject_quarantines_all_copies_and_child_records(spark):
    silver = validate_records(
        spark,
        subjects=[SUBJECT, {**SUBJECT, "site_id": None}],
        visits=[VISIT],
        lab_results=[LAB],
    )
    assert violations(silver) == [
        ("lab_results", 1, "unknown_subject_id"),
        ("subjects", 1, "duplicate_subject_id"),
        ("subjects", 2, "duplicate_subject_id"),
        ("subjects", 2, "missing_site_id"),
        ("visits", 1, "unknown_subject_id"),
    ]


def test_single_null_subject_id_is_valid_but_matches_no_foreign_key(spark):
    silver = validate_records(
        spark, subjects=[SITE], visits=[{**VISIT, "subject_id": None}]
    )
    assert silver["subjects"].count() == 1
    assert violations(silver) == [("visits", 1, "unknown_subject_id")]


def test_accepts_visits_up_to_three_days_early_or_undated(spark):
    actual_dates = ["2025-01-06", "2025-01-07", "2026-01-01", None, "2025-02-30"]
    silver = validate_records(
        spark,
        visits=[
            {**VISIT, "visit_id": str(actual_date), "actual_date": actual_date}
            for actual_date in actual_dates
        ],
    )
    assert violations(silver) == [
        ("visits", 1, "actual_date_outside_early_visit_window")
    ]


def test_lab_statuses_are_validated_after_normalization(spark):
    statuses = [" COMPLETE\n", "missing", None, "done"]
    silver = validate_records(
        spark, lab_results=[{**LAB, "lab_status": status} for status in statuses]
    )
    assert values(silver["lab_results"], "lab_status") == ["complete", "missing"]
    assert violations(silver) == [
        ("lab_results", 3, "invalid_lab_status"),
        ("lab_results", 4, "invalid_lab_status"),
    ]


@pytest.mark.parametrize(
    ("versions", "tie_break", "winner"),
    [
        ([VISIT, CORRECTION, CORRECTION], "first", 2),
        ([VISIT, CORRECTION, CORRECTION], "latest", 3),
        ([CORRECTION, {**VISIT, **NEXT_RUN}], "latest", 1),
        ([CORRECTION, {**CORRECTION, **NEXT_RUN}], "first", 2),
    ],
)
def test_visit_deduplication_prefers_corrections_then_newer_runs_and_logs_all_versions(
    spark, versions, tie_break, winner
):
    silver = validate_records(spark, Settings(tie_break=tie_break), visits=versions)
    assert values(silver["visits"], "source_row") == [winner]
    assert values(silver.quarantine(), "failure_rule") == [
        "duplicate_visit_id_superseded"
    ] * len(versions)


def test_invalid_correction_does_not_supersede_original(spark):
    silver = validate_records(spark, visits=[VISIT, {**CORRECTION, "site_id": "s"}])
    assert values(silver["visits"], "source_row") == [1]
    assert values(silver.quarantine(), "failure_rule", "is_late_arriving") == [
        ("unknown_site_id", "True")
    ]


def test_initial_load_defaults_missing_late_flag_and_preserves_undeclared_columns(
    spark,
):
    bronze = create_bronze_tables(
        spark,
        sites=[SITE],
        subjects=[SUBJECT],
        visits=[{**VISIT, "remark": " as sent "}],
    )
    visits_df = Silver(
        {**bronze, "visits": bronze["visits"].drop("is_late_arriving", "source_system")}
    )["visits"]
    assert values(visits_df, "is_late_arriving", "remark", "actual_date") == [
        (False, " as sent ", date(2025, 1, 10))
    ]


def test_predicted_outcomes_match_actual_counts(dirty_bronze):
    silver = Silver(dirty_bronze)
    actual_df = outcomes.stored_outcomes(dirty_bronze, silver, silver.quarantine())
    assert actual_df.count() == 2 * len(DATASETS) + 10
    assert to_multiset(outcomes.predict_all_outcomes(silver)) == to_multiset(actual_df)


def test_profiles_with_different_date_formats_are_validated_separately(spark):
    bronze = validate_records(
        spark, visits=[{**VISIT, "actual_date": "01/01/2025"}]
    ).bronze
    profiles = {
        "iso": Settings(),
        "local": Settings(extra_date_formats=("dd/MM/yyyy",)),
    }
    profile_outcomes = values(
        outcomes.compare_profiles(bronze, profiles), "profile", "outcome"
    )
    assert profile_outcomes == [
        ("iso", "kept"),
        ("local", "actual_date_outside_early_visit_window"),
    ]


def test_validation_is_independent_of_input_row_order(dirty_bronze):
    repartitioned_bronze = {
        name: df.repartition(5) for name, df in dirty_bronze.items()
    }
    for name in ("sites", "visits"):
        assert to_multiset(Silver(repartitioned_bronze)[name]) == to_multiset(
            Silver(dirty_bronze)[name]
        )
