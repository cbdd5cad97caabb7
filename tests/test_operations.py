"""Tests for worklists, audits and retention curves against hand-computed results. All records are synthetic."""

from datetime import date

import pyarrow as pa
import pytest

from studylake.datasets import LINEAGE_COLUMNS, SUBJECT_EXITS
from studylake.plans import audits, enrolment, retention, sites, visits
from studylake.plans.silver import Silver
from tests.support import create_bronze_tables, values

TODAY = date(2025, 5, 5)


def records(columns: str, *rows: tuple, **defaults: str) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def create_silver_trial(spark, **tables: list[dict]) -> Silver:
    """Build the silver tables for a test trial, defaulting to sites A and B and subject P (consented 2024-03-01)."""
    default_tables = {
        "sites": records("site_id", ("A",), ("B",), study_id="T"),
        "subjects": records(
            "subject_id site_id consent_date", ("P", "A", "2024-03-01"), study_id="T"
        ),
    }
    return Silver(create_bronze_tables(spark, **{**default_tables, **tables}))


def test_data_entry_lag_excludes_only_unmeasurable_visits(spark):
    visit_records = records(
        "visit_id site_id actual_date ingestion_date ingested_at_utc",
        ("initial load", "A", "2023-01-01", "2024-01-01", "run 1"),
        ("prompt", "A", "2024-01-10", "2024-01-15", "run 2"),
        ("prompt", "A", "2024-01-10", "2024-09-01", "run 3"),
        ("backfilled", "A", "2024-01-10", None, "run 2"),
        ("backfilled", "A", "2024-01-10", "2024-09-01", "run 3"),
        ("placeholder", "A", "1900-01-01", "2024-09-01", "run 3"),
        ("only batch", "B", "2024-06-01", "2024-09-01", "run 3"),
        (None, "B", "2024-08-02", "2024-09-01", "run 3"),
        (None, "B", "2024-08-01", "2024-09-01", "run 3"),
        subject_id="P",
        completion_status="completed",
    )
    lag_df = sites.data_entry_lag(
        create_silver_trial(spark, visits=visit_records).checked["visits"].valid
    )
    assert values(lag_df, *lag_df.columns) == [
        ("A", 4, 1, 0, 5, 0.0),
        ("B", 3, 3, 2, 92, 66.7),
    ]


def test_only_sites_expected_to_recruit_are_flagged_as_stalled(spark):
    site_records = records(
        "site_id site_status target_enrolment activation_date",
        ("closed", "Closed", "9", "2024-01-01"),
        ("target_met", "active", "1", "2024-01-01"),
        ("stalled", "active", "9", "2024-01-01"),
        ("recruiting", "active", "0", "2024-01-01"),
        ("never_enrolled", "active", "9", "2024-01-01"),
        ("starting_up", "active", "9", "2025-05-01"),
        ("not_activated", "pending_activation", "9", None),
        ("undated", "active", "9", "1900-01-01"),
        study_id="T",
    )
    consents = [
        (site_id, "2024-01-11") for site_id in ("closed", "target_met", "stalled")
    ]
    consents += [
        ("stalled", "2099-12-31"),
        ("stalled", "1900-01-01"),
        ("recruiting", "2025-02-04"),
    ]
    subjects = records(
        "subject_id site_id consent_date",
        *((str(row), *row) for row in consents),
        study_id="T"
    )
    silver = create_silver_trial(spark, sites=site_records, subjects=subjects)
    rows = enrolment.site_recruitment_status(
        silver["sites"], silver["subjects"], TODAY
    ).collect()
    assert len(rows) == 8 and all(row.recruitment_status == row.site_id for row in rows)
    assert [
        (row.days_to_first_consent, row.days_idle)
        for row in rows
        if row.site_id == "stalled"
    ] == [(10, 480)]


def test_backlog_uses_latest_record_per_item(spark):
    deviations = records(
        "deviation_id deviation_status reported_date",
        ("settled", "open", "2024-01-01"),
        ("settled", "closed", "2024-01-01"),
        ("old", "under_review", "2025-04-04"),
        (None, "open", "2025-04-05"),
        (None, "open", "1900-01-01"),
        site_id="B",
    )
    labs = records(
        "result_id subject_id lab_status collection_date",
        ("L", "P", "pending", "2025-05-01"),
    )
    backlog_df = sites.open_item_backlog(
        create_silver_trial(spark, protocol_deviations=deviations, lab_results=labs),
        TODAY,
    )
    assert values(backlog_df, *backlog_df.columns[1:]) == [
        ("A", 1, 0, 4, 0),
        ("B", 3, 1, 31, 1),
    ]


def test_chronology_audit_distinguishes_conflicts_from_placeholder_dates(spark):
    visit_dates = [
        ("before", "2024-02-29"),
        ("same day", "2024-03-01"),
        ("placeholder", "1900-01-01"),
        ("none", None),
    ]
    visit_records = records(
        "visit_id actual_date",
        *visit_dates,
        subject_id="P",
        site_id="A",
        completion_status="completed"
    )
    conflicts_df = audits.chronology_conflicts(
        create_silver_trial(spark, visits=visit_records), TODAY
    )
    assert values(conflicts_df, "record_id", "implausible_date") == [
        ("before", False),
        ("placeholder", True),
    ]


def test_triage_distinguishes_exact_from_conflicting_duplicates(spark):
    subjects = records(
        "subject_id site_id sex",
        ("P", "A", "male"),
        ("P", "A", "male"),
        ("Q", "A", "male"),
        ("Q", "B"),
    )
    triage_df = audits.duplicate_subject_triage(
        create_silver_trial(spark, subjects=subjects, visits=[{"subject_id": "Q"}] * 3)
    )
    actual = values(
        triage_df,
        "subject_id",
        "copies",
        "conflicting_fields",
        "visit_records_lost",
        "lab_records_lost",
    )
    assert actual == [("P", 2, "", 0, 0), ("Q", 2, "site_id, sex", 3, 0)]


def test_attendance_funnel_counts_withdrawn_subjects_as_due(spark):
    statuses = [("P", "active"), ("Q", "withdrawn"), ("R", "screen_failed")]
    subjects = records(
        "subject_id subject_status", *statuses, site_id="A", consent_date="2025-04-01"
    )
    rows = [
        ("1", "P", "Screening"),
        ("2", "P", "Screening"),
        ("3", "Q", "Screening"),
        ("4", "P", "Baseline"),
    ]
    visit_records = records(
        "visit_id subject_id visit_name",
        *rows,
        site_id="A",
        completion_status="completed"
    )
    silver = create_silver_trial(spark, subjects=subjects, visits=visit_records)
    funnel_df = visits.attendance_funnel(silver["subjects"], silver["visits"], TODAY)
    assert values(funnel_df, *funnel_df.columns[2:]) == [
        ("Baseline", 2, 1, 50.0),
        ("Screening", 3, 2, 66.7),
    ]


def test_retention_counts_dropouts_and_censors_other_subjects(spark):
    statuses = {
        "a": "withdrawn",
        "b": "completed",
        "c": "active",
        "d": "active",
        "no form": "withdrawn",
    }
    subjects = records(
        "subject_id subject_status",
        *statuses.items(),
        site_id="A",
        consent_date="2025-01-01"
    )
    exit_forms = [
        ("a", "2025-01-06", "withdrawn"),
        ("a", "2025-01-11", " Withdrawn"),
        ("a", "2024-12-31", "withdrawn"),
        ("b", "2025-01-11", "completed"),
        ("c", "2025-01-21", "screen_failed"),
        ("d", "2025-01-21", "paused"),
    ]
    bronze_rows = [
        (*form, "run", "file", "batch", row_number)
        for row_number, form in enumerate(exit_forms)
    ]
    exits_df = spark.createDataFrame(
        pa.Table.from_pylist(
            records(" ".join(SUBJECT_EXITS.columns + LINEAGE_COLUMNS), *bronze_rows)
        )
    )
    observations_df = retention.build_survival_observations(
        create_silver_trial(spark, subjects=subjects)["subjects"], exits_df, TODAY
    )
    curve_df = retention.retention_curve(observations_df)
    expected = [
        (0, 5, 0, 1, 1.0),
        (10, 4, 1, 1, 0.75),
        (20, 2, 1, 0, 0.375),
        (124, 1, 0, 1, 0.375),
    ]
    assert values(curve_df, *curve_df.columns[1:]) == [
        pytest.approx(row) for row in expected
    ]
