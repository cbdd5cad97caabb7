"""Verify that jobs have bounded read amplification and match the results of the unoptimized plans."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, nullif

from studylake.jobs import inventory, refresh, reprocessing
from studylake.plans import repairs
from studylake.plans.silver import Silver
from studylake.queries import all_queries
from studylake.queries.inputs import make_scratch_materializer
from studylake.settings import Settings
from studylake.sources.keyed_table import DELETED
from studylake.sources.tables import scan_bronze_folder
from tests.dirty_trial import RUN_TIMESTAMPS, write_table
from tests.support import (
    assert_tables_equal,
    to_multiset,
    create_bronze_tables,
    count_rows_read,
    collect_stage_metrics,
    run_reference_sql,
    values,
)

SUBJECTS, VISITS, LAB_RESULTS = 1000, 6000, 3000
TOTAL_RECORDS = SUBJECTS + VISITS + LAB_RESULTS


@pytest.fixture(scope="module")
def mostly_sound(tmp_path_factory) -> str:
    """Write a synthetic trial with many valid records, a few invalid ones and a small second ingestion run."""
    folder = tmp_path_factory.mktemp("sound")
    second_run = {"ingested_at_utc": RUN_TIMESTAMPS[1]}
    defaults = {
        "study_id": "T",
        "site_id": "S",
        "lab_status": "complete",
        "ingested_at_utc": RUN_TIMESTAMPS[0],
        "source_file": "a",
    }
    early_visit_dates = {"scheduled_date": "2025-01-20", "actual_date": "2025-01-02"}
    records = {
        "studies": [{}],
        "sites": [{}, {"site_id": "N", **second_run}],
        "subjects": [{"subject_id": f"P{n}"} for n in range(SUBJECTS)],
        "visits": [
            {"visit_id": f"V{n}", "subject_id": f"P{n % SUBJECTS}"}
            for n in range(VISITS)
        ],
        "lab_results": [{"subject_id": f"P{n % SUBJECTS}"} for n in range(LAB_RESULTS)],
        "protocol_deviations": [],
    }
    records["subjects"] += [
        {"subject_id": "Q", "site_id": " s"},
        {"subject_id": "R", "site_id": "N"},
        {},
    ]
    records["subjects"] += [{"subject_id": "P9", **second_run}]
    records["visits"] += [
        {"visit_id": f"V{n}", "subject_id": subject_id, **second_run}
        for n, subject_id in enumerate(("Q", "R", "p2"))
    ]
    records["visits"] += [
        {"visit_id": "E", "subject_id": "P1", **early_visit_dates},
        {"subject_id": "P1"},
        {"subject_id": "Q"},
        {},
    ]
    records["lab_results"] += [
        {"subject_id": "Q"},
        {"subject_id": "p1", "lab_status": None},
        {"subject_id": "R"},
        {},
    ]
    records["lab_results"] += [
        {"subject_id": "P1", "lab_status": "lost"},
        {"subject_id": "P1", **second_run},
    ]
    for name, rows in records.items():
        write_table(
            folder,
            name,
            [
                {**defaults, "source_row": row_number, **row}
                for row_number, row in enumerate(rows)
            ],
        )
    return str(folder)


def assert_same_validation(actual: Silver, expected: Silver) -> None:
    table_pairs = {name: (actual[name], expected[name]) for name in expected.checked}
    for name, (actual_df, expected_df) in {
        **table_pairs,
        "quarantine": (actual.quarantine(), expected.quarantine()),
    }.items():
        assert actual_df.dtypes == expected_df.dtypes, name
        assert to_multiset(actual_df) == to_multiset(expected_df), name


def test_validation_reads_each_record_about_four_times(spark, lake, mostly_sound):
    assert (
        count_rows_read(
            spark,
            lambda: refresh.validate(scan_bronze_folder(spark, mostly_sound), lake),
        )
        < 4.2 * TOTAL_RECORDS
    )
    for name in (
        "silver_subjects",
        "silver_visits",
        "silver_lab_results",
        "quarantine_records",
    ):
        assert_tables_equal(
            lake.scan_table(name), run_reference_sql(name, mostly_sound)
        )


def test_staged_validation_matches_unstaged_with_nulls_and_duplicates(
    spark, dirty_bronze
):
    bronze = {
        name: df.union(df.filter("source_row % 9 = 0"))
        for name, df in dirty_bronze.items()
    }
    assert_same_validation(
        Silver(bronze, keep=make_scratch_materializer(spark)), Silver(bronze)
    )


def test_suspect_records_preserve_dates_and_undeclared_columns(spark):
    subjects = [
        {"subject_id": "P", "site_id": "S", "consent_date": "02/01/2025"},
        {"subject_id": "Q", "site_id": "X", "consent_date": "02/01/0000"},
        {"subject_id": "R", "consent_date": "0000-01-02"},
    ]
    bronze = create_bronze_tables(spark, sites=[{"site_id": "S"}], subjects=subjects)
    bronze["subjects"] = bronze["subjects"].withColumn("weight.kg", lit(70))
    silver = Silver(
        bronze,
        Settings(extra_date_formats=("dd/MM/yyyy",)),
        make_scratch_materializer(spark),
    )
    assert values(silver["subjects"], "consent_date", "`weight.kg`") == [
        (date(2025, 1, 2), 70)
    ]
    assert values(silver.quarantine(), "subject_id", "consent_date") == [
        ("Q", "0000-01-02"),
        ("R", None),
    ]


def test_inventory_stage_count_is_independent_of_table_count(spark, lake):
    study_ids_by_table = {f"gold_{n}": ["T", "T", "t", "", None] for n in range(4)} | {
        "bronze_empty": [],
        "silver_null": [None],
    }
    for name, study_ids in study_ids_by_table.items():
        lake.sink_table(
            name,
            spark.createDataFrame(
                [(study_id,) for study_id in study_ids], "study_id string"
            ),
        )
    lake.sink_table("audit", spark.range(3))
    lake.sink_table("numbered", spark.range(2).toDF("study_id"))

    inventory_df = inventory.table_inventory(lake)
    rows = []
    stages = collect_stage_metrics(
        spark, lambda: rows.extend(map(tuple, inventory_df.collect()))
    )
    assert sum(stage.numCompleteTasks() > 0 for stage in stages) <= 5
    assert rows == [
        ("audit", "audit", 3, None),
        ("bronze_empty", "bronze", 0, 0),
        *((f"gold_{n}", "gold", 5, 3) for n in range(4)),
        ("numbered", "numbered", 2, 2),
        ("silver_null", "silver", 1, 0),
    ]


def measure_read_amplification(spark, query_name: str, data_dir: str) -> float:
    """Return the rows read per ingested record, asserting that the query matches its reference SQL."""
    return (
        count_rows_read(
            spark,
            lambda: assert_tables_equal(
                all_queries()[query_name](spark, data_dir),
                run_reference_sql(query_name, data_dir),
            ),
        )
        / TOTAL_RECORDS
    )


def test_reprocessing_read_amplification_is_close_to_single_validation(
    spark, mostly_sound
):
    assert (
        measure_read_amplification(spark, "quarantine_reprocessing", mostly_sound) < 4.5
    )


def test_repairing_suspect_records_matches_full_repair_with_nulls_and_duplicates(
    spark, lake, dirty_bronze
):
    materialize = make_scratch_materializer(spark)
    bronze = {
        name: materialize(df.union(df.filter("source_row % 3 = 0")))
        for name, df in dirty_bronze.items()
    }
    repaired_silver = reprocessing.reprocess(bronze, lake, materialize)
    repair_log_df = materialize(repairs.build_repair_log(bronze))
    assert not repair_log_df.isEmpty() and to_multiset(
        lake.scan_table(reprocessing.REPAIR_LOG)
    ) == to_multiset(repair_log_df)
    assert_same_validation(
        repaired_silver,
        Silver(
            {
                name: materialize(df)
                for name, df in repairs.apply_repairs(bronze, repair_log_df).items()
            }
        ),
    )


def test_incremental_refresh_avoids_repeated_bronze_scans(spark, mostly_sound):
    assert (
        measure_read_amplification(spark, "silver_incremental_refresh", mostly_sound)
        < 11.5
    )


def test_key_lookup_scans_snapshot_once(spark, lake):
    def create_changes_df(*rows):
        return spark.createDataFrame(rows, f"id long, note string, {DELETED} boolean")

    snapshot_df = spark.range(TOTAL_RECORDS).select(
        nullif("id", lit(0)).alias("id"), lit("old").alias("note")
    )
    lake.sink_table("notes", snapshot_df)
    table = lake.keyed("notes", ["id"])
    table.upsert(
        "run",
        create_changes_df(
            (None, "new", False), (1, None, True), (-1, "new", False), (3, "new", False)
        ),
    )
    keys_df = create_changes_df(*((key, None, None) for key in (None, 1, -1, 2, 2, -2)))
    matched_rows = []

    assert (
        count_rows_read(
            spark, lambda: matched_rows.extend(table.read(among=keys_df).collect())
        )
        < 1.1 * TOTAL_RECORDS
    )
    assert to_multiset(matched_rows) == to_multiset(
        [(None, "new"), (-1, "new"), (2, "old")]
    )
    assert to_multiset(table.read("run", among=keys_df)) == to_multiset(
        [(None, "old"), (1, "old"), (2, "old")]
    )
    assert table.read(among=keys_df.limit(0)).isEmpty()
