"""Tests for the batch jobs and their CLI: reruns, failure recovery and incremental loads."""

import csv
import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from studylake import cli
from studylake.jobs import exports, incremental, refresh
from studylake.plans import dashboard, gold
from studylake.plans.history import RUN_COLUMN, is_ingested_as_of
from studylake.plans.silver import Silver, check_visits
from studylake.queries import all_queries
from studylake.sources.files import Location
from studylake.sources.keyed_table import KeyedTable
from studylake.sources.lake import Lake
from studylake.sources.raw_folder import RawFolder
from tests.dirty_trial import RUN_TIMESTAMPS
from tests.support import (
    to_multiset,
    create_bronze_tables,
    landed,
    count_rows_read,
    values,
    write_files,
)

VISIT_HEADER = "visit_id,subject_id,site_id,study_id,visit_name,scheduled_date,actual_date,completion_status"

# Synthetic source files for these tests.
INITIAL_LOAD = {
    "studies/a.csv": "study_id,study_name,planned_enrolment\nT,Alder,16\n",
    "sites/a.csv": "site_id,study_id,target_enrolment\nS1,T,8\nS2,T,8\n",
    "subjects/a.csv": "subject_id,site_id,study_id,subject_status\nP1,S2,T,active\nP2,NA,T,active\n",
    "visits/ingestion_date=2025-01-15/a.csv": f"{VISIT_HEADER}\nV,P1,S2,T,Baseline,2025-01-10,,overdue\n",
    "lab_results/a.csv": "result_id,subject_id,lab_status\nL,P1,pending\n",
    "protocol_deviations/a.csv": "deviation_id,site_id\n",
}
LATE_BATCH = {
    "visits/ingestion_date=2025-02-01/late.csv": (
        f"{VISIT_HEADER},source_system,is_late_arriving\nV,P1,S2,T,Baseline,2025-01-10,2025-01-12,completed,desk,True\n"
    )
}


@pytest.fixture
def run(spark, tmp_path):
    """Write the initial load to a raw folder and return a function that runs CLI commands against the test lake."""
    write_files(tmp_path / "raw", INITIAL_LOAD)

    def run_command(name, *args):
        raw_args = (
            ["--raw", str(tmp_path / "raw")]
            if name in ("refresh", "land", "watch")
            else []
        )
        cli.main([name, "--lake", str(tmp_path / "lake"), *raw_args, *args])

    return run_command


def read_exported_csv(tmp_path, name) -> list[dict]:
    part_files = sorted((tmp_path / "lake" / "exports" / name).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_refresh_with_late_batch_evolves_schema_and_overwrites_all_layers(
    run, lake, tmp_path, capsys
):
    run("refresh")
    assert len(lake.names()) == 17
    assert "is_late_arriving" not in lake.scan_table("bronze_visits").columns
    site_rates = [
        (row["site_id"], row["overdue_visit_rate_pct"])
        for row in read_exported_csv(tmp_path, gold.SITE_RISK.name)
    ]
    assert site_rates == [("S2", "100.0"), ("S1", "")]

    write_files(tmp_path / "raw", LATE_BATCH)
    run("refresh")
    assert values(lake.scan_table("bronze_visits"), "source_system") == ["desk", None]
    failed_rules = values(lake.scan_table("quarantine_records"), "failure_rule")
    assert failed_rules == [
        "duplicate_visit_id_superseded",
        "duplicate_visit_id_superseded",
        "missing_site_id",
    ]
    assert [
        row["on_time_completed_visits"]
        for row in read_exported_csv(tmp_path, gold.COMPLIANCE.name)
    ] == ["1"]

    run("kpis", "--study", "Alder", "--cards")
    run("tables")
    run("sql", "SELECT concat('status=', completion_status) FROM silver_visits")
    stdout = capsys.readouterr().out
    assert (
        "6.2% of plan" in stdout
        and "gold_data_quality_audit" in stdout
        and "status=completed" in stdout
    )


def test_failed_stage_blocks_downstream_stages(spark, run, lake, tmp_path, monkeypatch):
    original_sink = Lake.sink_table

    def failing_sink(self, name, table):
        if name == "silver_visits":
            raise OSError("disk lost")
        return original_sink(self, name, table)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(Lake, "sink_table", failing_sink)
        refresh.refresh(RawFolder(spark, str(tmp_path / "raw")), lake)
    assert not [name for name in lake.names() if name.startswith("gold")]
    with pytest.raises(refresh.StaleLayerError, match="validate"):
        run("report")

    run("refresh", "--stage", "validate", "--stage", "report")
    assert refresh.get_stale_stages(lake) == []
    audit_df = lake.scan_table(gold.QUALITY_AUDIT.name).filter(
        col("dataset") == "subjects"
    )
    assert to_multiset(audit_df) == to_multiset([("subjects", 2, 1, 1)])


def test_missing_lake_exits_without_creating_directory(run, tmp_path):
    with pytest.raises(SystemExit, match="no lake"):
        run("tables")
    assert not (tmp_path / "lake").exists()


def test_validate_loads_profile_from_config_file(run, lake, tmp_path):
    (tmp_path / "profiles.json").write_text(
        json.dumps({"final": {"lab_statuses": ["complete"]}})
    )
    run("watch")
    run("validate", "--config", str(tmp_path / "profiles.json"), "--profile", "final")
    assert values(lake.scan_table("quarantine_records"), "failure_rule") == [
        "invalid_lab_status",
        "missing_site_id",
    ]


def test_query_reads_lake_and_does_not_overwrite_output(spark, run, tmp_path):
    run("land")
    args = [
        "query",
        "silver_subjects",
        "--data",
        str(tmp_path / "lake"),
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(args)
    assert values(spark.read.parquet(str(tmp_path / "result")), "subject_id") == ["P1"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main([*args, "--format", "csv"])
    with pytest.raises(ValueError, match="would land again"):
        run("watch")


@pytest.mark.parametrize("command", ["land", "refresh", "watch"])
def test_ingestion_reads_hidden_files_and_reports_file_with_unclosed_quote(
    run, lake, tmp_path, command
):
    paths = ["_late.csv", "_backfill/x.csv", ".old/y.csv", ".old/.50% [a]+b.csv"]
    write_files(
        tmp_path / "raw" / "sites", {path: f"site_id\n{path}\n" for path in paths}
    )
    for _ in range(2 if command == "watch" else 1):
        run(command)
    expected = [
        ("raw/sites/a.csv", "S1"),
        ("raw/sites/a.csv", "S2"),
        *((f"raw/sites/{path}", path) for path in paths),
    ]
    assert to_multiset(
        lake.scan_table("bronze_sites").select("source_file", "site_id")
    ) == to_multiset(expected)

    write_files(tmp_path / "raw", {"sites/_open.csv": 'site_id\n"S3\nS4\n'})
    with pytest.raises(Exception, match="never closed in raw/sites/_open.csv"):
        run(command)


def test_queries_on_up_to_date_lake_use_stored_tables_and_settings(
    spark, run, lake, tmp_path, capsys
):
    early_visit_csv = (
        f"{VISIT_HEADER}\nE,P1,S2,T,Screening,2025-01-10,2025-01-08,completed\n"
    )
    write_files(tmp_path / "raw", {"visits/early.csv": early_visit_csv})
    run("refresh", "--profile", "strict")
    assert values(lake.scan_table("silver_visits"), "visit_id") == ["V"]
    for name in (
        "silver_visits",
        "quarantine_records",
        *gold.REPORTS,
        "dashboard_from_stored_reports",
    ):
        result_df = all_queries()[name](spark, str(lake.root))
        assert not [file for file in result_df.inputFiles() if "/bronze_" in file]
        if name in lake.names():
            assert to_multiset(result_df) == to_multiset(
                lake.scan_table(name).select(*result_df.columns)
            )

    def get_worklist_row(as_of: str) -> list:
        output = str(tmp_path / as_of)
        cli.main(
            [
                "query",
                "visit_follow_up_worklist",
                "--data",
                str(lake.root),
                "--as-of",
                as_of,
                "--output",
                output,
            ]
        )
        return list(spark.read.parquet(output).first())

    assert 10 in get_worklist_row("2025-01-20") and 20 in get_worklist_row("2025-01-30")
    run("view", "risk_chart", "--study", "Alder")
    assert "50.0" in capsys.readouterr().out

    write_files(tmp_path / "raw", LATE_BATCH)
    run("land")
    assert values(
        all_queries()["silver_visits"](spark, str(lake.root)),
        "visit_id",
        "source_system",
    ) == [("V", "desk")]
    run("refresh", "--stage", "validate", "--stage", "report")
    run("view", "risk_chart", "--study", "Alder")
    assert "50.0" not in capsys.readouterr().out
    assert values(lake.scan_table("silver_visits"), "visit_id") == ["V"]


def test_single_study_views_match_filtered_full_result(spark, lake, dirty_bronze):
    refresh.validate(dirty_bronze, lake)
    refresh.report(dirty_bronze, lake)
    all_rows = dashboard.union_views(refresh.load_stored_reports(lake)).collect()
    expected = [
        row
        for row in all_rows
        if row.selection == "Alder" or not dashboard.STORED_VIEWS[row.view_name][2]
    ]
    assert to_multiset(
        dashboard.union_views(refresh.load_stored_reports(lake), "Alder")
    ) == to_multiset(expected)


def test_update_applies_new_files_and_reprocess_repairs_foreign_keys(
    run, lake, tmp_path
):
    run("watch")
    run("validate")
    since = refresh.utc_now()
    late_files = {
        "subjects/b.csv": "subject_id,site_id,note\nP1,S2,again\nP3, s1,new\n",
        **LATE_BATCH,
    }
    write_files(tmp_path / "raw", late_files)
    run("watch")
    run("update", "--run", since)
    assert [
        lake.scan_table(f"silver_{name}").count()
        for name in ("subjects", "visits", "lab_results")
    ] == [0, 0, 0]
    assert values(
        lake.sql("SELECT note FROM quarantine_records WHERE note IS NOT NULL"), "note"
    ) == ["again", "new"]

    for _ in range(2):
        run("reprocess")
        assert values(lake.scan_table("silver_subjects"), "subject_id", "site_id") == [
            ("P3", "S1")
        ]
        assert values(
            lake.scan_table("quarantine_repairs"), "old_value", "new_value"
        ) == [(" s1", "S1")]
    assert " s1" in values(lake.scan_table("bronze_subjects"), "site_id")


def test_incremental_runs_match_full_rebuild_after_failure_and_retry(
    spark, lake, dirty_bronze, monkeypatch
):
    bronze = {
        name: df.withColumn("dataset", lit(f"note on {name}"))
        for name, df in dirty_bronze.items()
    }
    initial_load = {
        name: df.filter(is_ingested_as_of(RUN_TIMESTAMPS[0]))
        for name, df in bronze.items()
    }
    refresh.validate(initial_load, lake)
    lake.sink_table(
        gold.COMPLIANCE.name, gold.visit_compliance(lake.scan_table("silver_visits"))
    )
    original_upsert = KeyedTable.upsert

    def failing_upsert(self, label, changes):
        if "visit_id" in changes.columns:
            raise OSError("disk lost")
        original_upsert(self, label, changes)

    def apply_runs(*run_timestamps):
        batch = {
            name: df.filter(col(RUN_COLUMN).isin(*run_timestamps))
            for name, df in bronze.items()
        }
        incremental.apply_incremental_run(lake, batch, run_timestamps[-1])

    apply_runs(RUN_TIMESTAMPS[1])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        apply_runs(*RUN_TIMESTAMPS[1:])
    with pytest.raises(refresh.StaleLayerError, match="stopped midway"):
        apply_runs(RUN_TIMESTAMPS[2])
    for _ in range(2):
        apply_runs(*RUN_TIMESTAMPS[1:])

    silver = Silver(bronze)
    rebuilt_tables = {f"silver_{name}": df for name, df in silver.items()}
    rebuilt_tables["quarantine_records"] = silver.quarantine()
    rebuilt_tables[gold.COMPLIANCE.name] = gold.visit_compliance(silver["visits"])
    for name, expected_df in rebuilt_tables.items():
        assert to_multiset(
            spark.table(f"{lake.database}.{name}").select(*expected_df.columns)
        ) == to_multiset(expected_df), name


def test_small_incremental_run_reads_fewer_rows_than_full_rebuild(
    spark, lake, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    parents = create_bronze_tables(
        spark, sites=[{"site_id": "S"}], subjects=[{"subject_id": "P", "site_id": "S"}]
    )
    visit_df = landed(
        spark,
        "visits",
        {"subject_id": "P", "site_id": "S", "completion_status": "missed"},
    )
    ids_df = spark.range(100_000).select(
        col("id").cast("string").alias("visit_id"), col("id").alias("source_row")
    )
    literals = {
        name: lit(value).cast("string")
        for name, value in visit_df.drop(*ids_df.columns).first().asDict().items()
    }
    bronze_visits_df = lake.sink_table("bronze_visits", ids_df.withColumns(literals))
    bronze = {
        "sites": parents["sites"],
        "subjects": parents["subjects"],
        "visits": bronze_visits_df,
    }
    refresh.validate(bronze, lake)
    lake.keyed("silver_visits", ["visit_id"]).replace(
        "bucketed", lake.scan_table("silver_visits")
    )
    report_df = gold.visit_compliance(Silver(bronze)["visits"])
    rebuild_rows_read = count_rows_read(
        spark, lambda: lake.sink_table(gold.COMPLIANCE.name, report_df)
    )

    correction = {
        "visit_id": "7",
        "completion_status": "completed",
        RUN_COLUMN: "2026",
        "source_file": "b",
    }
    batch = {name: df.limit(0) for name, df in bronze.items()}
    batch["visits"] = visit_df.withColumns(
        {name: lit(value) for name, value in correction.items()}
    )
    assert (
        count_rows_read(
            spark, lambda: incremental.apply_incremental_run(lake, batch, "correction")
        )
        < rebuild_rows_read / 4
    )
    assert values(
        lake.scan_table(gold.COMPLIANCE.name), "completed_visits", "missed_visits"
    ) == [(1, 99_999)]


def test_samples_and_correction_batches_are_written_as_csv(spark, tmp_path):
    def read_csv_rows(folder) -> list[dict]:
        return [
            row
            for path in sorted(folder.glob("*.csv"))
            for row in csv.DictReader(path.read_text().splitlines())
        ]

    completed_fields = {
        "scheduled_date": "2025-01-30",
        "completion_status": "completed",
    }
    visits = [{"visit_id": f"V{n}", **completed_fields} for n in range(20)]
    bronze = create_bronze_tables(spark, visits=visits)
    output_dir = Location(spark, str(tmp_path))
    exports.export_samples(spark, bronze, output_dir)
    assert [row["visit_id"] for row in read_csv_rows(tmp_path / "visits_sample")] == [
        f"V{n}" for n in range(10)
    ]

    exports.write_correction_batch(bronze["visits"], output_dir, date(2025, 3, 1))
    batch = read_csv_rows(tmp_path / "visits" / "ingestion_date=2025-03-01")
    assert [row["visit_id"] for row in batch] == [f"V{n}" for n in (*range(15), 0)]
    assert {(row["actual_date"], row["is_late_arriving"].lower()) for row in batch} == {
        ("2025-02-02", "true")
    }


def test_out_of_order_and_replayed_visit_upserts_match_full_rebuild(lake, dirty_bronze):
    silver = Silver(dirty_bronze)

    def upsert_run(run_timestamp, label):
        batch_df = dirty_bronze["visits"].filter(col(RUN_COLUMN) == run_timestamp)
        return incremental.upsert_visits(
            lake, check_visits(batch_df, silver["subjects"], silver["sites"]), label
        )

    for run_timestamp in (
        RUN_TIMESTAMPS[2],
        RUN_TIMESTAMPS[0],
        RUN_TIMESTAMPS[3],
        RUN_TIMESTAMPS[0],
        RUN_TIMESTAMPS[1],
    ):
        upsert_run(run_timestamp, run_timestamp)
    assert (
        lake.scan_table(incremental.ARRIVAL_QUARANTINE).count()
        == silver.checked["visits"].violations.count()
    )
    assert (
        upsert_run(RUN_TIMESTAMPS[3], "sent again").written("sent again").count() == 0
    )
    assert to_multiset(lake.scan_table("silver_visits")) == to_multiset(
        silver["visits"]
    )
