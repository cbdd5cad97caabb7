"""Tests for lake storage, keyed tables, CSV exports and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from studylake.sources import csv_exports, scratch
from studylake.sources.keyed_table import DELETED, KeyedTable
from studylake.sources.lake import Lake
from tests.support import to_multiset, count_rows_read, values, write_files


def local(location) -> Path:
    return Path(str(location).removeprefix("file:"))


def changes(spark, **rows):
    """Build a changes DataFrame from key=value pairs. The key `null` maps to NULL; a None value marks a delete."""
    records = [
        (None if key == "null" else key, value, value is None)
        for key, value in rows.items()
    ]
    return spark.createDataFrame(records, f"key string, value int, {DELETED} boolean")


def test_overwritten_table_is_discovered_by_new_catalog(spark, lake):
    lake.sink_table("numbers", spark.range(5))
    lake.sink_table("numbers", spark.range(2).toDF("other"))
    assert values(
        Lake(spark, lake.root, "reopened").sql("SELECT * FROM numbers"), "other"
    ) == [0, 1]
    assert values(lake.sql("SHOW TABLES"), "tableName") == ["numbers"]
    assert spark.catalog.currentDatabase() == "default"

    footers = [
        pq.read_metadata(file) for file in local(lake.path("numbers")).glob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_append_evolves_schema_and_is_idempotent_per_label(spark, lake):
    lake.append_batch("log", "first", spark.range(1))
    assert lake.scan_table("log").columns == ["id"]
    for _ in range(2):
        lake.append_batch(
            "log",
            "_2025-01-01T10:00+00:00",
            spark.range(1, 2).withColumn("note", lit("new")),
        )
    assert values(lake.scan_table("log"), "id", "note") == [(0, None), (1, "new")]


def test_folder_with_unmanaged_files_is_never_overwritten(spark, lake):
    df = spark.createDataFrame([("a", "2025-01-01")], ["id", "ingestion_date"])
    unmanaged_file = local(lake.path("ingestion_date=2025-01-01")) / "theirs.csv"
    write_files(unmanaged_file.parent, {unmanaged_file.name: "id\n"})
    for write in (
        lambda: lake.sink_table(unmanaged_file.parent.name, df),
        lambda: csv_exports.sink_report_csv(df, str(unmanaged_file)),
        lambda: csv_exports.sink_dated_batch(df, str(unmanaged_file.parent.parent)),
    ):
        with pytest.raises(FileExistsError):
            write()
    assert unmanaged_file.exists()


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(FileNotFoundError, match="silver_visits"):
        lake.scan_table("silver_visits")


def test_upserts_match_dict_model_across_snapshots(spark, lake):
    table, expected_state = (
        KeyedTable(spark, lake.path("state"), ["key"], max_changes=2),
        {},
    )
    batches = [
        {"a": 1, "null": 2, "x": None},
        {"b": 3, "a": 4},
        {"null": None},
        {"null": 5, "b": None},
        {},
        {"b": 6},
    ]
    for batch_id, batch in enumerate(batches):
        previous_state = dict(expected_state)
        table.upsert(f"run {batch_id}", changes(spark, **batch))
        expected_state.update(
            {None if key == "null" else key: value for key, value in batch.items()}
        )
        expected_state = {
            key: value for key, value in expected_state.items() if value is not None
        }
        assert to_multiset(table.read()) == to_multiset(expected_state.items())
        assert to_multiset(
            table.read(f"run {batch_id}", like=table.read())
        ) == to_multiset(previous_state.items())
    assert to_multiset(lake.sql("SELECT * FROM state")) == to_multiset(
        expected_state.items()
    )


def test_upsert_on_refreshed_table_is_idempotent_and_reports_merge_actions(spark, lake):
    lake.sink_table("state", changes(spark, a=1, b=2, c=3).drop(DELETED))
    table = lake.keyed("state", ["key"])
    table.upsert("run-1", changes(spark, a=10, b=None, d=4))
    table.upsert("run-1", changes(spark, a=99))
    assert not table.has("1")
    assert values(table.merge_report("run-1"), "key", "value", "merge_action") == [
        ("a", 10, "updated"),
        ("b", None, "deleted"),
        ("c", 3, "unchanged"),
        ("d", 4, "inserted"),
    ]
    lake.sink_table("state", changes(spark, z=0).drop(DELETED))
    assert values(lake.scan_table("state"), "key") == ["z"]


def test_upserted_table_is_readable_by_name_but_rejects_direct_parquet_reads(
    spark, lake
):
    lake.sink_table("state", changes(spark, a=1, b=2, null=3).drop(DELETED))
    lake.keyed("state", ["key"]).upsert("first", changes(spark, a=10, null=None))
    lake.keyed("state", ["key"]).upsert(
        "second", changes(spark, a=11).withColumn("note", lit("new"))
    )
    assert to_multiset(spark.table(f"{lake.database}.state")) == to_multiset(
        [("a", 11, "new"), ("b", 2, None)]
    )
    with pytest.raises(Exception, match="read-it-by-name"):
        spark.read.parquet(str(lake.path("state"))).collect()


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, lake, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    initial_df = spark.range(100_000).withColumn("value", col("id") * 7)
    table = KeyedTable(spark, lake.path("state"), ["id"], max_changes=2)
    table.replace("all", initial_df)

    def run_upserts():
        for step in range(4):
            matched_df = table.read_matching(
                spark.range(step % 3, step % 3 + 1), f"step-{step}"
            )
            table.upsert(
                f"step-{step}",
                matched_df.withColumns(
                    {"value": col("value") + 1, DELETED: col("id") == 1}
                ),
            )

    assert count_rows_read(spark, run_upserts) < 60_000
    assert values(table.read().filter("id < 4"), "id", "value") == [
        (0, 2),
        (2, 15),
        (3, 21),
    ]
    assert table.read_matching(spark.range(60_000, 200_000), "many").count() == 40_000


def test_lookup_on_refreshed_table_avoids_full_scan_after_three_upserts(
    spark, lake, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lake.sink_table("state", spark.range(100_000).withColumn("value", lit(0)))
    table = lake.keyed("state", ["id"])
    for step in range(3):
        table.upsert(
            f"step-{step}", spark.range(step, step + 1).withColumn("value", lit(1))
        )

    assert (
        count_rows_read(
            spark, lambda: table.read_matching(spark.range(1), "next").collect()
        )
        < 20_000
    )
    assert values(spark.table(f"{lake.database}.state").filter("id < 4"), "value") == [
        0,
        1,
        1,
        1,
    ]
    assert values(table.read(before="step-2").filter("id < 4"), "value") == [0, 0, 1, 1]


def test_failed_upsert_leaves_table_unchanged(spark, lake):
    table = lake.keyed("state", ["key"])
    table.upsert("first", changes(spark, a=1))
    with pytest.raises(PySparkException):
        table.upsert(
            "second",
            changes(spark, a=2).withColumn("note", raise_error("lost").cast("string")),
        )
    assert values(table.read(), "value") == [1]
    table.upsert("second", changes(spark, b=2).withColumn("note", lit("new")))
    assert values(table.read(), "key", "note") == [("a", None), ("b", "new")]


def test_csv_export_round_trips_special_strings(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        'a\\"b',
        "\\",
        "a\nb",
        "a\r\nb",
        "x\r",
        " padded ",
        "NA",
        "null",
        "#x",
        "Östra",
        None,
    ]
    df = spark.createDataFrame(
        [(text, 0.1, text) for text in texts], "first string, rate double, last string"
    )
    csv_exports.sink_report_csv(df, str(tmp_path / "export"))
    assert to_multiset(
        csv_exports.scan_report_csv(spark, str(tmp_path / "export"), df.schema)
    ) == to_multiset(df)


@pytest.mark.parametrize("day", [None, date(2025, 1, 2)])
def test_overwriting_one_date_partition_leaves_others_unchanged(spark, tmp_path, day):
    def create_batch_df(*rows):
        return spark.createDataFrame(list(rows), "id string, ingestion_date string")

    def get_other_partition_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.rglob("*.csv")
            if "2025-01-02" not in str(file)
        }

    initial_df = create_batch_df(
        ("a", "2025-01-01"), ("b", "2025-01-02"), ("c", None), ("d", "../x")
    )
    csv_exports.sink_dated_batch(initial_df, str(tmp_path))
    original_mtimes = get_other_partition_mtimes()
    csv_exports.sink_dated_batch(
        create_batch_df(("e", "2025-01-02")), str(tmp_path), day
    )
    assert get_other_partition_mtimes() == original_mtimes
    assert values(
        csv_exports.scan_dated_batches(spark, str(tmp_path), ["id"]),
        "id",
        "ingestion_date",
    ) == [
        ("a", "2025-01-01"),
        ("c", "undated"),
        ("d", "undated"),
        ("e", "2025-01-02"),
    ]


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_folder(spark):
    sibling_folder = scratch.new_scratch_folder(spark, "test").make_folder()
    with pytest.raises(ZeroDivisionError), scratch.workspace(spark, "test") as folder:
        assert str(folder.parent) == spark.sparkContext.getCheckpointDir()
        (folder / "file").write_text("x")
        raise ZeroDivisionError
    assert sibling_folder.exists() and not folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session)


def test_lookup_returns_current_rows_when_keys_exceed_prefilter_capacity(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("studylake.sources.keyed_table.SCREEN_CAPACITY", 100)
    table = lake.keyed("numbers", ["id"])
    schema = "id long, value string, _deleted boolean"
    table.replace(
        "first",
        spark.createDataFrame(
            [(key, "old") for key in (-1, 1, 2, 3, None)], ["id", "value"]
        ),
    )
    table.upsert(
        "second",
        spark.createDataFrame(
            [(2, "new", False), (3, None, True), (4, "new", False)], schema
        ),
    )
    keys_df = spark.range(30_000).union(spark.createDataFrame([(None,)], "id long"))
    assert to_multiset(table.read_matching(keys_df, "third")) == to_multiset(
        [(1, "old"), (2, "new"), (4, "new"), (None, "old")]
    )
