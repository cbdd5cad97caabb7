"""Tests for raw CSV ingestion, using Python's CSV reader as the reference. All file content is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from studylake.datasets import DATASETS
from studylake.jobs import refresh
from studylake.queries import landing, landing_steps
from studylake.sources.csv_splits import MalformedCsvError
from studylake.sources.files import Location
from studylake.sources.line_archive import list_continuation_parts, restore_files
from studylake.sources.raw_folder import RawFolder
from tests.support import (
    assert_tables_equal,
    to_multiset,
    get_executed_plan,
    run_reference_sql,
    values,
    write_files,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
HEADERS_ONLY = {
    f"{name}/first.csv": dataset.key + "\n" for name, dataset in DATASETS.items()
}


def generate_random_csv(seed: int, num_records: int) -> str:
    """Generate CSV text with ragged rows, quoted newlines, stray quotes, blank lines and mixed line endings."""
    rng = random.Random(seed)

    def generate_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(["", "a", " b ", "é\\", '5" needle', "NA", "\U0001f9ea"])
        return (
            '"'
            + "".join(
                rng.choices(
                    ["x", ",", '""', "\n", "\n", "\r\n", "\r", "\\"], k=rng.randrange(7)
                )
            )
            + '"'
        )

    rows = [
        ",".join(generate_field() for _ in range(rng.randrange(1, 5)))
        for _ in range(num_records)
    ]
    header = rng.choice(["a,b,c,d", '\n\n"a\n\n\nb",b,c,"d,""e"""'])
    text = "".join(
        row + rng.choice(["\n", "\n", "\r\n", "\n\n", "\n\r\n"])
        for row in [header, *rows]
    )
    return text + rng.choice(["", "last,without line end"])


def expected_records(files: dict[str, str]) -> list[tuple]:
    readers = {
        name: csv.reader(io.StringIO(text, newline="")) for name, text in files.items()
    }
    parsed = {
        name: [tuple(row) for row in reader if row] for name, reader in readers.items()
    }
    return [
        (name, rows[0], row_number, rows[row_number])
        for name, rows in parsed.items()
        for row_number in range(1, len(rows))
    ]


def scan(spark, tmp_path, files: dict[str, str]):
    write_files(tmp_path, files)
    return RawFolder(spark, str(tmp_path / "raw")).scan_datasets(["visits"])


def actual_records(scanned_files) -> list[tuple]:
    def normalize_fields(row) -> tuple:
        return tuple(field or "" for field in row.fields)

    rows = scanned_files.records().collect()
    return [
        (row.source_file, tuple(row["columns"]), row.source_row, normalize_fields(row))
        for row in rows
    ]


@pytest.mark.parametrize(
    ("split_bytes", "lines_at_once"), [(1 << 20, 10_000), (1500, 3), (400, 1)]
)
def test_parsing_is_independent_of_split_size(
    spark, tmp_path, set_conf, split_bytes, lines_at_once
):
    files = {
        f"raw/visits/{seed}.csv": generate_random_csv(seed, 25 * seed)
        for seed in range(8)
    }
    set_conf(
        {
            MAX_PARTITION_BYTES_KEY: str(split_bytes),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_at_once),
        }
    )
    scanned_files = scan(
        spark,
        tmp_path,
        {name: BOM * (len(text) % 2) + text for name, text in files.items()},
    )
    assert to_multiset(actual_records(scanned_files)) == to_multiset(
        expected_records(files)
    )


@pytest.mark.parametrize(("split_bytes", "n_files"), [(2, 4), (23, 40)])
def test_parses_records_spanning_multiple_splits(
    spark, tmp_path, set_conf, split_bytes, n_files
):
    files = {
        f"raw/visits/{seed}.csv": generate_random_csv(seed, 60)
        for seed in range(n_files)
    }
    set_conf(
        {
            MAX_PARTITION_BYTES_KEY: str(split_bytes),
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    assert to_multiset(actual_records(scan(spark, tmp_path, files))) == to_multiset(
        expected_records(files)
    )


@pytest.mark.parametrize("records_after", [0, 200])
def test_unclosed_quote_raises_regardless_of_file_size(
    spark, tmp_path, set_conf, records_after
):
    set_conf({MAX_PARTITION_BYTES_KEY: "200"})
    with pytest.raises(
        MalformedCsvError, match="never closed in raw/visits/broken.csv"
    ):
        scan(
            spark,
            tmp_path,
            {
                "raw/visits/broken.csv": 'a,b\n1,"never closed\n'
                + "2,3\n" * records_after
            },
        )


def test_cr_only_line_endings_raise_error_with_file_path(spark, tmp_path):
    with pytest.raises(MalformedCsvError, match="raw/visits/old.csv"):
        scan(spark, tmp_path, {"raw/visits/old.csv": "a,b\r1,2\r"})


def test_extra_fields_raise_unless_empty(spark, tmp_path):
    assert values(
        scan(spark, tmp_path, {"raw/visits/a.csv": "a,b\n1,2,,,\n"}).records(), "fields"
    ) == [["1", "2"]]
    with pytest.raises(
        PySparkException, match="Record 2 of raw/visits/wide.csv has too many values"
    ):
        scan(
            spark, tmp_path, {"raw/visits/wide.csv": "a,b\n1,2\n1,2,,,5\n"}
        ).records().collect()


def test_split_file_is_parsed_in_parallel_without_shuffle(spark, tmp_path, set_conf):
    set_conf({MAX_PARTITION_BYTES_KEY: "1000"})
    records_df = scan(
        spark, tmp_path, {"raw/visits/a.csv": "a,b\n" + '1,"2,3"\n' * 1000}
    ).records()
    assert (
        len(set(values(records_df.select(spark_partition_id().alias("task")), "task")))
        >= 8
    )
    assert "Exchange" not in get_executed_plan(records_df).replace(
        "BroadcastExchange", ""
    )


def land(spark, tmp_path, lake, files: dict[str, str]):
    write_files(tmp_path / "drop 100%" / "raw", {**HEADERS_ONLY, **files})
    refresh.land(RawFolder(spark, str(tmp_path / "drop 100%" / "raw")), lake)
    return lake.layer("bronze")


def test_matches_columns_by_name_and_derives_lineage_from_path(spark, tmp_path, lake):
    nested_path = (
        "sites/ingestion_date=2024-01-01/again/ingestion_date=2024-02-02/b.csv"
    )
    special_chars_path = "sites/backfill/hand entry+fix 100%25 [1]{2}*.csv"
    sites_df = land(
        spark,
        tmp_path,
        lake,
        {
            nested_path: 'country,site_id,site_remark\n X ,S1,"NA"\n\n"",S2,late\nY\n',
            special_chars_path: f"{BOM}site_id,country\r\nS3,#N/A\r\n",
            "sites/ingestion_date=2024-03-03.csv": "site_id\nS4\n",
            "sites/empty.csv": "",
            "sites/half.csv.partial": "site_id\nS5\n",
            "sites/_temporary/0/task/part-0.csv": "site_id\nS5\n",
            "shipments/kits.csv": "site_id\nS6\n",
        },
    )["sites"]
    assert values(
        sites_df,
        "site_id",
        "country",
        "site_remark",
        "source_file",
        "ingestion_date",
        "source_row",
    ) == [
        ("S1", " X ", None, f"raw/{nested_path}", "2024-02-02", 1),
        ("S2", None, "late", f"raw/{nested_path}", "2024-02-02", 2),
        ("S3", None, None, f"raw/{special_chars_path}", None, 1),
        ("S4", None, None, "raw/sites/ingestion_date=2024-03-03.csv", None, 1),
        (None, "Y", None, f"raw/{nested_path}", "2024-02-02", 3),
    ]


def test_colliding_column_names_preserve_values_in_bronze_and_quarantine(
    spark, tmp_path, lake
):
    header = "subject_id,Subject_ID,subject_id,source_file,,a.b `c`,dataset,_site_known,visit_id"
    land(
        spark,
        tmp_path,
        lake,
        {"subjects/odd.csv": f"{header}\nv1,v2,v3,v4,v5,v6,v7,v8,v9\n"},
    )
    refresh.refresh(None, lake, stages=["validate"])
    for table in ("bronze_subjects", "quarantine_records"):
        (row,) = lake.scan_table(table).collect()
        assert (row.subject_id, row.source_file) == ("v1", "raw/subjects/odd.csv")
        assert {f"v{number}" for number in range(1, 10)} <= set(row)


@pytest.mark.parametrize(
    "leftover", [{}, {"lab_results/notes.txt": "no data"}], ids=["no folder", "no CSV"]
)
def test_missing_dataset_files_raise_before_any_write(spark, tmp_path, lake, leftover):
    files = {
        name: text
        for name, text in HEADERS_ONLY.items()
        if not name.startswith("lab_results")
    }
    write_files(tmp_path / "raw", {**files, **leftover})
    with pytest.raises(FileNotFoundError, match="lab_results"):
        refresh.refresh(RawFolder(spark, str(tmp_path / "raw")), lake)
    assert lake.names() == []


def test_restores_archive_byte_for_byte(spark, tmp_path):
    lines = [
        ("a b/1%.csv", 7, ""),
        ("a b/1%.csv", 2, f"{BOM}é\r"),
        ("c.txt", 1, '"'),
        ("a b/1%.csv", 10, " z "),
    ]
    restore_files(
        spark.createDataFrame(lines, ["source_file", "line_no", "line_text"]),
        Location(spark, str(tmp_path)),
    )
    assert (tmp_path / "a b/1%25.csv").read_bytes() == f"{BOM}é\r\n\n z \n".encode()
    assert (tmp_path / "c.txt").read_bytes() == b'"\n'


def test_restore_splits_skewed_file_across_tasks(spark, tmp_path, set_conf):
    files = {
        f"raw/visits/_{seed}.csv": generate_random_csv(seed, 40 if seed else 400)
        for seed in range(11)
    }
    lines = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n"))
    ]
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    target = Location(spark, str(tmp_path))
    restore_files(
        spark.createDataFrame(lines, ["source_file", "line_no", "line_text"]), target
    )
    assert len(list_continuation_parts(target / "raw/visits/_0.csv")) >= 3
    restored_files = RawFolder(spark, target / "raw", restored=True).scan_datasets(
        ["visits"]
    )
    assert to_multiset(actual_records(restored_files)) == to_multiset(
        expected_records(files)
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../escaped.csv", 1, "x")], ["source_file", "line_no", "line_text"]
    )
    with pytest.raises(ValueError, match="leave the target"):
        restore_files(archive_df, Location(spark, str(tmp_path / "target")))
    assert not (tmp_path / "escaped.csv").exists()


@pytest.mark.parametrize("data", ["small_data", "dirty_data"])
def test_bronze_ingest_matches_reference_sql_with_single_utc_timestamp(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    records_df = landing.bronze_ingest(spark, data_dir)
    assert_tables_equal(
        records_df.drop("ingested_at_utc"),
        run_reference_sql("landed_records", data_dir),
    )
    (ingested_at,) = set(values(records_df, "ingested_at_utc"))
    assert datetime.fromisoformat(ingested_at).utcoffset() == timedelta(0)


def test_stamp_ingest_time_changes_only_ingestion_timestamp(
    spark, dirty_data, dirty_bronze
):
    timestamped_df = landing_steps.stamp_ingest_time(spark, dirty_data)
    assert len(set(values(timestamped_df, "ingested_at_utc"))) == 1
    assert to_multiset(timestamped_df.drop("ingested_at_utc")) == to_multiset(
        dirty_bronze["visits"].drop("ingested_at_utc")
    )
