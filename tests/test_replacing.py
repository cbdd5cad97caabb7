"""Verify that overwriting a table, export or batch never loses the previous version."""

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error, when

from studylake.sources.csv_exports import (
    scan_dated_batches,
    scan_report_csv,
    sink_dated_batch,
    sink_report_csv,
)
from studylake.sources.files import Location
from studylake.sources.raw_folder import RawFolder
from studylake.sources.replacing import BACKUP_FOLDER, replacing
from tests.support import values, write_files


def failing(spark):
    return spark.range(3).select(
        when(col("id") < 2, col("id")).otherwise(raise_error("unsound")).alias("id")
    )


def batch(spark, record_id: int, *ingestion_dates: str):
    return spark.range(record_id, record_id + 1, numPartitions=1).withColumn(
        "ingestion_date", explode(lit(list(ingestion_dates)))
    )


def test_failed_write_leaves_table_and_export_unchanged(spark, lake, tmp_path):
    sink_report_csv(
        lake.sink_table("numbers", spark.range(7, 9)), lake.export_path("numbers")
    )
    with pytest.raises(Exception, match="unsound"):
        lake.sink_table("numbers", failing(spark))
    with pytest.raises(Exception, match="unsound"):
        sink_report_csv(failing(spark), lake.export_path("numbers"))
    assert lake.names() == ["numbers"]
    assert values(spark.table(f"{lake.database}.numbers"), "id") == [7, 8]
    assert values(
        scan_report_csv(spark, lake.export_path("numbers"), "id long"), "id"
    ) == [7, 8]


def test_overwriting_table_from_itself_backs_up_previous_version(spark, lake, tmp_path):
    stored_df = lake.sink_table("numbers", spark.range(2))
    lake.sink_table("numbers", stored_df.select((col("id") + 5).alias("shifted")))
    assert lake.names() == lake.registered_tables() == ["numbers"]
    assert values(lake.sql("SELECT * FROM numbers"), "shifted") == [5, 6]
    [backup_path] = (tmp_path / "lake" / "tables" / BACKUP_FOLDER).glob("*/numbers")
    assert values(spark.read.parquet(str(backup_path)), "id") == [0, 1]


def test_overwritten_batch_is_backed_up_and_excluded_from_reads_and_ingestion(
    spark, tmp_path
):
    root = tmp_path / "raw" / "visits"
    sink_dated_batch(batch(spark, 1, "2025-01-01", "2025-01-15"), str(root))
    sink_dated_batch(batch(spark, 2, "2025-01-15"), str(root))
    assert values(scan_dated_batches(spark, str(root), ["id"]), "id") == ["1", "2"]
    source_files = values(
        RawFolder(spark, str(root.parent)).list_files(), "source_file"
    )
    assert [file.split("/")[2] for file in source_files] == [
        "ingestion_date=2025-01-01",
        "ingestion_date=2025-01-15",
    ]
    assert [file.read_text() for file in (root / BACKUP_FOLDER).rglob("*.csv")] == [
        "id\n1\n"
    ]


def test_no_partition_is_overwritten_if_any_contains_unmanaged_files(spark, tmp_path):
    files = {
        "ingestion_date=2025-01-01/part-0.csv": "id\n1\n",
        "ingestion_date=2025-01-15/theirs.csv": "id\n2\n",
    }
    write_files(tmp_path, files)
    with pytest.raises(FileExistsError):
        sink_dated_batch(batch(spark, 3, "2025-01-01", "2025-01-15"), str(tmp_path))
    assert {
        str(file.relative_to(tmp_path)): file.read_text()
        for file in tmp_path.rglob("*.csv")
    } == files


def test_restores_previous_folder_if_staging_rename_fails(spark, tmp_path):
    write_files(tmp_path, {"table/part-0": "earlier"})
    with pytest.raises(Exception, match="draft"), replacing(
        Location(spark, str(tmp_path / "table"))
    ):
        pass
    assert (tmp_path / "table" / "part-0").read_text() == "earlier"
