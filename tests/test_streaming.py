"""Streams that are stopped at the worst moment: after writing a batch, before recording that they did."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from studylake.plans.silver import Silver
from studylake.queries import streams
from studylake.sources.keyed_table import KeyedTable
from studylake.sources.lake import Lake
from studylake.sources.raw_folder import RawFolder
from studylake.streaming import landing, reports, runner
from tests.dirty_trial import write_table
from tests.support import create_bronze_tables, landed, values, write_files


@pytest.fixture
def crashes(monkeypatch):
    """Fails the second micro-batch once, right after its first write, and restarts the stream."""
    happened, drain = [], runner.drain

    def then_crash(write):
        def wrapped(self, *arguments):
            write(self, *arguments)
            if not happened and any(
                isinstance(each, str) and each.endswith("-1") for each in arguments
            ):
                happened.append(write.__name__)
                raise OSError("machine lost")

        return wrapped

    def drain_with_restart(writer):
        try:
            drain(writer)
        except StreamingQueryException as error:
            assert "machine lost" in str(error)
            drain(writer)

    monkeypatch.setattr(KeyedTable, "upsert", then_crash(KeyedTable.upsert))
    monkeypatch.setattr(Lake, "append_batch", then_crash(Lake.append_batch))
    monkeypatch.setattr(runner, "drain", drain_with_restart)
    monkeypatch.setattr(streams, "drain", drain_with_restart)
    return happened


def test_a_resent_subject_is_taken_back_once(spark, lake, tmp_path):
    parents = Silver(
        create_bronze_tables(
            spark, studies=[{"study_id": "T"}], sites=[{"site_id": "S"}]
        )
    )
    subject = {
        "subject_id": "P",
        "site_id": "S",
        "study_id": "T",
        "subject_status": "active",
    }

    def enrolled_after(*subjects) -> int:
        batch = landed(spark, "subjects", *subjects)
        batch.write.parquet(str(tmp_path / "subjects"), mode="append")
        stream = runner.read_parquet_stream(
            spark, str(tmp_path / "subjects"), batch.schema
        )
        runner.drain(
            reports.track_enrolment(stream, parents["studies"], parents["sites"], lake)
        )
        return lake.scan_table(reports.LIVE_ENROLMENT).first().enrolled_subjects

    assert enrolled_after(subject, {**subject, "subject_id": "Q"}) == 2
    assert enrolled_after({**subject, "site_id": None, "study_id": "other"}) == 1
    assert enrolled_after(subject) == 1


def test_an_old_file_that_appears_late_is_landed_with_its_new_columns(
    spark, lake, tmp_path
):
    raw = RawFolder(spark, str(tmp_path / "raw"))
    write_files(
        tmp_path / "raw",
        {"sites/b.csv": "site_id\nS1\n", "sites/c.csv": "site_id\nS2\n"},
    )
    runner.drain(landing.ingest_new_files(raw, lake, files_per_batch=1))

    write_files(
        tmp_path / "raw",
        {"sites/a.csv": "remark,site_id\nnew,S3\n", "visits/nothing.csv": ""},
    )
    os.utime(tmp_path / "raw" / "sites" / "a.csv", (86_400, 86_400))
    for _ in range(2):
        runner.drain(landing.ingest_new_files(raw, lake))
    assert values(lake.scan_table("bronze_sites"), "site_id", "remark") == [
        ("S1", None),
        ("S2", None),
        ("S3", "new"),
    ]


def test_with_nothing_to_land_there_are_no_rows(spark, tmp_path):
    write_table(tmp_path, "landing_lines", [])
    totals = streams.stream_bronze_landing(spark, str(tmp_path), waves=1)
    assert (len(totals.columns), totals.count()) == (6, 0)


def test_joins_within_a_batch_can_split_hot_keys(spark, lake, dirty_bronze):
    adaptive = []

    def note(batch, label, keep):
        adaptive.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    runner.replay(
        [dirty_bronze["sites"]],
        lambda sites: runner.foreach_batch_writer(sites, lake, "probe", note),
        waves=1,
    )
    assert adaptive == ["true"]
