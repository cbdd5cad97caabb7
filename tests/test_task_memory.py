"""Verify that per-task memory usage does not grow with input size."""

import re

import pyarrow.parquet as pq

from studylake.queries import operations
from studylake.sources.csv_exports import scan_dated_batches, sink_dated_batch
from tests.support import (
    to_multiset,
    create_bronze_tables,
    get_executed_plan,
    landed,
    collect_stage_metrics,
)


def test_dated_batches_are_written_without_buffering_rows(spark, tmp_path):
    records = [
        {"visit_id": f"V{n}", "ingestion_date": f"2025-01-{n % 20 + 10}"}
        for n in range(200)
    ]
    visits_df = landed(spark, "visits", *records).select("visit_id", "ingestion_date")
    original_conf = spark.conf.getAll
    stages = collect_stage_metrics(
        spark, lambda: sink_dated_batch(visits_df, str(tmp_path))
    )
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert to_multiset(
        scan_dated_batches(spark, str(tmp_path), ["visit_id"])
    ) == to_multiset(visits_df)
    assert spark.conf.getAll == original_conf


def test_schedule_gaps_shuffle_partitions_scale_with_input_size(spark, tmp_path):
    bronze = create_bronze_tables(
        spark,
        sites=[{"site_id": "S"}],
        subjects=[{"subject_id": "P", "site_id": "S"}],
        visits=[
            {"visit_id": f"V{n}", "subject_id": "P", "site_id": "S"} for n in range(256)
        ],
    )

    def count_shuffle_partitions(num_files: int) -> int:
        for name in ("sites", "subjects", "visits"):
            folder = tmp_path / str(num_files) / f"{name}.parquet"
            arrow_table = bronze[name].toArrow()
            folder.mkdir(parents=True)
            for index in range(min(num_files, len(arrow_table))):
                pq.write_table(arrow_table.slice(index, 1), folder / f"{index}.parquet")
        gaps_df = operations.visit_schedule_gaps(spark, str(tmp_path / str(num_files)))
        assert to_multiset(gaps_df) == to_multiset(
            [("P", None, None, None, num_files, "unplanned")]
        )
        return min(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\), ENSURE", get_executed_plan(gaps_df)
                ),
            )
        )

    assert count_shuffle_partitions(256) >= 8 * count_shuffle_partitions(4)
