"""Verify that jobs shuffle only the IDs of valid records, and full records only where required."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sha2

from studylake.datasets import DATASETS, LINEAGE_COLUMNS
from studylake.jobs import incremental, refresh
from studylake.plans.silver import Silver, check, check_with_prefilter
from studylake.queries import all_queries
from studylake.queries.inputs import make_scratch_materializer
from studylake.sources.tables import scan_bronze_folder
from tests.support import (
    assert_tables_equal,
    to_multiset,
    create_bronze_tables,
    measure_shuffle_bytes,
    landed,
    collect_stage_metrics,
    run_reference_sql,
)

VISITS = 2000
BYTES_PER_VISIT = 2000

# Shuffle limit per query, as a multiple of the visits table size. Bucketing visits into a keyed table costs 1x.
SHUFFLE_BUDGETS = {
    "quarantine_reprocessing": 0.8,
    "silver_incremental_refresh": 0.8,
    "stream_visit_corrections": 1.8,
    "gold_compliance_incremental": 0.8,
    "dashboard_from_stored_reports": 0.8,
    "query_layers": 0.8,
    "silver_validation": 0.8,
    "gold_reporting": 0.8,
    "silver_visits_upsert": 1.8,
    "stream_site_risk": 1.8,
}


@pytest.fixture(scope="module")
def heavy_visits(tmp_path_factory) -> str:
    """Write a synthetic trial whose visits are padded with random file names to dominate the data size."""
    folder = tmp_path_factory.mktemp("heavy")
    rng = random.Random(1)
    defaults = {
        "study_id": "T",
        "site_id": "S",
        "ingested_at_utc": "2025-01-01T00:00:00+00:00",
        "source_file": "a.csv",
    }
    second_run = {"ingested_at_utc": "2025-02-01T00:00:00+00:00"}
    visits = [
        {
            "visit_id": f"V{n}",
            "subject_id": f"P{n % 400}",
            "completion_status": "missed",
        }
        for n in range(VISITS)
    ]
    visits += [
        {**visit, **second_run, "completion_status": "completed"}
        for visit in visits[:10]
    ]
    visits += [
        {"visit_id": "V20", "subject_id": " p20", **second_run},
        {"subject_id": "P1", "site_id": None},
        {},
    ]
    visits += [{"subject_id": "P2"}, {"subject_id": "P3", **second_run}]
    records = {
        "studies": [{"study_name": "Alder"}],
        "sites": [{}],
        "subjects": [
            *({"subject_id": f"P{n}"} for n in range(400)),
            {"subject_id": "P30", **second_run},
        ],
        "visits": [
            {**visit, "source_file": rng.randbytes(BYTES_PER_VISIT // 2).hex()}
            for visit in visits
        ],
        "lab_results": [
            {"subject_id": subject_id, "lab_status": "complete"}
            for subject_id in ("P1", "P30", "p2", None)
        ],
        "protocol_deviations": [{}, {"site_id": "s"}],
    }
    for name, rows in records.items():
        columns = (*DATASETS[name].columns, *LINEAGE_COLUMNS)
        schema = pa.schema(
            (column, pa.int64() if column == "source_row" else pa.string())
            for column in columns
        )
        numbered_rows = [
            {**defaults, "source_row": row_number, **row}
            for row_number, row in enumerate(rows, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_valid_visits_are_not_shuffled_for_lookups(spark, heavy_visits, set_conf, name):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = run_reference_sql(name, heavy_visits)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: assert_tables_equal(all_queries()[name](spark, heavy_visits), expected),
    )
    assert 0 < shuffle_bytes / (VISITS * BYTES_PER_VISIT) < SHUFFLE_BUDGETS[name]


def test_run_exceeding_prefilter_capacity_shuffles_few_stored_visits(
    spark, lake, heavy_visits, set_conf, monkeypatch
):
    initial_bronze = {
        name: scan_bronze_folder(spark, heavy_visits)[name]
        for name in ("sites", "subjects", "visits")
    }
    refresh.validate(initial_bronze, lake)
    run_defaults = {"site_id": "S", "ingested_at_utc": "2025-03-01T00:00:00+00:00"}
    visit_ids = ["V50", None, *(f"W{n}" for n in range(VISITS))]
    visits = [
        {**run_defaults, "visit_id": visit_id, "subject_id": "P5"}
        for visit_id in visit_ids
    ]
    new_bronze = create_bronze_tables(
        spark, subjects=[{**run_defaults, "subject_id": "P40"}], visits=visits
    )
    increments = {name: new_bronze[name] for name in initial_bronze}

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("studylake.operators.joins._FILTER_WORDS", 16)
    assert (
        measure_shuffle_bytes(
            spark, lambda: incremental.apply_incremental_run(lake, increments, "large")
        )
        < VISITS * BYTES_PER_VISIT / 2
    )
    expected_df = Silver(
        {
            name: initial_bronze[name].unionByName(increments[name])
            for name in initial_bronze
        }
    )["visits"]
    assert to_multiset(
        lake.scan_table("silver_visits").select(*expected_df.columns)
    ) == to_multiset(expected_df)


def test_validation_writes_valid_visits_once(spark, lake, heavy_visits):
    stages = collect_stage_metrics(
        spark, lambda: refresh.validate(scan_bronze_folder(spark, heavy_visits), lake)
    )
    assert (
        0.9
        < sum(stage.outputBytes() for stage in stages) / (VISITS * BYTES_PER_VISIT)
        < 1.4
    )
    assert_tables_equal(
        lake.scan_table("silver_visits"),
        run_reference_sql("silver_visits", heavy_visits),
    )


def test_duplicate_visits_are_quarantined_without_shuffling_full_records(
    spark, heavy_visits, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bronze = {
        name: scan_bronze_folder(spark, heavy_visits)[name]
        for name in ("sites", "subjects", "visits")
    }
    duplicates_df = (
        bronze["visits"]
        .filter("source_row > 50")
        .withColumn("source_row", col("source_row") + 2 * VISITS)
    )
    bronze["visits"] = bronze["visits"].union(duplicates_df)
    quarantine_df = Silver(bronze, keep=make_scratch_materializer(spark)).quarantine()
    assert (
        measure_shuffle_bytes(spark, quarantine_df.collect)
        < VISITS * BYTES_PER_VISIT / 2
    )
    assert to_multiset(quarantine_df) == to_multiset(Silver(bronze).quarantine())


def test_parent_keys_are_shuffled_once(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    subjects_df = spark.range(20_000).select(
        sha2(col("id").cast("string"), 256).alias("subject_id")
    )
    subject_ids = [subjects_df.first().subject_id, "unknown", None]
    lab_results_df = landed(
        spark,
        "lab_results",
        *(
            {"subject_id": subject_id, "lab_status": "complete"}
            for subject_id in subject_ids
        ),
    )
    parents = {"subjects": subjects_df}
    expected = to_multiset(check("lab_results", lab_results_df, parents).records)

    def run_prefiltered_check():
        assert (
            to_multiset(
                check_with_prefilter(
                    "lab_results",
                    lab_results_df,
                    parents,
                    keep=make_scratch_materializer(spark),
                ).records
            )
            == expected
        )

    assert measure_shuffle_bytes(
        spark, run_prefiltered_check
    ) < 1.5 * measure_shuffle_bytes(spark, subjects_df.distinct().count)
