"""Tests that each corpus pipeline stage is applied and clean documents are packed into sequences."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import assert_true, col, lit, when

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support import values

BENCHMARK_ITEM = generate_text(99, 25)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, "12 34 !!"),
    (21, generate_text(4, 70_000) + " more"),
    (22, f"{generate_text(22, 80)}\n{BENCHMARK_ITEM}"),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def corpus(spark, rows):
    return with_colliding_columns(documents(spark, rows)).withColumn(
        "lang", when(col("doc_id") != 7, "xx")
    )


def test_each_stage_drops_expected_documents(spark, data_dir):
    docs, remaining_ids = corpus(spark, ROWS), {}
    input_columns = docs.columns
    for stage_name, stage_func in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage_func(spark, docs, data_dir).write.parquet(f"{data_dir}/{stage_name}")
        docs = spark.read.parquet(f"{data_dir}/{stage_name}")
        remaining_ids[stage_name] = values(
            docs.filter("start = 0") if stage_name == "packing" else docs, "doc_id"
        )
    assert remaining_ids == {
        "language_id": [4, 5, 5, 6, 7, 7, 10, 21, 22, None, None],
        "exact_dedup": [4, 5, 7, 7, 10, 21, 22, None],
        "near_dedup": [4, 5, 7, 7, 10, 22, None],
        "decontamination": [4, 5, 7, 7, 10, None],
        "packing": [4, 5, 7, 7, 10, None],
    }


def test_failed_job_resumes_after_last_completed_stage(spark, data_dir, monkeypatch):
    documents(spark, [(1, "one"), (2, "two")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    started_stages = []

    def filter_docs(spark, docs, sf_dir):
        started_stages.append("first")
        return docs.filter("doc_id = 2")

    def fail_once(spark, docs, sf_dir):
        started_stages.append("second")
        return docs.filter(
            assert_true(lit(started_stages.count("second") > 1), "stopped").isNull()
        )

    stages = [("first", filter_docs), ("second", fail_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    args = [data_dir, f"{data_dir}/sequences", "--work", f"{data_dir}/work"]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(args)
    corpus_pipeline.main(args)
    assert started_stages == ["first", "second", "second"]
    assert values(spark.read.parquet(f"{data_dir}/sequences"), "n_tokens") == [2]

    documents(spark, [(3, "three")]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{data_dir}/work")


def test_empty_corpus_returns_no_rows(spark, data_dir):
    corpus(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
