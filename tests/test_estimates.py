"""Tests that approximate queries match exact results within their error bounds."""

import pytest

from studylake.datasets import DATASETS
from studylake.queries import audits, deliveries, operations
from tests.support import run_reference_sql


@pytest.fixture(params=["medium_data", "dirty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_result(reference_name: str, data_dir: str, query: str) -> list[tuple]:
    return run_reference_sql(reference_name, data_dir).query("result", query).fetchall()


def test_column_profile_is_within_error_bounds(spark, data_dir):
    row_counts = dict(
        query_exact_result(
            "bronze_records",
            data_dir,
            "SELECT dataset, count(*) FROM result GROUP BY ALL",
        )
    )
    query = """
        SELECT dataset, column_name, count(*), max(length(raw_value)), count(DISTINCT raw_value)
        FROM result GROUP BY ALL"""
    expected = {
        row[:2]: row[2:] for row in query_exact_result("bronze_values", data_dir, query)
    }
    rows = deliveries.approx_column_profile(spark, data_dir).collect()
    assert len(rows) == sum(len(dataset.columns) for dataset in DATASETS.values())
    for row in rows:
        non_null_count, max_length, distinct_count = expected.get(
            (row.dataset, row.column_name), (0, None, 0)
        )
        assert (row.records, row.null_values) == (
            row_counts[row.dataset],
            row_counts[row.dataset] - non_null_count,
        )
        assert row.max_length == max_length
        assert row.approx_distinct == pytest.approx(distinct_count, rel=0.05)


def test_delay_quantiles_are_within_error_bounds(spark, data_dir):
    query = """
        SELECT study_id, list(actual_date - scheduled_date) FROM result
        WHERE completion_status = 'completed' AND actual_date - scheduled_date IS NOT NULL GROUP BY ALL"""
    delays = dict(query_exact_result("silver_visits", data_dir, query))
    rows = operations.approx_visit_delay_quantiles(spark, data_dir).collect()
    assert {row.study_id: row.measured_visits for row in rows} == {
        study: len(values) for study, values in delays.items()
    }
    for study, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays[study]
            assert (
                sum(delay < estimate for delay in delays[study])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(delay <= estimate for delay in delays[study])
                >= (quantile - 0.005) * count
            )


def test_distinct_subject_counts_are_within_error_bounds(spark, data_dir):
    query = """
        SELECT ['study_month', 'study', 'month', 'all'][grouping(study_id, month) + 1], study_id, month,
            count(*), count(DISTINCT subject_id)
        FROM (SELECT *, date_trunc('month', actual_date)::DATE AS month FROM result)
        WHERE completion_status = 'completed' AND actual_date IS NOT NULL GROUP BY CUBE (study_id, month)"""
    expected = {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05))
        for row in query_exact_result("silver_visits", data_dir, query)
    }
    rows = operations.approx_subjects_seen(spark, data_dir).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in rows} == expected


def test_frequent_rejected_keys_are_within_error_bounds(spark, data_dir):
    query = """
        SELECT dataset, failure_rule, rejected_id, count(*), sum(count(*)) OVER (PARTITION BY dataset, failure_rule)
        FROM (SELECT *, if(failure_rule = 'unknown_site_id', site_id, subject_id) AS rejected_id FROM result)
        WHERE failure_rule LIKE 'unknown%' AND rejected_id IS NOT NULL GROUP BY 1, 2, 3"""
    expected = {
        row[:3]: row[3:]
        for row in query_exact_result("quarantine_records", data_dir, query)
    }
    actual = {
        tuple(row[:3]): row
        for row in audits.approx_frequent_rejected_keys(spark, data_dir).collect()
    }
    assert (
        actual.keys()
        >= {key for key, (count, total) in expected.items() if count >= 0.02 * total}
        != set()
    )
    for key, row in actual.items():
        count, total = expected[key]
        assert row.rule_records == total
        assert count >= 0.01 * total >= abs(row.approx_records - count)
