"""Tests for reports and dashboard metrics: edge cases, sort order and column pruning."""

import re

from studylake.plans import dashboard, gold, outcomes
from studylake.plans.silver import Silver
from studylake.queries import report_steps, reports
from tests.support import (
    to_multiset,
    create_bronze_tables,
    get_executed_plan,
    run_reference_sql,
    values,
)


def reports_of(bronze):
    silver = Silver(bronze)
    return gold.build_reports(silver, lambda: outcomes.predict_all_outcomes(silver))


def test_site_without_activity_has_null_rates_and_zero_risk(spark):
    other_study_subject = {"subject_id": "P", "site_id": "S", "study_id": "other"}
    site = {"site_id": "S", "study_id": "T", "target_enrolment": "10"}
    bronze = create_bronze_tables(spark, sites=[site], subjects=[other_study_subject])
    (row,) = gold.site_operational_risk(Silver(bronze)).collect()
    assert tuple(row) == (
        "T",
        "S",
        None,
        None,
        10,
        0,
        0.0,
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        0.0,
    )


def test_empty_tables_produce_zero_valued_metrics(spark, lake):
    gold_tables = lake.refresh_layer(reports_of(create_bronze_tables(spark)))
    assert to_multiset(dashboard.kpis(gold_tables)) == to_multiset(
        [("All studies", *[0] * 10)]
    )
    assert to_multiset(
        dashboard.retention_metrics(gold_tables[gold.QUALITY_AUDIT.name]).drop(
            "dataset"
        )
    ) == {(0, 0, 0, 0, None): 6}
    assert gold.compute_control_totals(gold_tables).count() == 40


def test_reports_match_declared_schemas(spark, dirty_bronze):
    for name, report_df in reports_of(dirty_bronze).items():
        assert (
            report_df.dtypes
            == spark.createDataFrame([], gold.REPORTS[name].schema).dtypes
        )


def test_single_study_kpis_match_row_in_unfiltered_kpis(lake, dirty_bronze):
    gold_tables = lake.refresh_layer(reports_of(dirty_bronze))
    study_rows = [
        row
        for row in dashboard.kpis(gold_tables).collect()
        if row.selection != "All studies"
    ]
    top_study = max(study_rows, key=lambda row: row.total_visits)
    assert dashboard.kpis(gold_tables, top_study.selection).collect() == [top_study]

    filtered_df = dashboard.filter_by_study(
        gold_tables[gold.COMPLIANCE.name],
        gold_tables[gold.ENROLMENT.name],
        top_study.selection,
    )
    assert (
        filtered_df.agg(*dashboard.kpi_visits()).first().total_visits
        == top_study.total_visits
        > 0
    )
    assert dashboard.kpis(gold_tables, "no such study").collect() == []


def test_sorted_reports_have_expected_order(spark, dirty_data):
    for query in (
        report_steps.sort_report,
        report_steps.rank_sites_by_risk,
        report_steps.rank_visit_types,
    ):
        expected = run_reference_sql(query.__name__, dirty_data).fetchall()
        assert [tuple(row)[:3] for row in query(spark, dirty_data).collect()] == [
            row[:3] for row in expected
        ]
    scores = [
        row.operational_risk_score
        for row in report_steps.rank_sites_by_risk(spark, dirty_data, True).collect()
    ]
    assert scores == sorted(scores)


def test_top_risk_sites_breaks_ties_by_ascending_site_id(spark):
    bronze = create_bronze_tables(
        spark, sites=[{"site_id": site_id} for site_id in (None, "b", "a", "B")]
    )
    top_sites_df = gold.top_risk_sites(gold.site_operational_risk(Silver(bronze)), k=2)
    assert values(top_sites_df, "risk_position", "site_id") == [(1, "B"), (2, "a")]


def test_site_risk_prunes_unused_columns(spark, small_data, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(reports.gold_site_operational_risk(spark, small_data))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns_read = {
        field.partition(":")[0]
        for schema in read_schemas
        for field in schema.split(",")
    }
    assert "completion_status" in columns_read
    assert not columns_read & {
        "visit_name",
        "source_system",
        "ingestion_date",
        "age_band",
        "consent_date",
        "category",
    }
