"""Queries for change history and incremental processing of ingestion runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, when

from studylake.datasets import DATASETS, Tables
from studylake.jobs import incremental, refresh
from studylake.operators.joins import split_by_bloom_filter
from studylake.operators.reshape import union_labelled
from studylake.plans import audits, gold, history
from studylake.plans.history import SilverHistory, is_ingested_as_of, get_last_two_runs
from studylake.plans.silver import (
    QUARANTINE,
    check_with_prefilter,
    resolve_stored_visits,
)
from studylake.queries.inputs import (
    load_bronze,
    load_settings,
    load_silver,
    make_scratch_materializer,
)
from studylake.sources.lake import Lake


def silver_visits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver visits from prior runs, upsert the latest run, and return the merge action per visit."""
    silver = load_silver(spark, data_dir)
    lake = Lake.scratch(spark)
    visits = silver.bronze["visits"]
    materialize = make_scratch_materializer(spark)
    parent_tables = {
        "sites": silver.bronze["sites"],
        "subjects": materialize(silver["subjects"].select("subject_id")),
    }
    previous_run, latest_run = get_last_two_runs(visits)
    is_prior = is_ingested_as_of(previous_run)
    run_label = f"run-{latest_run}"
    prior_checked, latest_checked = (
        check_with_prefilter(
            "visits", visits.filter(condition), parent_tables, silver.settings
        )
        for condition in (is_prior, ~is_prior)
    )

    deduplicated_visits = resolve_stored_visits(
        materialize(prior_checked.valid), silver.settings
    )
    lake.keyed("silver_visits", ["visit_id"]).replace("earlier", deduplicated_visits)
    return incremental.upsert_visits(
        lake, latest_checked, run_label, silver.settings
    ).merge_report(run_label)


def gold_compliance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compliance report for prior runs, apply the latest run, and return the merge action per group."""
    bronze = load_bronze(spark, data_dir)
    settings = load_settings(spark, data_dir)
    lake = Lake.scratch(spark)
    prior_tables, latest_tables, run_label = _split_latest_run(
        {name: bronze[name] for name in ("sites", "subjects", "visits")}
    )
    refresh.validate(prior_tables, lake, settings)
    visits = lake.scan_table("silver_visits")
    lake.sink_table(
        gold.COMPLIANCE.name, gold.visit_compliance(visits, settings.on_time_days)
    )
    return incremental.apply_incremental_run(lake, latest_tables, run_label, settings)[
        gold.COMPLIANCE.name
    ].merge_report(run_label)


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and quarantine tables for prior runs, apply the latest run, and return the merge action per row."""
    settings = load_settings(spark, data_dir)
    lake = Lake.scratch(spark)
    prior_tables, latest_tables, run_label = _split_latest_run(
        load_bronze(spark, data_dir, undeclared=True)
    )
    refresh.validate(prior_tables, lake, settings)
    tables = incremental.apply_incremental_run(lake, latest_tables, run_label, settings)

    # Only rows with keys that the run may have affected need to be compared.
    before, after, unchanged = {}, {}, {}
    for name, table in tables.items():
        changed_keys = table.changed_keys(run_label)
        before[name], unchanged[name] = split_by_bloom_filter(
            table.read(run_label), changed_keys, changed_keys.columns
        )
        after[name] = table.read(among=changed_keys)

    def get_record_outcomes(snapshot: Tables) -> DataFrame:
        return audits.record_outcomes(
            {name: snapshot[f"silver_{name}"] for name in DATASETS},
            snapshot[QUARANTINE],
        )

    outcomes = union_labelled(
        {
            "deleted": get_record_outcomes(before),
            "inserted": get_record_outcomes(after),
        },
        "if_alone",
    )
    merge_action = when(count("*") == 2, "unchanged").when(
        bool_or(col("if_alone") == "deleted"), "deleted"
    )
    diff = outcomes.groupBy(*outcomes.columns[1:]).agg(
        merge_action.otherwise("inserted").alias("merge_action")
    )
    return diff.unionByName(
        get_record_outcomes(unchanged).withColumn("merge_action", lit("unchanged"))
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver records that the latest run inserted, released from quarantine or retracted."""
    bronze = load_bronze(spark, data_dir)
    previous_run, _ = get_last_two_runs(*bronze.values())
    return SilverHistory(bronze, load_settings(spark, data_dir)).change_feed(
        since=previous_run
    )


def visit_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective version of each visit after each ingestion run."""
    return history.visit_version_history(
        load_silver(spark, data_dir).checked["visits"].valid
    )


def quality_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data quality audit snapshot for each ingestion run and return the stored table."""
    bronze = load_bronze(spark, data_dir)
    settings = load_settings(spark, data_dir)
    return incremental.store_audit_history(Lake.scratch(spark), bronze, settings)


def _split_latest_run(bronze: Tables) -> tuple[Tables, Tables, str]:
    """Return the records from prior runs, the records from the latest run, and the latest run's label."""
    previous_run, latest_run = get_last_two_runs(*bronze.values())
    prior_tables = {
        name: table.filter(is_ingested_as_of(previous_run))
        for name, table in bronze.items()
    }
    return (
        prior_tables,
        {
            name: table.filter(col(history.RUN_COLUMN) == latest_run)
            for name, table in bronze.items()
        },
        f"run-{latest_run}",
    )
