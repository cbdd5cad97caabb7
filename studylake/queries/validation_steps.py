"""Queries that run individual cleaning steps and validation rules in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, VISITS
from studylake.functions import dates, parsing
from studylake.functions.aggregates import count_rows
from studylake.operators import duplicates, joins, rules
from studylake.operators.reshape import union_labelled
from studylake.plans import silver
from studylake.queries.inputs import load_bronze, load_silver
from studylake.settings import DEFAULTS, Settings


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw status with its record count and normalised value."""
    counts_df = _count_raw_values(
        spark,
        data_dir,
        {spec.name: spec.status for spec in DATASETS.values() if spec.status},
    )
    return counts_df.withColumn("cleaned", parsing.normalize_status(col("raw_value")))


def parse_late_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw late-arrival flag with its record count and parsed boolean value."""
    counts_df = _count_raw_values(spark, data_dir, {"visits": "is_late_arriving"})
    return counts_df.withColumn("cleaned", parsing.parse_late_flag(col("raw_value")))


def try_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw planned or target enrolment with its record count and parsed integer value."""
    counts_df = _count_raw_values(
        spark, data_dir, {"studies": "planned_enrolment", "sites": "target_enrolment"}
    )
    return counts_df.withColumn("cleaned", parsing.try_cast_int(col("raw_value")))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date columns of the Bronze visits, leaving other columns unchanged."""
    return silver.parse_dates(load_bronze(spark, data_dir)["visits"], VISITS.dates)


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze visit's window: the earliest accepted date and the latest on-time date."""
    scheduled_date = col("scheduled_date")
    return parse_dates(spark, data_dir).select(
        "visit_id",
        *ARRIVAL_ORDER_COLUMNS,
        dates.shift_date(scheduled_date, -DEFAULTS.early_visit_days).alias(
            "window_opens"
        ),
        dates.shift_date(scheduled_date, DEFAULTS.on_time_days).alias("window_closes"),
    )


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format Bronze visit dates as ISO strings for downstream use, blanking unparseable dates."""
    return parse_dates(spark, data_dir).withColumns(
        {name: dates.format_iso_date(col(name)) for name in VISITS.dates}
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct site IDs that foreign keys may reference."""
    return joins.distinct_keys(load_bronze(spark, data_dir)["sites"], "site_id")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Bronze sites, keeping the first-arriving record for each site unchanged."""
    return duplicates.dedupe_keep_first(
        load_bronze(spark, data_dir)["sites"], ["site_id"], ARRIVAL_ORDER_COLUMNS
    )


def rule_missing_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects with a missing site ID."""
    return _get_rule_violations(spark, data_dir, "subjects", silver.MISSING_SITE)


def fk_subject_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects that reference an unknown site."""
    return _get_rule_violations(spark, data_dir, "subjects", silver.UNKNOWN_SITE)


def rule_duplicate_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of each duplicated subject."""
    return _get_rule_violations(spark, data_dir, "subjects", silver.DUPLICATE_SUBJECT)


def fk_visit_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that do not reference a validated subject."""
    return _get_rule_violations(spark, data_dir, "visits", silver.UNKNOWN_SUBJECT)


def fk_visit_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that do not reference a known site."""
    return _get_rule_violations(spark, data_dir, "visits", silver.UNKNOWN_SITE)


def rule_early_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that took place more than the allowed number of days before their scheduled date."""
    return _get_rule_violations(spark, data_dir, "visits", silver.EARLY_VISIT)


def rule_superseded_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid versions of each visit that has more than one."""
    checked_visits = silver.with_superseded_rule(
        load_silver(spark, data_dir).checked["visits"]
    )
    return checked_visits.only(silver.SUPERSEDED_VISIT).violations


def fk_lab_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results that do not reference a validated subject."""
    return _get_rule_violations(spark, data_dir, "lab_results", silver.UNKNOWN_SUBJECT)


def rule_lab_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results with an unsupported status."""
    return _get_rule_violations(
        spark, data_dir, "lab_results", silver.INVALID_LAB_STATUS
    )


def fk_deviation_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return protocol deviations that do not reference a known site."""
    return _get_rule_violations(
        spark, data_dir, "protocol_deviations", silver.UNKNOWN_SITE
    )


def keep_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit versions that pass every rule, before deduplication."""
    return load_silver(spark, data_dir).checked["visits"].valid


def resolve_late_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top-ranked valid version of each visit, using the tie-break in `settings`."""
    return silver.resolve_late_visits(keep_valid_rows(spark, data_dir), settings)


def tag_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected visit versions, one row per violated rule, with column types preserved."""
    return load_silver(spark, data_dir).checked["visits"].violations


def stringify_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise rejected visit versions to the string format stored in the quarantine table."""
    return rules.stringify_record(tag_quarantine(spark, data_dir), keep=["source_row"])


def union_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the violations that reject a record across all datasets. Superseded visits are excluded."""
    return silver.to_quarantine_schema(
        *(
            checked.violations
            for checked in load_silver(spark, data_dir).checked.values()
        )
    )


def _count_raw_values(
    spark: SparkSession, data_dir: str, column_by_dataset: dict[str, str]
) -> DataFrame:
    bronze = load_bronze(spark, data_dir)
    value_dfs = {
        dataset: DATASETS[dataset]
        .complete(bronze[dataset])
        .select(col(column).alias("raw_value"))
        for dataset, column in column_by_dataset.items()
    }
    return (
        union_labelled(value_dfs, "dataset")
        .groupBy("dataset", "raw_value")
        .agg(count_rows("records"))
    )


def _get_rule_violations(
    spark: SparkSession, data_dir: str, dataset: str, rule: str
) -> DataFrame:
    return load_silver(spark, data_dir).checked[dataset].only(rule).violations
