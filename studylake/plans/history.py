"""Point-in-time validation results for each ingestion run, computed without replaying every run.

A run is a distinct `ingested_at_utc`. A record's result for a rule can change at most twice: it
starts passing once both it and its required parent are ingested, and stops when a duplicate of its
subject arrives. Each record therefore has one validity period per rule, from which all history is derived.

Window functions here operate on rows already reduced to one per id and run, so heavily duplicated
ids do not cause skew.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, Tables
from studylake.functions.aggregates import sums
from studylake.lazy import LazyMapping
from studylake.operators.duplicates import dedupe_keep_first
from studylake.operators.joins import flag_parent_exists, lookup
from studylake.operators.reshape import union_batches, union_labelled
from studylake.operators.rules import Rule
from studylake.plans.silver import (
    clean_records,
    rule_early_visit,
    rule_lab_status,
    visit_precedence_order,
)
from studylake.settings import DEFAULTS, Settings

RUN_COLUMN = "ingested_at_utc"
RETRACTED = "retracted"

_AUDIT_COUNTS = ("bronze_records", "silver_records", "quarantine_rule_violations")


class _Period(NamedTuple):
    """The half-open interval of runs [`start`, `end`). A null start means empty, a null end open-ended."""

    start: Column
    end: Column

    @classmethod
    def since(cls, start: Column) -> "_Period":
        return cls(start, lit(None).cast("string"))

    @classmethod
    def unless_broken(cls, rule: Rule) -> "_Period":
        return cls.since(when(~rule.broken, col(RUN_COLUMN)))

    @classmethod
    def common(cls, *periods: "_Period") -> "_Period":
        """Intersect `periods`, starting no earlier than the record's ingestion. Both bounds are null if empty."""
        ingested = cls.since(col(RUN_COLUMN))
        if not periods:
            return ingested
        starts, ends = zip(ingested, *periods)
        start, end = greatest(*starts), least(*ends)
        overlaps = reduce(and_, (bound.isNotNull() for bound in starts)) & (
            end.isNull() | (start < end)
        )
        return cls(when(overlaps, start), when(overlaps, end))


class _Timeline(NamedTuple):
    """Cleaned records with `valid_from` and `valid_to`, and the periods in which they pass each rule."""

    records: DataFrame
    passes: list[_Period]


def get_last_two_runs(*tables: DataFrame) -> tuple[str | None, str | None]:
    """Return the previous and latest runs across `tables`, each None if absent. Triggers a Spark job."""
    runs = (
        union_batches(table.select(RUN_COLUMN) for table in tables)
        .distinct()
        .orderBy(desc(RUN_COLUMN))
        .take(2)
    )
    latest, previous, *_ = [*(run for (run,) in runs), None, None]
    return previous, latest


def is_ingested_as_of(run: str | None, timestamp_col: str = RUN_COLUMN) -> Column:
    """Return whether `timestamp_col` is at or before `run`. False if `run` is None or the timestamp is null."""
    return (col(timestamp_col) <= lit(run).cast("string")).eqNullSafe(True)


class SilverHistory:
    """Per-run change history of the Silver layer, derived from the six Bronze tables."""

    def __init__(self, bronze: Tables, settings: Settings = DEFAULTS):
        self._bronze = bronze
        self._settings = settings
        self._timelines = LazyMapping(
            DATASETS, lambda name: self._timeline(name, bronze[name])
        )
        self._preference = {
            "studies": ARRIVAL_ORDER_COLUMNS,
            "sites": ARRIVAL_ORDER_COLUMNS,
            "visits": visit_precedence_order(settings),
        }

    def changes(self, name: str, since: str | None) -> DataFrame:
        """Return a dataset's cleaned records that were added to or removed from Silver by runs after `since`.

        `change_type` is `added` for a record ingested in those runs, `released` for an older record that
        became valid or became the selected version, and `retracted` for a record that was removed.
        """
        valid_before = is_ingested_as_of(since, "valid_from") & ~is_ingested_as_of(
            since, "valid_to"
        )
        valid_after = col("valid_from").isNotNull() & col("valid_to").isNull()
        if name == "visits":
            timeline = self._timeline(name, self._affected_visits(since))
        else:
            timeline = self._timelines[name]

        if name in self._preference:
            snapshots = explode(
                array(when(valid_before, False), when(valid_after, True))
            )
            candidates = timeline.records.withColumn("_after", snapshots).filter(
                col("_after").isNotNull()
            )
            deduped = dedupe_keep_first(
                candidates, [DATASETS[name].key, "_after"], self._preference[name]
            )
            snapshot_count = count("_after").over(
                Window.partitionBy(*ARRIVAL_ORDER_COLUMNS)
            )
            changed = deduped.withColumn("_won", snapshot_count).filter(
                col("_won") == 1
            )
        else:
            changed = timeline.records.filter(valid_before != valid_after).withColumn(
                "_after", valid_after
            )
        change_type = (
            when(~col("_after"), RETRACTED)
            .when(is_ingested_as_of(since), "released")
            .otherwise("added")
        )
        return changed.select(
            *DATASETS[name].columns,
            *ARRIVAL_ORDER_COLUMNS,
            change_type.alias("change_type"),
        )

    def change_feed(self, since: str | None) -> DataFrame:
        """Union the `changes` of all six datasets, identifying each record by its source file and row."""
        feeds = {
            name: self.changes(name, since).select(
                col(dataset.key).alias("record_id"),
                *ARRIVAL_ORDER_COLUMNS,
                "change_type",
            )
            for name, dataset in DATASETS.items()
        }
        return union_labelled(feeds, "dataset")

    def quality_audit(self) -> DataFrame:
        """Return the data quality audit as of each run, with six rows per `run_at`."""
        deltas = union_labelled(
            {name: self._audit_steps(name) for name in DATASETS}, "dataset"
        )
        runs = union_batches(
            self._bronze[name].select(col(RUN_COLUMN).alias("run_at"))
            for name in DATASETS
        ).distinct()
        run_dataset_pairs = runs.withColumn("dataset", explode(lit(list(DATASETS))))
        run_deltas = (
            union_batches([deltas, run_dataset_pairs])
            .groupBy("run_at", "dataset")
            .agg(*sums(*_AUDIT_COUNTS))
        )
        cumulative_window = Window.partitionBy("dataset").orderBy("run_at")
        return run_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _AUDIT_COUNTS}
        )

    def _timeline(self, name: str, bronze_df: DataFrame) -> _Timeline:
        records = clean_records(
            DATASETS[name].declared(bronze_df), DATASETS[name], self._settings
        )
        site_period = _Period.since(col("site_from"))
        subject_period = _Period(col("subject_from"), col("subject_to"))
        rule_periods = []
        if name == "subjects":
            records = self._with_site(
                lookup(
                    records, self._second_deliveries(), "subject_id", match_nulls=True
                )
            )
            # A subject without a known site violates exactly one of the two site rules.
            rule_periods = [site_period, _Period(col(RUN_COLUMN), col("resent_at"))]
        elif name == "visits":
            records = self._with_site(self._with_subject(records))
            not_early_period = _Period.unless_broken(
                rule_early_visit(self._settings.early_visit_days)
            )
            rule_periods = [site_period, subject_period, not_early_period]
        elif name == "lab_results":
            records = self._with_subject(records)
            rule_periods = [
                subject_period,
                _Period.unless_broken(rule_lab_status(self._settings.lab_statuses)),
            ]
        elif name == "protocol_deviations":
            records = self._with_site(records)
            rule_periods = [site_period]
        validity = _Period.common(*rule_periods)
        return _Timeline(
            records.withColumns(
                {"valid_from": validity.start, "valid_to": validity.end}
            ),
            rule_periods,
        )

    def _first_site_deliveries(self) -> DataFrame:
        return (
            self._bronze["sites"]
            .groupBy("site_id")
            .agg(F.min(RUN_COLUMN).alias("site_from"))
        )

    def _second_deliveries(self) -> DataFrame:
        """Return the run in which each subject's first duplicate arrived. Spark plans this as a window group limit."""
        row_num = row_number().over(
            Window.partitionBy("subject_id").orderBy(RUN_COLUMN)
        )
        ranked = self._bronze["subjects"].select(
            "subject_id", col(RUN_COLUMN).alias("resent_at"), row_num.alias("place")
        )
        return ranked.filter(col("place") == 2).drop("place")

    def _with_site(self, records: DataFrame) -> DataFrame:
        return lookup(records, self._first_site_deliveries(), "site_id")

    def _with_subject(self, records: DataFrame) -> DataFrame:
        ever_valid = self._timelines["subjects"].records.filter(
            col("valid_from").isNotNull()
        )
        period_cols = [
            col("valid_from").alias("subject_from"),
            col("valid_to").alias("subject_to"),
        ]
        return lookup(
            records, ever_valid.select("subject_id", *period_cols), "subject_id"
        )

    def _affected_visits(self, since: str | None) -> DataFrame:
        """Return all versions of the visits that have a new version or a changed parent after `since`."""
        visits = self._bronze["visits"]
        changed_subjects = self.changes("subjects", since).select("subject_id")
        new_sites = self._first_site_deliveries().filter(
            ~is_ingested_as_of(since, "site_from")
        )
        flagged = flag_parent_exists(
            flag_parent_exists(visits, changed_subjects, "subject_id", "_by_subject"),
            new_sites,
            "site_id",
            "_by_site",
        )
        affected = flagged.filter(
            ~is_ingested_as_of(since) | col("_by_subject") | col("_by_site")
        )
        return lookup(
            visits,
            affected.select("visit_id").distinct(),
            "visit_id",
            "left_semi",
            match_nulls=True,
        )

    def _audit_steps(self, name: str) -> DataFrame:
        """Return the per-run deltas of the dataset's three audit counts."""
        records, rule_periods = self._timelines[name]
        validity = _Period(col("valid_from"), col("valid_to"))

        def build_delta(
            run_at: Column, bronze: int = 0, silver: int = 0, violations: int = 0
        ) -> Column:
            delta_cols = (
                lit(delta).alias(count_col)
                for count_col, delta in zip(_AUDIT_COUNTS, (bronze, silver, violations))
            )
            return struct(run_at.alias("run_at"), *delta_cols)

        def aggregate_deltas(deltas: list[Column], *keys: str) -> DataFrame:
            events = records.select(*keys, inline(array(*deltas))).filter(
                col("run_at").isNotNull()
            )
            return events.groupBy(*keys, "run_at").agg(*sums(*_AUDIT_COUNTS))

        # A record violates each rule from ingestion onwards, except during the period in which it passes.
        violation_deltas = [
            build_delta(col(RUN_COLUMN), bronze=1, violations=len(rule_periods))
        ]
        for period in map(_Period.common, rule_periods):
            violation_deltas += [
                build_delta(period.start, violations=-1),
                build_delta(period.end, violations=1),
            ]
        silver_deltas = [
            build_delta(validity.start, silver=1),
            build_delta(validity.end, silver=-1),
        ]
        if name not in self._preference:
            return aggregate_deltas(violation_deltas + silver_deltas)

        # An id counts once in Silver while it has any valid version; a visit is also quarantined while it has several.
        key = DATASETS[name].key
        current_count = F.sum("silver_records").over(
            Window.partitionBy(key).orderBy("run_at")
        )
        version_counts = aggregate_deltas(silver_deltas, key).withColumn(
            "now", current_count
        )
        current_count = col("now")
        previous_count = col("now") - col("silver_records")

        def count_quarantined(version_count: Column) -> Column:
            return when(
                lit(name == "visits") & (version_count > 1), version_count
            ).otherwise(0)

        id_deltas = version_counts.select(
            "run_at",
            (least(current_count, lit(1)) - least(previous_count, lit(1))).alias(
                "silver_records"
            ),
            (
                count_quarantined(current_count) - count_quarantined(previous_count)
            ).alias("quarantine_rule_violations"),
        )
        return union_batches([aggregate_deltas(violation_deltas), id_deltas])


def visit_version_history(
    valid_versions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history: every visit version that was ever current, with `valid_from` and `valid_to`.

    A newer run supersedes an older one unless only the older is a late correction. A run's top-ranked
    version therefore becomes current exactly when it is a correction or no correction precedes it.
    """
    top_per_run = dedupe_keep_first(
        valid_versions, ["visit_id", RUN_COLUMN], visit_precedence_order(settings)
    )
    visit_window = Window.partitionBy("visit_id").orderBy(RUN_COLUMN)
    flagged = top_per_run.withColumn(
        "_corrected", F.max("is_late_arriving").over(visit_window)
    )
    return flagged.filter(col("is_late_arriving") | ~col("_corrected")).select(
        "visit_id",
        row_number().over(visit_window).cast("long").alias("version_no"),
        col(RUN_COLUMN).alias("valid_from"),
        lead(RUN_COLUMN).over(visit_window).alias("valid_to"),
        "subject_id",
        "site_id",
        "actual_date",
        "completion_status",
        "is_late_arriving",
        *ARRIVAL_ORDER_COLUMNS,
    )
