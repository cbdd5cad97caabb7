"""Incrementally maintained streaming reports. Each micro-batch upserts only the affected report rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from studylake.datasets import LINEAGE_COLUMNS, PROTOCOL_DEVIATIONS, VISITS
from studylake.operators.deltas import (
    SIGN_COLUMN,
    apply_change,
    compute_net_change,
    with_sign,
)
from studylake.operators.duplicates import dedupe_keep_first
from studylake.operators.joins import distinct_keys, lookup
from studylake.operators.reshape import union_batches, union_labelled
from studylake.operators.rules import violates_any
from studylake.plans import gold
from studylake.plans.silver import (
    check_protocol_deviations,
    check_with_prefilter,
    check_subjects,
    clean_records,
    resolve_stored_visits,
)
from studylake.plans.sites import weekly_deviations
from studylake.session import run_concurrently
from studylake.settings import DEFAULTS, Settings
from studylake.sources.lake import Lake
from studylake.sources.scratch import Materializer
from studylake.streaming.runner import (
    INITIAL_BATCH_LABEL,
    foreach_batch_writer,
    create_empty_batch,
)

LIVE_ENROLMENT = "gold_trial_enrolment_live"
LIVE_SITE_RISK = "gold_site_operational_risk_live"
LIVE_WEEKLY_DEVIATIONS = "gold_weekly_deviations_live"

_STREAMED_SITE_COUNTS = (
    "total_visits",
    "overdue_visits",
    "missed_visits",
    "protocol_deviations",
)


def track_enrolment(
    subjects: DataFrame,
    studies: DataFrame,
    sites: DataFrame,
    lake: Lake,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Maintain `LIVE_ENROLMENT` as the enrolment report of all subjects seen so far.

    A state table stores every subject ID seen, so a counted subject is retracted if a duplicate arrives.
    """
    state_table = lake.keyed("state_subjects_seen", ["subject_id"])
    report_table = lake.keyed(LIVE_ENROLMENT, ["study_id"])
    report_table.upsert(
        INITIAL_BATCH_LABEL, gold.trial_enrolment(studies, create_empty_batch(subjects))
    )

    def process_batch(
        batch_df: DataFrame, label: str, materialize: Materializer
    ) -> None:
        validation = check_subjects(batch_df, sites, settings)
        subject_columns = ["subject_id", "study_id", "subject_status"]
        incoming_df = validation.records.select(
            *subject_columns, (~violates_any(validation.rules)).alias("counted")
        )
        existing_df = state_table.read_matching(
            batch_df.select(*subject_columns, lit(False).alias("counted")), label
        )
        signed_df = union_batches(
            [with_sign(existing_df, -1), with_sign(incoming_df, 1)]
        )

        # Prefer the stored row: incoming rows with its ID are duplicates, and it may need to be retracted.
        deduped_df = materialize(
            dedupe_keep_first(
                signed_df, ["subject_id"], [SIGN_COLUMN, *subject_columns]
            )
        )
        state_df = deduped_df.withColumn(
            "counted", col("counted") & (col(SIGN_COLUMN) > 0)
        ).drop(SIGN_COLUMN)
        counts_df = gold.study_status_counts(
            deduped_df.filter("counted"), col(SIGN_COLUMN)
        )
        delta_df = compute_net_change(counts_df, ["study_id"], gold.ENROLMENT_COUNTS)
        updates_df = gold.with_enrolment_progress(
            apply_change(
                report_table.read(label), delta_df, ["study_id"], new_keys=False
            )
        )
        run_concurrently(
            lake.spark,
            lambda: state_table.upsert(label, state_df),
            lambda: report_table.upsert(label, updates_df),
        )

    return foreach_batch_writer(subjects, lake, "enrolment", process_batch)


def track_site_risk(
    visits: DataFrame,
    deviations: DataFrame,
    valid_subjects: DataFrame,
    sites: DataFrame,
    lake: Lake,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Maintain `LIVE_SITE_RISK` as the risk report of all visits and deviations seen so far.

    The two streams run as one query, so the report has a single writer. A state table stores the current
    version of each visit, so its contribution can be retracted when a correction supersedes it. The
    report also holds `screen_failed_subjects`, which is needed for rescoring.
    """
    state_table = lake.keyed("state_visits_counted", ["visit_id"])
    report_table = lake.keyed(LIVE_SITE_RISK, ["site_id"])

    def compute_risk_scores(activity_df: DataFrame) -> DataFrame:
        return gold.score_sites(
            activity_df, settings.risk_weights, also=["screen_failed_subjects"]
        )

    enrolment_df = gold.join_site_rollups(
        sites, gold.aggregate_subjects_by_site(valid_subjects)
    )
    report_table.upsert(
        INITIAL_BATCH_LABEL,
        compute_risk_scores(
            enrolment_df.withColumns(
                dict.fromkeys(_STREAMED_SITE_COUNTS, lit(0).cast("long"))
            )
        ),
    )

    def process_batch(
        batch_df: DataFrame, label: str, materialize: Materializer
    ) -> None:
        parent_tables = {"subjects": valid_subjects, "sites": sites}
        incoming_df = check_with_prefilter(
            VISITS.name,
            batch_df.filter(col("feed") == VISITS.name),
            parent_tables,
            settings,
        ).valid
        incoming_df = materialize(
            incoming_df.select(
                "visit_id",
                *gold.SITE_KEY,
                "completion_status",
                "is_late_arriving",
                *LINEAGE_COLUMNS
            )
        )
        existing_df = materialize(state_table.read_matching(incoming_df, label))
        state_table.upsert(
            label, resolve_stored_visits(incoming_df.unionByName(existing_df), settings)
        )

        checked_deviations = check_protocol_deviations(
            batch_df.filter(col("feed") == PROTOCOL_DEVIATIONS.name), sites, settings
        )
        signed_df = with_sign(state_table.written(label), 1).unionByName(
            with_sign(existing_df, -1)
        )
        counts_df = union_batches(
            [
                gold.aggregate_visits_by_site(signed_df, col(SIGN_COLUMN)),
                with_sign(
                    gold.aggregate_deviations_by_site(checked_deviations.valid), 1
                ),
            ]
        )
        delta_df = compute_net_change(counts_df, gold.SITE_KEY, _STREAMED_SITE_COUNTS)
        report_table.upsert(
            label,
            compute_risk_scores(
                apply_change(
                    report_table.read(label), delta_df, gold.SITE_KEY, new_keys=False
                )
            ),
        )

    feeds = {
        VISITS.name: VISITS.declared(visits),
        PROTOCOL_DEVIATIONS.name: PROTOCOL_DEVIATIONS.declared(deviations),
    }
    return foreach_batch_writer(
        union_labelled(feeds, "feed"), lake, "risk", process_batch
    )


def count_weekly_deviations(
    deviations: DataFrame, sites: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Maintain `LIVE_WEEKLY_DEVIATIONS`. Spark's state store holds one row per site and week.

    There is no watermark, so state is unbounded: read `deviations` in a session with `ROCKSDB_STATE_CONF`.
    Unknown sites are filtered out after aggregation, when even a high-volume site has only a few rows.
    """
    report_table = lake.keyed(LIVE_WEEKLY_DEVIATIONS, ["site_id", "week_start"])

    def aggregate_weekly(df: DataFrame) -> DataFrame:
        return weekly_deviations(clean_records(df, PROTOCOL_DEVIATIONS, settings))

    def process_batch(
        batch_df: DataFrame, label: str, materialize: Materializer
    ) -> None:
        report_table.upsert(
            label,
            lookup(
                materialize(batch_df),
                distinct_keys(sites, "site_id"),
                "site_id",
                "left_semi",
            ),
        )

    report_table.upsert(
        INITIAL_BATCH_LABEL, aggregate_weekly(create_empty_batch(deviations))
    )
    return foreach_batch_writer(
        aggregate_weekly(deviations), lake, "deviations", process_batch
    ).outputMode("update")
