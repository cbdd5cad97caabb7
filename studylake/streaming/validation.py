"""Streaming validation of incoming records against stored parent tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from studylake.functions.aggregates import sums
from studylake.jobs.incremental import ARRIVAL_QUARANTINE, quarantine_arrivals
from studylake.operators.duplicates import split_duplicate_candidates
from studylake.operators.joins import lookup
from studylake.operators.reshape import union_batches
from studylake.plans.silver import check_with_prefilter, resolve_late_visits
from studylake.session import run_concurrently
from studylake.settings import DEFAULTS, Settings
from studylake.sources.lake import Lake
from studylake.sources.scratch import Materializer, stay_lazy
from studylake.streaming.runner import (
    INITIAL_BATCH_LABEL,
    foreach_batch_writer,
    create_empty_batch,
)

LIVE_LAB_RESULTS = "silver_lab_results_live"
LIVE_VISITS = "silver_visits_live"


def validate_lab_results(
    lab_results: DataFrame,
    valid_subjects: DataFrame,
    lake: Lake,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Return a writer that appends valid lab results to `LIVE_LAB_RESULTS` and quarantines violations."""

    def validate_batch(
        batch_df: DataFrame, batch_label: str, materialize: Materializer
    ) -> None:
        validation = check_with_prefilter(
            "lab_results", batch_df, {"subjects": valid_subjects}, settings
        ).kept(materialize)
        run_concurrently(
            lake.spark,
            lambda: lake.append_batch(LIVE_LAB_RESULTS, batch_label, validation.valid),
            lambda: quarantine_arrivals(lake, validation, batch_label),
        )

    if not {LIVE_LAB_RESULTS, ARRIVAL_QUARANTINE} <= set(lake.names()):
        validate_batch(create_empty_batch(lab_results), INITIAL_BATCH_LABEL, stay_lazy)
    return foreach_batch_writer(lab_results, lake, "labs", validate_batch)


def track_current_visits(
    visits: DataFrame,
    valid_subjects: DataFrame,
    sites: DataFrame,
    lake: Lake,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Return a writer that upserts each visit's preferred version and `valid_versions` count into `LIVE_VISITS`.

    Stored and incoming versions are ranked by lineage, so the result does not depend on arrival order.
    """
    target_table = lake.keyed(LIVE_VISITS, ["visit_id"])

    def upsert_batch(
        batch_df: DataFrame, batch_label: str, materialize: Materializer
    ) -> None:
        validation = check_with_prefilter(
            "visits", batch_df, {"subjects": valid_subjects, "sites": sites}, settings
        ).kept(materialize)
        incoming_df = validation.valid.withColumn("valid_versions", lit(1).cast("long"))
        existing_df = materialize(target_table.read_matching(incoming_df, batch_label))
        candidates_df, unique_df = split_duplicate_candidates(
            union_batches([incoming_df, existing_df]), ["visit_id"]
        )
        deduplicated_df = resolve_late_visits(
            candidates_df.drop("valid_versions"), settings
        )
        version_counts_df = candidates_df.groupBy("visit_id").agg(
            *sums("valid_versions")
        )
        updates_df = lookup(
            deduplicated_df, version_counts_df, "visit_id", match_nulls=True
        ).unionByName(unique_df)
        run_concurrently(
            lake.spark,
            lambda: quarantine_arrivals(lake, validation, batch_label),
            lambda: target_table.upsert(batch_label, updates_df),
        )

    if not target_table.has(INITIAL_BATCH_LABEL):
        upsert_batch(create_empty_batch(visits), INITIAL_BATCH_LABEL, stay_lazy)
    return foreach_batch_writer(visits, lake, "visits", upsert_batch)
