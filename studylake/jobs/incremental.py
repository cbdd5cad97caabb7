"""Incremental jobs that apply new ingestion runs to stored tables without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, Tables
from studylake.jobs.refresh import changing_silver
from studylake.operators.deltas import (
    SIGN_COLUMN,
    apply_change,
    compute_net_change,
    with_sign,
)
from studylake.operators.joins import lookup, lookup_few
from studylake.operators.reshape import union_batches
from studylake.plans import gold
from studylake.plans.history import SilverHistory
from studylake.plans.revalidation import QUARANTINE_KEY, SILVER_KEYS, Revalidation
from studylake.plans.silver import (
    QUARANTINE,
    Checked,
    to_quarantine_schema,
    get_visit_upserts,
)
from studylake.session import map_concurrently, run_concurrently
from studylake.settings import DEFAULTS, Settings
from studylake.sources.keyed_table import DELETED, KeyedTable
from studylake.sources.lake import Lake
from studylake.sources.scratch import make_parquet_materializer, workspace

# Violations detected between full refreshes. A refresh detects them again and writes them to `quarantine_records`.
ARRIVAL_QUARANTINE = "quarantine_arrivals"


def quarantine_arrivals(lake: Lake, checked_batch: Checked, batch_label: str) -> None:
    """Append a batch's violations to `ARRIVAL_QUARANTINE`. Replaying the same batch is a no-op."""
    lake.append_batch(
        ARRIVAL_QUARANTINE,
        f"{checked_batch.dataset.name}-{batch_label}",
        to_quarantine_schema(checked_batch.violations),
    )


def upsert_visits(
    lake: Lake, checked_batch: Checked, batch_label: str, settings: Settings = DEFAULTS
) -> KeyedTable:
    """Upsert a new batch's valid visits into `silver_visits` and quarantine the invalid ones.

    Incoming rows are compared only with stored rows that share their id, and are written only if they take precedence.
    Stored visits are not revalidated; use `apply_incremental_run` if the run also contains sites or subjects.
    """
    visits_table = lake.keyed("silver_visits", ["visit_id"])
    with workspace(lake.spark, "upsert") as staging_dir:
        checked_batch = checked_batch.kept(make_parquet_materializer(staging_dir))
        upserts_df = get_visit_upserts(
            visits_table.read_matching(checked_batch.valid, batch_label),
            checked_batch.valid,
            settings,
        )
        run_concurrently(
            lake.spark,
            lambda: quarantine_arrivals(lake, checked_batch, batch_label),
            lambda: visits_table.upsert(batch_label, upserts_df),
        )
    return visits_table


def apply_incremental_run(
    lake: Lake, new_records: Tables, run_label: str, settings: Settings = DEFAULTS
) -> dict[str, KeyedTable]:
    """Apply `new_records` to the Silver and quarantine tables, with the same result as a full validation.

    `new_records` holds the newly ingested records of every dataset the lake has validated; earlier
    Bronze data is not read. The compliance report, if stored, is kept in sync with the visits. Only changed
    rows are written. Every table is read at its version before `run_label`, so the call is idempotent,
    even after a failure between table writes. Returns the tables keyed by name.
    """
    silver = {
        name: lake.keyed(f"silver_{name}", SILVER_KEYS[name]) for name in new_records
    }
    tables = {f"silver_{name}": table for name, table in silver.items()}
    tables[QUARANTINE] = lake.keyed(QUARANTINE, QUARANTINE_KEY)
    if gold.COMPLIANCE.name in lake.names():
        tables[gold.COMPLIANCE.name] = lake.keyed(
            gold.COMPLIANCE.name, gold.COMPLIANCE_KEY
        )

    with changing_silver(lake, settings, run_label), workspace(
        lake.spark, "run"
    ) as staging_dir:
        materialize = make_parquet_materializer(staging_dir)
        revalidation = Revalidation(
            new_records,
            silver,
            tables[QUARANTINE].read(run_label),
            run_label,
            settings,
            materialize,
        )

        def get_table_changes(name: str) -> DataFrame:
            if name == QUARANTINE:
                return _compute_changes(*revalidation.quarantine(), QUARANTINE_KEY)
            if name != gold.COMPLIANCE.name:
                dataset = name.removeprefix("silver_")
                return _compute_changes(
                    revalidation[dataset].before,
                    revalidation[dataset].after,
                    SILVER_KEYS[dataset],
                )
            signed_visits_df = union_batches(
                [
                    with_sign(revalidation["visits"].before, -1),
                    with_sign(revalidation["visits"].after, 1),
                ]
            )
            counts_df = gold.visit_status_counts(
                signed_visits_df, col(SIGN_COLUMN), on_time_days=settings.on_time_days
            )
            net_change_df = materialize(
                compute_net_change(
                    counts_df, gold.COMPLIANCE_KEY, gold.COMPLIANCE_COUNTS
                )
            )
            updated_df = apply_change(
                tables[name].read_matching(net_change_df, run_label),
                net_change_df,
                gold.COMPLIANCE_KEY,
                True,
            )
            return gold.with_compliance_rates(updated_df).withColumn(
                DELETED, col("total_visits") == 0
            )

        pending_tables = [
            name for name, table in tables.items() if not table.has(run_label)
        ]
        map_concurrently(
            lake.spark,
            lambda name: tables[name].upsert(run_label, get_table_changes(name)),
            pending_tables,
        )
    return tables


def store_audit_history(
    lake: Lake, bronze: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite `gold_data_quality_history` with the audit of every run, so no run is duplicated."""
    return lake.sink_table(
        "gold_data_quality_history", SilverHistory(bronze, settings).quality_audit()
    )


def _compute_changes(
    before_df: DataFrame, after_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Diff two snapshots into upserts and deletes. Bronze records are immutable, so source file and row identify them."""
    upserts_df = lookup_few(
        after_df,
        before_df,
        list(dict.fromkeys(keys + ARRIVAL_ORDER_COLUMNS)),
        "left_anti",
        match_nulls=True,
    )
    deletes_df = lookup(before_df, after_df, keys, "left_anti", match_nulls=True)
    return union_batches(
        [
            upserts_df.withColumn(DELETED, lit(False)),
            deletes_df.withColumn(DELETED, lit(True)),
        ]
    )
