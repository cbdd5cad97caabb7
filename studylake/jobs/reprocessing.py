"""Revalidation after repairing misspelt foreign keys."""

from studylake.datasets import Tables
from studylake.jobs.refresh import changing_silver, store_validated
from studylake.plans.repairs import (
    REFERENCES,
    RepairedSilver,
    get_suspect_records,
    build_repair_log,
)
from studylake.plans.silver import Silver
from studylake.settings import DEFAULTS, Settings
from studylake.sources.lake import Lake
from studylake.sources.scratch import Materializer

REPAIR_LOG = "quarantine_repairs"


def reprocess(
    bronze: Tables, lake: Lake, materialize: Materializer, settings: Settings = DEFAULTS
) -> RepairedSilver:
    """Rebuild `REPAIR_LOG`, the quarantine and the Silver tables with foreign keys, and return the repaired Silver layer.

    Bronze is not modified, so the job is idempotent and a regular validation reverts the repairs.
    """
    with changing_silver(lake, settings):
        original_silver = Silver(bronze, settings, materialize)
        repair_log_df = lake.sink_table(
            REPAIR_LOG,
            build_repair_log(bronze, materialize, get_suspect_records(original_silver)),
        )
        repaired_silver = RepairedSilver(original_silver, repair_log_df)
        store_validated(repaired_silver, lake, REFERENCES)
    return repaired_silver
