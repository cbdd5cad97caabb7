"""Full refresh: ingest raw files into Bronze, validate into Silver, and build the Gold reports.

Each stage overwrites all of its tables, so it is idempotent, even after a partial failure.
The lake tracks which stages are stale, and a stage cannot run while an upstream stage is stale.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from studylake.datasets import DATASETS, Tables
from studylake.lazy import LazyMapping
from studylake.plans import gold
from studylake.plans.bronze import landed_records
from studylake.plans.outcomes import stored_outcomes
from studylake.plans.silver import QUARANTINE, Silver
from studylake.session import map_concurrently
from studylake.settings import DEFAULTS, Settings
from studylake.sources.csv_exports import scan_report_csv, sink_report_csv
from studylake.sources.lake import Lake
from studylake.sources.raw_folder import RawFolder
from studylake.sources.scratch import make_parquet_materializer, workspace

STAGES = ("land", "validate", "report")


class StaleLayerError(RuntimeError):
    """Raised when an upstream stage failed or has not been rerun since its input was overwritten."""


def utc_now() -> str:
    """Return the current UTC time as a fixed-width ISO-8601 string, so that runs sort chronologically."""
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")


def land(raw_folder: RawFolder, lake: Lake, ingested_at: str | None = None) -> None:
    """Overwrite the six `bronze_<dataset>` tables with the CSV files in a drop folder.

    All files are scanned first, so a dataset with no files or an unterminated quote
    fails the job before any table is modified.
    """
    ingested_at = ingested_at or utc_now()

    def read_dataset(name: str) -> DataFrame:
        return landed_records(
            raw_folder.scan_datasets([name]), DATASETS[name], ingested_at
        )

    store_bronze(map_concurrently(lake.spark, read_dataset, DATASETS), lake)


def store_bronze(bronze: Tables, lake: Lake) -> None:
    """Overwrite the six `bronze_<dataset>` tables with records that already have lineage columns."""
    with running_stage(lake, "land"):
        lake.refresh_layer({f"bronze_{name}": bronze[name] for name in DATASETS})


def validate(bronze: Tables, lake: Lake, settings: Settings = DEFAULTS) -> None:
    """Rebuild the six `silver_<dataset>` tables and the quarantine table.

    Records that may be quarantined are materialized once for both outputs. The rest are written directly to Silver.
    """
    with changing_silver(lake, settings), workspace(
        lake.spark, "validation"
    ) as staging_dir:
        store_validated(
            Silver(bronze, settings, make_parquet_materializer(staging_dir)),
            lake,
            bronze,
        )


def store_validated(silver: Silver, lake: Lake, datasets: Iterable[str]) -> None:
    """Overwrite the Silver tables for `datasets` and the quarantine table."""

    def write_table(name: str) -> None:
        lake.sink_table(
            name,
            (
                silver.quarantine()
                if name == QUARANTINE
                else silver[name.removeprefix("silver_")]
            ),
        )

    map_concurrently(
        lake.spark, write_table, [*(f"silver_{name}" for name in datasets), QUARANTINE]
    )


def report(bronze: Tables, lake: Lake, settings: Settings = DEFAULTS) -> None:
    """Rebuild the four Gold tables and their sorted CSV exports from the stored Silver layer."""
    with running_stage(lake, "report"):
        silver = lake.layer("silver")
        get_outcomes = partial(
            stored_outcomes, bronze, silver, lake.scan_table(QUARANTINE)
        )
        reports = gold.build_reports(silver, get_outcomes, settings, lake.sink_table)

        def export_report(name: str) -> None:
            sink_report_csv(
                gold.REPORTS[name].sort(reports[name]), lake.export_path(name)
            )

        map_concurrently(lake.spark, export_report, reports)


def refresh(
    raw_folder: RawFolder | None,
    lake: Lake,
    settings: Settings = DEFAULTS,
    stages: Sequence[str] = STAGES,
) -> None:
    """Run the given stages in pipeline order, each reading the stored output of its upstream stages."""
    unknown_stages = set(stages) - set(STAGES)
    if unknown_stages:
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {list(STAGES)}"
        )
    if "land" in stages:
        if raw_folder is None:
            raise ValueError("Landing needs the raw folder")
        land(raw_folder, lake)
    if "validate" in stages:
        validate(lake.layer("bronze"), lake, settings)
    if "report" in stages:
        report(lake.layer("bronze"), lake, settings)


def load_stored_reports(lake: Lake) -> Tables:
    """Lazily load the four Gold tables and the quarantine table."""
    return LazyMapping([*gold.REPORTS, QUARANTINE], lake.scan_table)


def load_stored_settings(lake: Lake) -> Settings:
    """Load the settings from the lake's last validation, or the defaults if none are stored."""
    settings_file = lake.root / "settings.json"
    return (
        Settings.from_dict(json.loads(settings_file.read_text()))
        if settings_file.exists()
        else DEFAULTS
    )


def load_exported_reports(lake: Lake) -> Tables:
    """Lazily load the four CSV exports using the report schemas."""
    return LazyMapping(
        gold.REPORTS,
        lambda name: scan_report_csv(
            lake.spark, lake.export_path(name), gold.REPORTS[name].schema
        ),
    )


def get_stale_stages(lake: Lake) -> list[str]:
    """Return the stages that started but did not complete, or whose input has since been overwritten."""
    marker = lake.root / "outdated.json"
    return (
        json.loads(marker.read_text() or json.dumps(STAGES)) if marker.exists() else []
    )


def is_current(lake: Lake, stage: str) -> bool:
    """Return whether the stage has completed since its input last changed."""
    return (lake.root / "outdated.json").exists() and stage not in get_stale_stages(
        lake
    )


@contextmanager
def running_stage(lake: Lake, name: str) -> Iterator[None]:
    """Mark a stage as stale while it runs, and its downstream stages as stale until they are rerun."""
    stage_index = STAGES.index(name)
    stale_upstream = [
        stage for stage in get_stale_stages(lake) if stage in STAGES[:stage_index]
    ]
    if stale_upstream:
        raise StaleLayerError(
            f"Run '{stale_upstream[0]}' on {lake.root} before '{name}'"
        )
    marker = lake.root / "outdated.json"
    marker.write_text(json.dumps(STAGES[stage_index:]))
    yield
    marker.write_text(json.dumps(STAGES[stage_index + 1 :]))


@contextmanager
def changing_silver(
    lake: Lake, settings: Settings, run: str | None = None
) -> Iterator[None]:
    """Track a full validation or the incremental run labelled `run`, and save `settings` to the lake on success.

    An incremental run depends on the stored tables, so it is rejected if another job left them partially written.
    """
    marker = lake.root / "unfinished.txt"
    if run and marker.exists() and marker.read_text() not in ("", run):
        raise StaleLayerError(
            f"'{marker.read_text()}' stopped midway on {lake.root}; repeat it or validate in full"
        )
    with running_stage(lake, "validate"):
        marker.write_text(run or "validate")
        yield
        (lake.root / "settings.json").write_text(settings.to_json())
        marker.write_text("")
