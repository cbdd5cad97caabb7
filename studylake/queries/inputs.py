"""Helpers for loading tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.datasets import DATASETS, Tables
from studylake.jobs import refresh
from studylake.lazy import LazyMapping
from studylake.plans import gold
from studylake.plans.outcomes import predict_all_outcomes
from studylake.plans.silver import Silver
from studylake.session import map_concurrently
from studylake.settings import DEFAULTS, Settings
from studylake.sources.lake import Lake
from studylake.sources.line_archive import ARCHIVE_SCHEMA, restore_files
from studylake.sources.raw_folder import RawFolder
from studylake.sources.scratch import (
    Materializer,
    new_scratch_folder,
    make_parquet_materializer,
)
from studylake.sources.tables import scan_bronze_folder, scan_parquet

# Default reference date for determining which worklist items are due.
DEFAULT_AS_OF_DATE = date(2025, 5, 5)


def load_bronze(spark: SparkSession, data_dir: str, undeclared: bool = False) -> Tables:
    """Load the six Bronze tables from a lake or a directory of `<dataset>.parquet` files.

    Queries read only declared columns to keep their output schema stable. Jobs set `undeclared` to read all columns.
    """
    if not Lake.exists(spark, data_dir):
        return scan_bronze_folder(spark, data_dir, undeclared)
    stored_tables = Lake(spark, data_dir).layer("bronze")
    return stored_tables if undeclared else _select_declared_columns(stored_tables)


def get_lake_if_current(spark: SparkSession, data_dir: str, stage: str) -> Lake | None:
    """Return the lake at `data_dir` if it exists and `stage` has run and is up to date, otherwise None."""
    if not Lake.exists(spark, data_dir):
        return None
    lake = Lake(spark, data_dir)
    return lake if refresh.is_current(lake, stage) else None


def load_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Load the lake's settings, or return the defaults if `data_dir` is not a lake."""
    return (
        refresh.load_stored_settings(Lake(spark, data_dir))
        if Lake.exists(spark, data_dir)
        else DEFAULTS
    )


def load_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Load the stored Silver layer if it is up to date, otherwise build it lazily from Bronze."""
    lake = get_lake_if_current(spark, data_dir, "validate")
    stored_tables = _select_declared_columns(lake.layer("silver")) if lake else None
    return Silver(
        load_bronze(spark, data_dir),
        load_settings(spark, data_dir),
        stored=stored_tables,
    )


def load_reports(spark: SparkSession, data_dir: str) -> Tables:
    """Load the four stored reports if they are up to date, otherwise build them lazily from `load_silver`."""
    if lake := get_lake_if_current(spark, data_dir, "report"):
        return refresh.load_stored_reports(lake)
    silver = load_silver(spark, data_dir)
    return gold.build_reports(
        silver, lambda: predict_all_outcomes(silver), silver.settings
    )


def load_materialized_reports(spark: SparkSession, data_dir: str) -> Tables:
    """Like `load_reports`, but a rebuild validates each dataset only once. Use when reading several reports."""
    if get_lake_if_current(spark, data_dir, "report"):
        return load_reports(spark, data_dir)
    silver = Silver(
        load_bronze(spark, data_dir),
        load_settings(spark, data_dir),
        make_scratch_materializer(spark),
    )
    write_table = Lake.scratch(spark).sink_table
    reports = gold.build_reports(
        silver, lambda: predict_all_outcomes(silver), silver.settings, write_table
    )
    return map_concurrently(spark, reports.__getitem__, reports)


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw file lines from `data_dir`."""
    return scan_parquet(spark, data_dir, "landing_lines", ARCHIVE_SCHEMA)


def restore_raw_folder(spark: SparkSession, data_dir: str) -> RawFolder:
    """Restore the archived raw files to a landing directory in scratch space."""
    landing_dir = new_scratch_folder(spark, "drop")
    restore_files(read_line_archive(spark, data_dir), landing_dir)
    return RawFolder(spark, landing_dir / "raw", restored=True)


def make_scratch_materializer(spark: SparkSession) -> Materializer:
    """Create a materializer that writes to scratch space, so results stay readable after the query returns."""
    return make_parquet_materializer(new_scratch_folder(spark, "staged"))


def _select_declared_columns(layer: Tables) -> Tables:
    return LazyMapping(DATASETS, lambda name: DATASETS[name].declared(layer[name]))
