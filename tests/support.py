"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from studylake.datasets import DATASETS, LINEAGE_COLUMNS
from studylake.queries.sql import plain_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def landed(spark: SparkSession, dataset: str, *records: dict) -> DataFrame:
    """Create a Bronze table for a single run and source file. Columns missing from a record are null."""
    columns = list(
        dict.fromkeys(
            [
                *DATASETS[dataset].columns,
                *(name for record in records for name in record),
                *LINEAGE_COLUMNS,
            ]
        )
    )
    lineage = {
        "ingested_at_utc": "2025-01-01T00:00:00+00:00",
        "source_file": f"raw/{dataset}/a.csv",
    }
    rows = [
        {**lineage, "source_row": row_number, **record}
        for row_number, record in enumerate(records, start=1)
    ]
    schema = pa.schema(
        (name, pa.int64() if name == "source_row" else pa.string()) for name in columns
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def create_bronze_tables(
    spark: SparkSession, **records: list[dict]
) -> dict[str, DataFrame]:
    """Create all six Bronze tables, leaving a table empty unless records are given for it."""
    return {name: landed(spark, name, *records.get(name, ())) for name in DATASETS}


def to_multiset(rows) -> Counter:
    """Return rows as a multiset for order-independent comparison, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns, with nulls last."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB against the tables in `data_dir`."""
    return _connect_duckdb(data_dir).cursor().sql(plain_sql(name))


def run_reference_sql_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of `run_reference_sql` as a pandas DataFrame."""
    return run_reference_sql(name, data_dir).df()


def assert_tables_equal(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the shuffle bytes written by its jobs and streaming queries."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics for each stage of its jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs_before = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - jobs_before
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [context.statusStore().lastStageAttempt(stage) for stage in stages]


@contextmanager
def overriding(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_files(root: Path, files: dict[str, str]) -> None:
    """Write UTF-8 text files under `root` without newline translation."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode("utf-8"))
