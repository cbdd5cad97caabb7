"""Helpers for creating Spark sessions and running independent Spark actions concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an externally created session.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Store streaming state on disk in RocksDB, with bounded memory usage per executor.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Spark sizes tasks by compressed bytes, but highly compressible records are about 20x larger in memory.
SMALL_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_SHUFFLE_PARTITIONS_PER_SPLIT = 4

# Keep one writer open per output partition, so a task sorts its rows only if it exceeds this limit.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Tuning defaults apply only to keys not set by `conf` or the cluster."""
    builder = SparkSession.builder.appName("studylake").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone `spark` on the same SparkContext and apply the `conf` overrides. `spark` is not modified."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if initial_conf.get(key) != value
    }
    for key, value in {**inherited_conf, **conf}.items():
        if (
            key in conf
            or key.startswith("spark.sql.streaming.")
            or spark.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def with_session_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Rebind `df` to a cloned session with `conf` applied. Its original input file splits are preserved."""
    spark = df.sparkSession
    view_name = f"studylake_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, conf).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def build_small_task_session(
    spark: SparkSession, read_input: Callable[[SparkSession], DataFrame]
) -> SparkSession:
    """Build a session that scales task count, rather than task size, with the table read by `read_input`."""
    session = clone_session(spark, SMALL_TASKS_CONF)
    num_splits = read_input(session).rdd.getNumPartitions()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    min_partitions = int(
        session.conf.get(conf_key, None)
        or session.conf.get("spark.sql.shuffle.partitions")
    )
    session.conf.set(
        conf_key, max(min_partitions, num_splits * _SHUFFLE_PARTITIONS_PER_SPLIT)
    )
    return session


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on each item concurrently, so one job's straggler tasks overlap with other jobs.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run `actions` with `map_concurrently` and return their results in argument order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
