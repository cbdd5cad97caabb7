"""A data lake: a folder of Parquet tables, registered by name in one catalog database."""

import hashlib
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studylake.datasets import DATASETS, Tables
from studylake.functions.columns import quoted
from studylake.lazy import LazyMapping
from studylake.session import map_concurrently
from studylake.sources.files import Location, encode_path_segment
from studylake.sources.keyed_table import KeyedTable
from studylake.sources.replacing import replacing
from studylake.sources.scratch import new_scratch_folder

# The current database is session-wide state, so only one thread may switch it at a time.
_database_switch_lock = threading.Lock()


class Lake:
    """Manages tables in `<root>/tables/<name>` and CSV exports in `<root>/exports/<name>`.

    The files are the source of truth. The catalog only references them, so a new session can open the
    same root and discover every table. `database` defaults to a name derived from the root.
    """

    def __init__(
        self, spark: SparkSession, root: str | Location, database: str | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.database = (
            database
            or "studylake_" + hashlib.sha256(str(self.root).encode()).hexdigest()[:12]
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {_to_sql_literal(self.root / 'tables')}"
        )

    @staticmethod
    def exists(spark: SparkSession, root: str | Location) -> bool:
        """Return whether a lake exists at `root`."""
        return (Location(spark, root) / "tables").exists()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty scratch lake in the session's checkpoint folder, for a test run."""
        return cls(spark, new_scratch_folder(spark, "lake"))

    def path(self, name: str) -> Location:
        """Return the folder of a table."""
        return self.root / "tables" / name

    def export_path(self, name: str) -> Location:
        """Return the folder of a CSV export."""
        return self.root / "exports" / name

    def checkpoint_path(self, stream_name: str) -> Location:
        """Return the checkpoint location of a stream that writes to this lake."""
        return self.root / "checkpoints" / stream_name

    def names(self) -> list[str]:
        """List the names of the stored tables."""
        return [
            folder.name
            for folder in self.root.glob("tables/*")
            if not folder.name.startswith(".")
        ]

    def registered_tables(self) -> list[str]:
        """List the lake's tables in the catalog, excluding the session's unrelated views."""
        return sorted(
            {row.tableName for row in self.sql("SHOW TABLES").collect()}
            & set(self.names())
        )

    def was_written_whole(self, name: str) -> bool:
        """Return whether the table was written by `sink_table`, rather than only by appends or upserts."""
        return (self.path(name) / "_SUCCESS").exists()

    def scan_table(self, name: str) -> DataFrame:
        """Read a stored table, with any upserts applied."""
        keyed_table = KeyedTable.find(self.spark, self.path(name))
        if keyed_table:
            return keyed_table.read()
        if not self.path(name).exists():
            raise FileNotFoundError(f"The lake at {self.root} has no table {name}")
        self._register(name)
        return self.spark.table(self._qualified(name))

    def layer(self, prefix: str) -> Tables:
        """Return the six `bronze` or `silver` tables, keyed by dataset name."""
        return LazyMapping(
            DATASETS, lambda dataset: self.scan_table(f"{prefix}_{dataset}")
        )

    def sink_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table as Snappy Parquet, and return the stored copy.

        The existing table stays readable until the write completes, and is preserved if the write fails.
        """
        with replacing(self.path(name)) as staging_path:
            df.write.parquet(str(staging_path), compression="snappy")
        self._unregister(name)
        self._register(name, df.schema.toNullable())
        return self.spark.table(self._qualified(name))

    def refresh_layer(self, tables: Tables) -> dict[str, DataFrame]:
        """Create or replace several independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.sink_table(name, tables[name]), tables
        )

    def append_batch(self, name: str, label: str, df: DataFrame) -> None:
        """Atomically append a batch to a table, at most once per label. The batch may add new columns."""
        batch_path = self.path(name) / f"batch-{encode_path_segment(label)}"
        if not batch_path.exists():
            staging_path = self.path(name) / f"_draft-{uuid.uuid4().hex}"
            df.write.parquet(str(staging_path), compression="snappy")
            staging_path.move_to(batch_path)
        self._unregister(name)

    def keyed(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Open a table for upserts. After the first upsert, its catalog entry is a view of its current rows."""
        if keyed_table := KeyedTable.find(self.spark, self.path(name)):
            self._define_view(name, keyed_table)
        return KeyedTable(
            self.spark,
            self.path(name),
            keys,
            published=lambda table: self._define_view(name, table),
        )

    def sql(self, query: str, parameters: dict[str, object] | None = None) -> DataFrame:
        """Run a SQL query with optional `:named` parameters, resolving unqualified table names in this lake."""
        catalog = self.spark.catalog
        for name in self.names():
            if keyed_table := KeyedTable.find(self.spark, self.path(name)):
                self._define_view(name, keyed_table)
            else:
                self._register(name)
        with _database_switch_lock:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(query, parameters)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def _register(self, name: str, schema: StructType | None = None) -> None:
        """Register or refresh a table in the catalog. `schema` defaults to the merged schema of all its files."""
        if self.spark.catalog.tableExists(self._qualified(name)):
            self.spark.catalog.refreshTable(self._qualified(name))
        else:
            options = {"recursiveFileLookup": "true", "mergeSchema": "true"}
            self.spark.catalog.createTable(
                self._qualified(name),
                str(self.path(name)),
                "parquet",
                schema,
                **options,
            )

    def _define_view(self, name: str, table: KeyedTable) -> None:
        if self._kind(name) == "TABLE":
            self._unregister(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {table.as_sql()}"
        )

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        if not catalog.tableExists(self._qualified(name)):
            return None
        return (
            "VIEW"
            if catalog.getTable(self._qualified(name)).tableType == "VIEW"
            else "TABLE"
        )

    def _unregister(self, name: str) -> None:
        """Drop the catalog entry. The tables are external, so their data files are not deleted."""
        if table_type := self._kind(name):
            self.spark.sql(f"DROP {table_type} IF EXISTS {self._qualified(name)}")


def _to_sql_literal(location: Location) -> str:
    return "'" + str(location).replace("\\", "\\\\").replace("'", "\\'") + "'"
