"""Merge-on-read upserts on plain Parquet, writing only the rows that changed.

An upsert writes its rows to a new folder and then commits a small versioned manifest that lists the
active folders; readers merge the changes into the last full snapshot. Data is never overwritten, so
an interrupted write leaves the table unchanged. Each upsert has a label, such as a landing run or a
micro-batch, and each label is applied at most once, which makes retries idempotent.

Rows are sorted by a hash bucket of their key, so Parquet can skip the row groups that a lookup does
not need. Assumes a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from studylake.functions.columns import column, quoted
from studylake.operators.duplicates import dedupe_keep_first, split_duplicate_candidates
from studylake.operators.joins import (
    SCREEN_CAPACITY,
    lookup,
    lookup_few,
    split_by_bloom_filter,
)
from studylake.operators.reshape import union_batches
from studylake.sources.files import Location, encode_path_segment

# Optional boolean column that marks a change row as a tombstone, deleting its key.
DELETED = "_deleted"

_UPSERT_LOG = "_upserts"
_VERSION = "_version"
_BUCKET = "_bucket"
_NUM_BUCKETS = 1 << 14
# Rewriting a table is assumed to cost about as much as this many full scans.
_SCANS_PER_COMPACTION = 3

# Non-Parquet marker file, so that reading the folder directly fails instead of returning stale data.
_UPSERT_MARKER = "part-of-this-table-is-upserted--read-it-by-name"


class _Manifest(NamedTuple):
    """One table version: a snapshot, the change folders on top of it, and the folder last `written`.

    New columns are only ever appended, and `widths` holds the column count of each folder.
    """

    version: int
    label: str | None
    keys: list[str]
    schema: dict
    snapshot: str
    changes: list[str]
    written: str
    widths: dict[str, int]

    @classmethod
    def load(cls, file: Location) -> "_Manifest":
        return cls(**json.loads(file.read_text()))


class KeyedTable:
    """A table with one row per key, using null-safe key comparison.

    Parquet files written to `folder` by a full refresh form the initial snapshot. They are not bucketed,
    so every lookup scans them until the third upsert rewrites them with buckets. After that, change
    folders are compacted once there are more than `max_changes`, and the snapshot is rewritten only when
    they reach half its size, which keeps the cost proportional to the volume of changes. The `published`
    callback runs after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        keys: Sequence[str],
        max_changes: int = 16,
        published: Callable[["KeyedTable"], None] = lambda table: None,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._max_changes = max_changes
        self._published = published

    @classmethod
    def find(cls, spark: SparkSession, folder: Location) -> "KeyedTable | None":
        """Open the table in `folder`, or return None if it has no committed upserts."""
        manifest_file = folder.last_match(f"{_UPSERT_LOG}/*.json")
        return (
            cls(spark, folder, _Manifest.load(manifest_file).keys)
            if manifest_file
            else None
        )

    def has(self, label: str) -> bool:
        """Return whether the upsert with this label has been committed."""
        return self._manifest(label=label) is not None

    def read(
        self,
        before: str | None = None,
        like: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to the upsert labelled `before`.

        A job that passes its own label as `before` sees the same state on every retry. A table that was
        never written is returned empty, with the schema of `like`. With `among`, a Bloom filter keeps only
        rows whose key may be in that DataFrame (see `split_by_bloom_filter`), avoiding a second snapshot scan.
        """
        manifest = self._state(before)
        if manifest:
            return self._rows(manifest, among=among)
        if like is None:
            raise FileNotFoundError(f"No table has been written to {self._folder}")
        return like.limit(0)

    def read_matching(self, incoming_df: DataFrame, before: str) -> DataFrame:
        """Read the rows whose key is in `incoming_df`, as they were prior to the upsert labelled `before`.

        Small key sets use bucket pruning. Larger ones touch most buckets, so the stored rows go through a
        Bloom filter instead and only likely matches are shuffled. Key sets that exceed the filter's
        capacity are first reduced to the keys present in the table.
        """
        manifest = self._state(before)
        if manifest is None:
            return incoming_df.limit(0)
        buckets, incoming_count = incoming_df.agg(
            collect_set(self._bucket()), count("*")
        ).first()
        keys_df = incoming_df.select(*self._keys).distinct()

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if len(buckets) < _NUM_BUCKETS / 2:
                candidates_df = df.filter(
                    f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
                )
            elif incoming_count <= SCREEN_CAPACITY:
                candidates_df, _ = split_by_bloom_filter(df, incoming_df, self._keys)
            else:
                matched_keys_df = lookup(
                    df.select(*self._keys),
                    keys_df,
                    self._keys,
                    "left_semi",
                    match_nulls=True,
                )
                candidates_df, _ = split_by_bloom_filter(
                    df, matched_keys_df, self._keys
                )
            return lookup(
                candidates_df, keys_df, self._keys, "left_semi", match_nulls=True
            )

        return self._rows(manifest, filter_by_keys)

    def as_sql(self) -> str:
        """Build a SQL query for the current rows, for use as a view definition."""
        manifest = self._manifest()
        fields = StructType.fromJson(manifest.schema).fields

        def build_select(folder: str, *extra_columns: str) -> str:
            columns = [
                (
                    quoted(field.name)
                    if index < manifest.widths[folder]
                    else f"NULL AS {quoted(field.name)}"
                )
                for index, field in enumerate(fields)
            ]
            return f"SELECT {', '.join([*columns, *extra_columns])} FROM parquet.{quoted(self._files(folder))}"

        if not manifest.changes:
            return build_select(manifest.snapshot)
        keys = list(map(quoted, self._keys))
        return f"""
            WITH changes AS ({" UNION ALL ".join(build_select(folder, DELETED, _VERSION) for folder in manifest.changes)})
            SELECT * FROM ({build_select(manifest.snapshot)}) AS stored
            LEFT ANTI JOIN changes ON {" AND ".join(f"stored.{key} <=> changes.{key}" for key in keys)}
            UNION ALL
            SELECT * EXCEPT ({DELETED}, {_VERSION}, _newest)
            FROM (SELECT *, max({_VERSION}) OVER (PARTITION BY {", ".join(keys)}) AS _newest FROM changes)
            WHERE {_VERSION} = _newest AND NOT {DELETED}"""

    def upsert(self, label: str, changes_df: DataFrame) -> None:
        """Insert, update or delete the keys in `changes_df`, which must have one row per key."""
        if self.has(label):
            return
        previous = self._state()
        changes_df = self._marked(changes_df)
        if previous is None:
            self.replace(label, changes_df.filter(~col(DELETED)).drop(DELETED))
            return
        version = previous.version + 1
        schema = _merge_schemas(previous.schema, changes_df.drop(DELETED).schema)
        change_folder = self._write(
            changes_df.withColumn(_VERSION, lit(version)), schema
        )
        manifest = previous._replace(
            version=version, label=label, schema=schema, written=change_folder
        )
        manifest = manifest._replace(changes=[*previous.changes, change_folder])
        needs_buckets = (
            not manifest.snapshot and len(manifest.changes) >= _SCANS_PER_COMPACTION
        )
        self._publish(
            self._compacted(manifest)
            if needs_buckets or len(manifest.changes) > self._max_changes
            else manifest
        )

    def replace(self, label: str, df: DataFrame) -> None:
        """Replace the entire table with `df`."""
        latest = self._manifest()
        schema = df.schema.toNullable().jsonValue()
        version = latest.version + 1 if latest else 1
        snapshot_folder = self._write(self._marked(df), schema)
        self._publish(
            _Manifest(
                version,
                label,
                self._keys,
                schema,
                snapshot_folder,
                [],
                snapshot_folder,
                {},
            )
        )

    def written(self, label: str) -> DataFrame:
        """Return the rows that the labelled upsert inserted or updated."""
        return self._changes_of(label).filter(~col(DELETED)).drop(DELETED)

    def changed_keys(self, label: str) -> DataFrame:
        """Return the keys that the labelled upsert inserted, updated or deleted."""
        return self._changes_of(label).select(*self._keys)

    def merge_report(self, label: str) -> DataFrame:
        """Return the table as of the labelled upsert, plus the keys it deleted, with null values.

        `merge_action` says whether a key was `inserted`, `updated`, `deleted` or `unchanged`.
        """
        changes_df = self._changes_of(label)
        previous_df = self.read(before=label, like=changes_df.drop(DELETED))
        candidates_df, _ = split_by_bloom_filter(previous_df, changes_df, self._keys)
        existing_keys_df = candidates_df.select(
            *self._keys, lit("updated").alias("merge_action")
        )
        action = when(col(DELETED), "deleted").otherwise(
            coalesce("merge_action", lit("inserted"))
        )
        affected_df = lookup(
            changes_df, existing_keys_df, self._keys, match_nulls=True
        ).withColumn("merge_action", action)
        unchanged_df = self._without(previous_df, changes_df).withColumn(
            "merge_action", lit("unchanged")
        )
        return union_batches([affected_df.drop(DELETED), unchanged_df])

    def _manifest(
        self, version: int | None = None, label: str | None = None
    ) -> _Manifest | None:
        """Load the latest manifest, or the one with the given version or label."""
        version_glob = "?" * 10 if version is None else f"{version:010d}"
        file = self._folder.last_match(
            f"{_UPSERT_LOG}/{version_glob}-{'*' if label is None else encode_path_segment(label)}.json"
        )
        return _Manifest.load(file) if file else None

    def _marked(self, changes_df: DataFrame) -> DataFrame:
        """Add the `DELETED` column if it is missing, and null out the non-key columns of deleted rows."""
        if DELETED not in changes_df.columns:
            return changes_df.withColumn(DELETED, lit(False))
        value_columns = [
            name for name in changes_df.columns if name not in (*self._keys, DELETED)
        ]
        return changes_df.withColumns(
            {name: when(~col(DELETED), column(name)) for name in value_columns}
        )

    def _state(self, before: str | None = None) -> _Manifest | None:
        committed = self._manifest(label=before) if before is not None else None
        manifest = (
            self._manifest(version=committed.version - 1)
            if committed
            else self._manifest()
        )
        if manifest:
            return manifest
        if (self._folder / "_SUCCESS").exists():
            schema = self._spark.read.parquet(self._files("")).schema
            return _Manifest(
                0, None, self._keys, schema.jsonValue(), "", [], "", {"": len(schema)}
            )
        return None

    def _rows(
        self,
        manifest: _Manifest,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        df = self._scan(manifest, [manifest.snapshot], among)
        df = df if manifest.snapshot else df.withColumn(_BUCKET, self._bucket())
        changes_df = (
            self._scan(manifest, manifest.changes, among) if manifest.changes else None
        )
        if changes_df is None:
            df = key_filter(df) if key_filter else df
        elif key_filter:
            # Snapshot rows have a null version, so any change takes precedence over them.
            df = self._latest(key_filter(df.unionByName(changes_df))).filter(
                ~col(DELETED).eqNullSafe(True)
            )
        else:
            latest_df = changes_df
            if len(manifest.changes) > 1:
                duplicate_candidates_df, unique_df = split_duplicate_candidates(
                    changes_df, self._keys
                )
                latest_df = self._latest(duplicate_candidates_df).unionByName(unique_df)
            df = self._without(df, changes_df, few=among is None).unionByName(
                latest_df.filter(~col(DELETED))
            )
        return df.drop(DELETED, _VERSION, _BUCKET)

    def _compacted(self, manifest: _Manifest) -> _Manifest:
        change_bytes = sum(
            (self._folder / folder).size() for folder in manifest.changes
        )
        if (
            manifest.snapshot
            and 2 * change_bytes < (self._folder / manifest.snapshot).size()
        ):
            return manifest._replace(
                changes=[
                    self._write(
                        self._latest(self._scan(manifest, manifest.changes)),
                        manifest.schema,
                    )
                ]
            )
        return manifest._replace(
            snapshot=self._write(self._rows(manifest), manifest.schema), changes=[]
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return dedupe_keep_first(changes_df, self._keys, [desc(_VERSION)])

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(_NUM_BUCKETS)).cast("int")

    def _files(self, folder: str) -> str:
        return (
            (self._folder / folder).literal
            if folder
            else f"{self._folder.literal}/*.parquet"
        )

    def _scan(
        self,
        manifest: _Manifest,
        folders: Sequence[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add(DELETED, "boolean")
            .add(_VERSION, "integer")
        )
        df = self._spark.read.schema(schema.add(_BUCKET, "integer")).parquet(
            *map(self._files, folders)
        )
        return df if among is None else split_by_bloom_filter(df, among, self._keys)[0]

    def _changes_of(self, label: str) -> DataFrame:
        manifest = self._manifest(label=label)
        if manifest is None:
            raise KeyError(f"No upsert labelled {label!r} in {self._folder}")
        return self._scan(manifest, [manifest.written]).drop(_VERSION, _BUCKET)

    def _without(
        self, df: DataFrame, changes_df: DataFrame, few: bool = True
    ) -> DataFrame:
        join_fn = lookup_few if few else lookup
        return join_fn(
            df,
            changes_df.select(*self._keys),
            self._keys,
            "left_anti",
            match_nulls=True,
        )

    def _write(self, df: DataFrame, schema: dict) -> str:
        folder = f"{_UPSERT_LOG}/{uuid.uuid4().hex}"
        input_columns = df.columns
        missing_fields = [
            field
            for field in StructType.fromJson(schema)
            if field.name not in input_columns
        ]
        new_columns = {
            _BUCKET: self._bucket(),
            **{field.name: lit(None).cast(field.dataType) for field in missing_fields},
        }
        sorted_df = (
            df.withColumns(new_columns)
            .repartition(_BUCKET)
            .sortWithinPartitions(_BUCKET)
        )
        sorted_df.write.parquet(str(self._folder / folder), compression="snappy")
        return folder

    def _publish(self, manifest: _Manifest) -> None:
        num_columns = len(manifest.schema["fields"])
        column_counts = {
            folder: manifest.widths.get(folder, num_columns)
            for folder in (manifest.snapshot, *manifest.changes)
        }
        staging_file = self._folder / f"{manifest.written}.draft"
        staging_file.write_text(
            json.dumps(manifest._replace(widths=column_counts)._asdict())
        )
        staging_file.move_to(
            self._folder
            / f"{_UPSERT_LOG}/{manifest.version:010d}-{encode_path_segment(manifest.label)}.json"
        )
        (self._folder / _UPSERT_MARKER).write_text(_UPSERT_MARKER)
        self._published(self)


def _merge_schemas(existing_schema: dict, incoming_schema: StructType) -> dict:
    """Append new incoming columns to the existing schema and return the result as a JSON dict."""
    fields = {field["name"]: field for field in existing_schema["fields"]}
    for field in incoming_schema.toNullable():
        fields.setdefault(field.name, field.jsonValue())
    return {"type": "struct", "fields": list(fields.values())}
