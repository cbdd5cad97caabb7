"""Exact deduplication with stateful streaming, using only built-in Spark functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the text
with the most code points, breaking ties by the smallest id.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    isnull,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from studylake.llm.tables import (
    identity_columns,
    apply_dedup_decisions,
    stage,
    text_or_empty,
)
from studylake.operators.joins import lookup, split_by_bloom_filter, with_group_totals
from studylake.session import ROCKSDB_STATE_CONF, clone_session
from studylake.sources.files import Location
from studylake.sources.scratch import new_scratch_folder, workspace
from studylake.sources.tables import file_stream_reader

_WHITESPACE = " \t\n\x0b\x0c\r"
# Ingestion stops once it has caught up, so there is no need to keep state stores loaded on the executors.
_STREAM_CONF = {
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


class DedupIndex:
    """Incremental deduplication index over an append-only Parquet table with immutable files.

    `ingest` processes new files in three steps, each of which can resume after a crash:

    1. A streaming query hashes each new row once and appends it to a ledger with its locator (file
       and row index).
    2. A second query aggregates the ledger into RocksDB state that never expires. For each digest it
       stores the locator of the first text, the id of the best row so far and a count, but no text.
       Duplicates are partially aggregated before the shuffle, so a skewed group costs one row per task.
    3. Each row that matches a known digest is fetched by its locator and compared byte for byte with
       that first text. Hash collisions are recorded and their rows are grouped by full content instead,
       so truncating SHA-256 to `digest_bytes` affects the state size but never the result.

    The index is stored in `folder`, which defaults to a new directory in the shared scratch folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Location,
        folder: str | Location | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        digest_bytes: int = 16,
    ):
        self._spark = spark
        self._source = Location(spark, source).absolute()
        self._folder = Location(
            spark, folder or new_scratch_folder(spark, "dedup-index")
        )
        self._id_col = id_col
        self._text_col = text_col
        self._digest_bytes = digest_bytes
        self._schema = self._scan().select(id_col, text_col).schema

    def ingest(self, files_per_batch: int | None = None) -> "DedupIndex":
        """Ingest all source files that have not been processed yet."""
        self._check_options()
        session = clone_session(self._spark, _STREAM_CONF)
        # Use a glob pattern so that the source can be either a single file or a directory.
        escaped_name = Location(session, self._source.name).literal.replace(",", r"\,")
        pattern = f"{self._source.parent.literal}/{{{escaped_name}}}"
        entries = self._entries(
            file_stream_reader(session, files_per_batch)
            .schema(self._schema)
            .parquet(pattern)
        )
        ledger_dir = (self._folder / "ledger").make_folder()
        self._drain(
            entries.writeStream.format("parquet").option("path", str(ledger_dir)),
            "ledger",
        )

        def write_state_updates(updates: DataFrame, _batch_id: int) -> None:
            updates.write.mode("append").parquet(str(self._folder / "digests"))

        stream = (
            session.readStream.schema(entries.schema)
            .option("maxFileAge", "36500d")
            .parquet(str(ledger_dir))
        )
        self._drain(
            _aggregate_by_digest(stream)
            .writeStream.outputMode("update")
            .foreachBatch(write_state_updates),
            "digests",
        )
        self._check_new_hits()
        return self

    def decisions(self) -> DataFrame:
        """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` of every ingested row.

        Null, empty and blank texts form one group, and texts are compared in full regardless of length.
        Null ids rank last in a tie. Fully tied rows all count towards the group size, and exactly one
        of them is kept. Other columns are ignored, and an empty source returns no rows.
        """
        return _build_report(self._decided(), self._id_col)

    def _decided(self) -> DataFrame:
        ledger = self._ledger()
        collisions = self._collided()
        decisions = lookup(ledger, self._state().drop("first"), "digest", "inner")
        if not collisions.isEmpty():
            colliding_rows = self._with_texts(
                lookup(ledger, collisions, "digest", "left_semi")
            )
            regrouped = with_group_totals(
                colliding_rows, ["content"], *_group_aggregates()
            ).drop("content")
            decisions = lookup(
                decisions, collisions, "digest", "left_anti"
            ).unionByName(regrouped)
        is_kept = col("locator") == col("best.locator")
        return decisions.select(
            "id",
            "text_hash",
            col("best.id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "sha256",
        )

    def _check_options(self) -> None:
        options_file = self._folder / "options.json"
        options = json.dumps([self._id_col, self._text_col, self._digest_bytes])
        if not (self._folder / "ledger").exists():
            options_file.write_text(options)
        if options_file.read_text() != options:
            raise ValueError(
                f"The index in {self._folder} was built with {options_file.read_text()}, not {options}"
            )

    def _check_new_hits(self) -> None:
        success_marker = (self._folder / "collisions").last_match("*/_SUCCESS")
        new_entries = self._ledger().filter(
            col("arrival") > (int(success_marker.parent.name) if success_marker else -1)
        )
        max_arrival = new_entries.agg(F.max("arrival")).first()[0]
        if max_arrival is None:
            return
        duplicate_digests = (
            self._state()
            .filter("group_size > 1")
            .select("digest", col("first.locator").alias("first"))
        )
        matches = lookup(
            new_entries.select("digest", "locator"),
            duplicate_digests,
            "digest",
            "inner",
        )
        rows_to_fetch = matches.select(
            "digest", "first", explode(array("locator", "first")).alias("locator")
        ).distinct()
        texts = self._with_texts(rows_to_fetch)
        first_texts = texts.filter("locator = first").select(
            "digest", col("content").alias("first_content")
        )
        text_pairs = lookup(
            texts.filter("locator != first"),
            first_texts.hint("merge"),
            "digest",
            "inner",
        )
        collisions = (
            text_pairs.filter("content != first_content").select("digest").distinct()
        )
        collisions.write.mode("append").parquet(
            str(self._folder / "collisions" / f"{max_arrival:020d}")
        )

    def _with_texts(self, entries: DataFrame) -> DataFrame:
        """Add the normalised text for each locator as `content`, reading only the referenced files."""
        entries = stage(entries, "dedup-hits")
        # Safe to collect: two numbers per file is smaller than the file listing Spark holds for any scan.
        counts_by_file = dict(entries.groupBy("locator.file").count().collect())
        source = self._scan()
        rows = source.select(
            _row_locator(source).alias("locator"),
            text_or_empty(self._text_col).alias("text"),
        )
        rows = rows.filter(
            f"locator.file IN ({', '.join(map(str, counts_by_file)) or 'NULL'})"
        )
        candidates, _ = split_by_bloom_filter(rows, entries, ["locator"])
        fetched = candidates.join(entries.hint("shuffle_hash"), "locator")
        texts = stage(
            fetched.withColumn("content", _strip_whitespace(col("text"))).drop("text"),
            "dedup-texts",
        )
        if texts.count() != sum(counts_by_file.values()):
            raise FileNotFoundError(
                f"Rows of {self._source} were moved or removed after they had been ingested"
            )
        return texts

    def _entries(self, source: DataFrame) -> DataFrame:
        text = text_or_empty(self._text_col)
        return source.select(
            *identity_columns(self._id_col, self._text_col),
            length(text).alias("code_points"),
            unhex(sha2(_strip_whitespace(text), 256)).alias("sha256"),
            _row_locator(source).alias("locator"),
            unix_micros(current_timestamp()).alias("arrival"),
        ).withColumn("digest", substring("sha256", 1, self._digest_bytes))

    def _scan(self) -> DataFrame:
        return self._spark.read.option("recursiveFileLookup", "true").parquet(
            self._source.literal
        )

    def _ledger(self) -> DataFrame:
        return self._stored("ledger", self._entries(self._scan()))

    def _state(self) -> DataFrame:
        """Return the latest state for each digest. Counts only increase, so replaying a batch is idempotent."""
        updates = self._stored("digests", _aggregate_by_digest(self._ledger()))
        latest_state = F.max(struct("group_size", "best", "first")).alias("state")
        return updates.groupBy("digest").agg(latest_state).select("digest", "state.*")

    def _collided(self) -> DataFrame:
        reader = self._spark.read.schema("digest binary").option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(
            (self._folder / "collisions").make_folder().literal
        ).distinct()

    def _stored(self, name: str, template: DataFrame) -> DataFrame:
        return self._spark.read.schema(template.schema).parquet(
            str((self._folder / name).make_folder())
        )

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint = str(self._folder / "checkpoints" / name)
        writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compute `DedupIndex.decisions` for any DataFrame. A Parquet table is cheaper to index in place."""
    return _build_report(_resolve_duplicates(docs, id_col, text_col), id_col)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row that `exact_duplicates` selects from each group."""
    return apply_dedup_decisions(
        docs, _resolve_duplicates(docs, id_col, text_col), id_col, text_col
    )


def _resolve_duplicates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    with workspace(docs.sparkSession, "dedup") as folder:
        source = folder / "source"
        texts = docs.select(
            col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        texts.write.parquet(str(source))
        return stage(
            DedupIndex(docs.sparkSession, source, folder / "index").ingest()._decided(),
            "duplicates",
        )


def _build_report(decisions: DataFrame, id_col: str) -> DataFrame:
    sha256 = lower(F.hex("sha256")).alias("text_sha256")
    return decisions.select(
        col("id").alias(id_col), "keep_id", "group_size", "kept", sha256
    )


def _strip_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), _WHITESPACE, text).cast(
        "binary"
    )


def _row_locator(source: DataFrame) -> Column:
    metadata = source.metadataColumn("_metadata")
    path = regexp_replace(metadata["file_path"], "^[^/]*/+", "")
    return struct(xxhash64(path).alias("file"), metadata["row_index"].alias("row"))


def _group_aggregates() -> list[Column]:
    sort_key = struct(
        (-col("code_points")).alias("brevity"),
        isnull("id").alias("unnamed"),
        "id",
        "locator",
    )
    return [F.min(sort_key).alias("best"), count("*").alias("group_size")]


def _aggregate_by_digest(entries: DataFrame) -> DataFrame:
    return entries.groupBy("digest").agg(
        *_group_aggregates(), F.min(struct("arrival", "locator")).alias("first")
    )
