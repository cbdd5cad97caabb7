"""Write web pages as WARC 1.1 archives and read potentially corrupt archives.

I/O uses Spark's own writers and readers, so any file system that Spark supports works, and a failed
or retried task leaves no partial archive behind.
"""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    try_element_at,
    when,
)

from studylake.llm.arrays import chunk_texts
from studylake.llm.file_bytes import map_files
from studylake.llm.tables import stage, text_or_empty
from studylake.llm.warc_salvage import Gap, Record, labelled_digest, salvage
from studylake.operators.joins import lookup, split_by_bloom_filter
from studylake.sources.files import Location
from studylake.sources.tables import sink_parquet
from studylake.workers import Batches, map_batches

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_HIDDEN_ARCHIVE = re.compile(r"/(?=[_.]).*\.(gz|warc)$")
_ENCODED_SCHEMA = pa.schema([("record", pa.binary())])
_SCAN_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
        ("reason", pa.string()),
        ("member", pa.int64()),
    ]
)


def write_archives(
    pages_df: DataFrame,
    path: str | Location,
    compress: bool = True,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 5000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new directory, each as a gzip member by default.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    a response record and the rest are revisit records referring to it. All other pages are responses.

    A null `html` becomes an empty payload, and long payloads are not truncated. A null or empty `url`
    is written as `about:blank`. A null id is omitted from its record and sorts first. Duplicate rows
    each get a record, and rows tied for the largest id are all responses. Other columns are ignored,
    and empty input produces an archive with no records.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_texts(batch["payload"]):
                records = (_record(page, date) for page in batch[chunk].to_pylist())
                yield pa.record_batch(
                    [
                        [
                            (_to_gzip_member(record) if compress else record)[:-1]
                            for record in records
                        ]
                    ],
                    _ENCODED_SCHEMA,
                )

    # The text writer copies bytes verbatim and appends a line separator, which restores each record's last byte.
    records_df = map_batches(
        _with_originals(pages_df, min_revisit_bytes), encode, _ENCODED_SCHEMA
    )
    writer = records_df.select(col("record").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(str(path), compression="none", lineSep="\0" if compress else "\n")
    extension = ".warc.gz" if compress else ".warc"
    for file in Location(pages_df.sparkSession, path).glob("part-*.txt"):
        file.move_to(file.parent / (file.name.removesuffix(".txt") + extension))


def scan_archives(
    spark: SparkSession, path: str | Location, max_member_bytes: int = 1 << 30
) -> DataFrame:
    """Scan the files under `path` for valid records and corrupt byte ranges, as input to `records` and `gaps`.

    Corrupt data never fails the job, and empty files produce no rows. Files named `*.gz` and `*.warc` are
    streamed, so memory usage depends on the largest record rather than the archive size. Spark skips
    names that start with `_` or `.`; `salvage_archives` logs these hidden archives.
    """
    return map_files(
        spark,
        path,
        lambda file, chunks: _to_record_batches(
            file, salvage(chunks, max_member_bytes)
        ),
        _SCAN_SCHEMA,
    )


def salvage_archives(
    spark: SparkSession, path: str | Location, output: str | Location
) -> DataFrame:
    """Scan the archives once into a new `<output>/scan` table, then write and return the `<output>/gaps` log.

    An archive that Spark does not list is logged as a single gap with the reason `hidden name`.
    """
    source = Location(spark, path).absolute()
    output = Location(spark, output)
    gaps_df = gaps(sink_parquet(scan_archives(spark, source), output / "scan"))
    if hidden_files := [
        file
        for file in source.walk()
        if _HIDDEN_ARCHIVE.search(str(file), len(str(source)))
    ]:
        hidden_gaps = [
            (file.uri, *Gap(0, file.size(), "hidden name")) for file in hidden_files
        ]
        gaps_df = gaps_df.union(spark.createDataFrame(hidden_gaps, gaps_df.schema))
    return sink_parquet(gaps_df, output / "gaps")


def records(scan_df: DataFrame) -> DataFrame:
    """Return a scan's valid records with their location, main fields, all `headers`, `http_headers` and `payload`."""
    fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "url": "WARC-Target-URI",
        "date": "WARC-Date",
        "refers_to": "WARC-Refers-To",
    }
    header_cols = [header(field).alias(name) for name, field in fields.items()]
    valid_df = scan_df.filter("reason IS NULL")
    return valid_df.select(
        "file", "offset", "length", *header_cols, "headers", "http_headers", "payload"
    )


def gaps(scan_df: DataFrame) -> DataFrame:
    """Return a scan's quarantine log: `file` plus the `Gap` fields `offset`, `length`, `reason` and `member`."""
    return scan_df.filter("reason IS NOT NULL").select("file", *Gap._fields)


def header(field: str) -> Column:
    """Return the value of a record's header field, or null if it is missing."""
    return try_element_at("headers", lit(field.lower()))


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` page that each revisit refers to. Only candidate duplicates are shuffled."""
    url = coalesce(nullif(text_or_empty("url"), lit("")), lit("about:blank"))
    payloads_df = pages_df.select(
        "page_id",
        url.alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads_df = payloads_df.withColumn("content", sha2("payload", 256))
    duplicates_df = (
        payloads_df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
    )
    duplicates_df = stage(
        duplicates_df.filter("copies > 1").drop("copies"), "repeated-payloads"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        payloads_df, duplicates_df, ["content"]
    )
    revisit_target = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    matched_df = lookup(candidates_df, duplicates_df, "content").withColumn(
        "original", revisit_target
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Block-Digest": labelled_digest(block),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = _encode_uri(str(page["page_id"]))
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["content"])
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page: dict, content_hash: str) -> str:
    """Build a deterministic record id, so a revisit can derive its original's id. Identical rows share an id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['url'], page['page_id'], content_hash))).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=")


def _to_gzip_member(record: bytes) -> bytes:
    """Gzip a record, appending an empty member if needed to end in a zero byte (never needed under 16 MB)."""
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _to_record_batches(file: str, entries: Iterator[Record | Gap]) -> Batches:
    rows, batch_bytes = [], 0
    for entry in entries:
        row = {"file": file, **entry._asdict()}
        if isinstance(entry, Record):
            row["payload"] = entry.block
            if (
                entry.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                http_headers, _, row["payload"] = entry.block.partition(b"\r\n\r\n")
                row["http_headers"] = http_headers.decode("latin-1")
        rows.append(row)
        batch_bytes += 1024 + len(row.get("block", b""))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
