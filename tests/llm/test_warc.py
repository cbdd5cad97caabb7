"""Tests that WARC archives round-trip and only corrupted records are lost. All corruption is synthetic."""

import gzip
import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from studylake.llm import warc
from studylake.llm.file_bytes import map_files
from studylake.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from studylake.llm.warc_salvage import Gap, Record, labelled_digest, salvage
from tests.llm.corpus import generate_text, table, with_colliding_columns
from tests.support import assert_tables_equal, to_multiset


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def record(block: bytes) -> bytes:
    base_headers = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    content_headers = f"WARC-Block-Digest: {labelled_digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    return (base_headers + content_headers).encode() + block + b"\r\n\r\n"


def test_archived_pages_match_reference_sql(spark, medium_data, medium_database):
    assert_tables_equal(
        archived_pages(spark, medium_data), medium_database.sql(ARCHIVED_PAGES_SQL)
    )


def test_revisit_records_resolve_to_max_page_id(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, "a", large),
        (3, "b", large),
        (3, "b", large),
        (None, None, large),
        (4, "c", small),
        (5, "c", small),
    ]
    with_colliding_columns(pages(spark, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert to_multiset(archived_pages(spark, str(tmp_path)).drop("payload_digest")) == {
        (1, 1000, "revisit", 3): 1,
        (None, 1000, "revisit", 3): 1,
        (3, 1000, "response", None): 2,
        (4, 999, "response", None): 1,
        (5, 999, "response", None): 1,
    }


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    texts = [
        None,
        "",
        "\r\n\r\n" + record(b"inner").decode() + "\x00😀",
        "long " * 3_500_000,
    ]
    urls = [
        None,
        "",
        "http://a.example/é b\r\nWARC-Type: forged",
        "http://a.example/%20",
    ]
    warc.write_archives(
        pages(spark, zip(range(4), urls, texts)), str(tmp_path / "out"), compress
    )
    scanned_df = warc.scan_archives(spark, str(tmp_path / "out"))
    expected_urls = [
        "about:blank",
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20forged",
        urls[3],
    ]
    assert to_multiset(
        warc.records(scanned_df).select("url", "payload")
    ) == to_multiset(zip(expected_urls, [(t or "").encode() for t in texts]))
    assert warc.gaps(scanned_df).collect() == []
    content = b"".join(
        file.read_bytes()
        for file in (tmp_path / "out").glob("*.warc.gz" if compress else "*.warc")
    )
    assert (gzip.decompress(content) if compress else content).count(
        b"WARC/1.1\r\n"
    ) == 4


@pytest.mark.parametrize("encode", [gzip.compress, bytes])
def test_recovers_intact_records_and_covers_all_bytes_after_random_corruption(encode):
    rng = random.Random(0)
    for trial in range(200):
        blocks = [
            generate_text(trial * 8 + n, rng.randint(20, 200)).encode()
            for n in range(8)
        ]
        parts, corrupt_indices = [
            encode(record(block)) for block in blocks
        ], rng.sample(range(8), 3)
        for n in corrupt_indices:
            offset = rng.randrange(1, len(parts[n]) - 9)
            parts[n] = parts[n][:offset] + rng.choice(
                [b"", rng.randbytes(5) + parts[n][offset + 5 :], parts[n][offset + 3 :]]
            )
        content = b"".join(parts)
        entries = list(salvage(content))
        assert (
            b"".join(
                content[entry.offset : entry.offset + entry.length] for entry in entries
            )
            == content
        )
        chunk_size = rng.choice([1, 7, 100, 3000])
        assert (
            list(
                salvage(
                    content[start : start + chunk_size]
                    for start in range(0, len(content), chunk_size)
                )
            )
            == entries
        )
        recovered = {entry.block for entry in entries if isinstance(entry, Record)}
        assert (
            {blocks[n] for n in range(8) if n not in corrupt_indices}
            <= recovered
            <= set(blocks)
        )


def test_gaps_report_offset_and_reason(spark, tmp_path):
    valid = record(b"good")
    size = len(record(b"good"))
    files = {
        "plain.warc": b"junk"
        + valid
        + valid.replace(b"good", b"evil")
        + valid
        + valid[:-6],
        "whole.warc.gz": gzip.compress(valid + b"junk" + valid),
        "members.warc.gz": gzip.compress(valid)[:10]
        + b"\xff" * 9
        + gzip.compress(valid),
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    scanned_df = warc.scan_archives(spark, str(tmp_path))
    assert Counter(row.payload for row in warc.records(scanned_df).collect()) == {
        b"good": 5
    }
    assert {
        (row.file.rpartition("/")[2], *row[1:])
        for row in warc.gaps(scanned_df).collect()
    } == {
        ("plain.warc", 0, 4, "no version line", None),
        ("plain.warc", 4 + size, size, "wrong block digest", None),
        ("plain.warc", 4 + 3 * size, size - 6, "truncated record", None),
        ("whole.warc.gz", size, 4, "no version line", 0),
        ("members.warc.gz", 0, 19, "corrupt gzip member", None),
    }


def test_oversized_gzip_member_is_reported_as_gap():
    gzip_bomb = gzip.compress(bytes(100_000))
    gap, next_record = salvage(gzip_bomb + record(b"after"), max_member_bytes=10_000)
    assert (gap, next_record.block) == (
        Gap(0, len(gzip_bomb), "oversized gzip member"),
        b"after",
    )


def test_oversized_record_is_reported_as_gap():
    oversized_record = record(bytes(20_000))
    gap, next_record = salvage(
        oversized_record + record(b"after"), max_member_bytes=10_000
    )
    assert (gap, next_record.block) == (
        Gap(0, len(oversized_record), "oversized record"),
        b"after",
    )


def test_peak_memory_is_bounded_for_large_archives_and_gaps():
    valid_record = record(bytes(100_000))
    junk = bytes(100_000)
    tracemalloc.start()
    try:
        type_counts = Counter(
            type(entry)
            for entry in salvage(
                [valid_record] * 300 + [junk] * 300 + [valid_record] * 300
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert type_counts == {Record: 600, Gap: 1}
    assert peak_bytes < 2_000_000


def test_map_files_streams_content_unchanged_in_small_chunks(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    random_bytes = random.Random(0).randbytes(300_000)
    contents = [
        random_bytes,
        random_bytes + b"\0",
        random_bytes + b"\r\n",
        b"\n",
        b"\0\0",
    ]
    files = {
        f"{n}{suffix}": content
        for n, content in enumerate(contents)
        for suffix in (".warc", ".warc.gz")
    }
    files |= {"unnamed": random_bytes[:100], "marked.warc": b"\xef\xbb\xbftext\n"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    schema = pa.schema(
        {"name": pa.string(), "digest": pa.string(), "largest": pa.int64()}
    )

    def compute_digest(file, chunks):
        chunks = list(chunks)
        row = (
            file.rpartition("/")[2],
            hashlib.sha1(b"".join(chunks)).hexdigest(),
            max(map(len, chunks)),
        )
        yield pa.record_batch([[value] for value in row], schema)

    rows = map_files(spark, str(tmp_path), compute_digest, schema).collect()
    without_bom = {
        name: content.removeprefix(b"\xef\xbb\xbf") for name, content in files.items()
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (name, hashlib.sha1(without_bom[name]).hexdigest()) for name in files
    )
    assert max(row.largest for row in rows) < 30_000


def test_empty_input_returns_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
