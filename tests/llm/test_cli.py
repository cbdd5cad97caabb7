"""End-to-end tests of the CLI commands against files on disk. All texts and chat turns are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studylake.llm import cli
from studylake.session import run_concurrently
from tests.llm.corpus import generate_text

BENCHMARK_ITEM = generate_text(1, 30)
TABLES = {
    "documents": {
        "doc_id": [1, 2, 3],
        "text": [BENCHMARK_ITEM, BENCHMARK_ITEM, "the MIT License"],
        "lang": ["xx", "xx", "en"],
    },
    "benchmark": {"item_id": [9], "text": [BENCHMARK_ITEM]},
    "pages": {
        "page_id": [1, 2],
        "url": ["http://a.example/", "http://b.example/"],
        "html": ["<p>a", "<p>b"],
    },
    "events": {
        "conv_id": [1],
        "seq": [0],
        "turn": [0],
        "kind": ["message"],
        "role": ["user"],
        "text": ["hi"],
    },
}


@pytest.fixture
def run(spark, tmp_path):
    """Write the input tables and return a CLI runner that expands `@` to the test's temporary directory."""
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def column(path, name: str, sort_key: str = "doc_id") -> list:
    return pq.read_table(path).sort_by(sort_key)[name].to_pylist()


def test_table_commands_write_expected_output(spark, run, tmp_path):
    jobs = [
        [
            "learn-languages @documents @profiles",
            "identify-languages @documents @languages --model @profiles",
        ],
        ["train-model @documents @model", "score @documents @scores --model @model"],
        ["exact-duplicates @documents @copies --index @index"],
        ["near-duplicates @documents @near"],
        ["contamination @documents @leaks --benchmark @benchmark"],
        ["licenses @documents @licenses", "chat @events @chats"],
        ["pack @documents @sequences --length 16"],
        ["shard @documents @shards --shards 3"],
    ]
    run_concurrently(
        spark,
        *(lambda commands=commands: list(map(run, commands)) for commands in jobs),
    )
    assert column(tmp_path / "languages", "lang_pred") == ["xx", "xx", "en"]
    assert column(tmp_path / "scores", "n_known") == [31, 31, 4]
    assert (
        column(tmp_path / "copies", "keep_id")
        == column(tmp_path / "near", "component_id")
        == [1, 1, 3]
    )
    assert column(tmp_path / "leaks", "contaminated") == [True, True, False]
    assert column(tmp_path / "licenses", "labels") == [[], [], ["mit"]]
    assert column(tmp_path / "chats", "formatted", "conv_id") == [
        "<|im_start|>user<|im_sep|>hi<|im_end|>"
    ]
    assert set(column(tmp_path / "sequences", "n_tokens", "sequence_id")[:-1]) == {16}
    assert sorted(column(tmp_path / "shards", "shard")) == [0, 1, 2]


def test_salvage_writes_records_and_logs_corrupt_and_hidden_archives(run, tmp_path):
    run("archive @pages @crawl")
    # Synthetic files that are intentionally corrupt.
    (tmp_path / "crawl" / "broken.warc").write_bytes(b"junk")
    (tmp_path / "crawl" / "_late.warc.gz").write_bytes(b"unseen")
    run("salvage @crawl @read")
    assert column(tmp_path / "read" / "scan", "payload", "payload") == [
        b"<p>a",
        b"<p>b",
        None,
    ]
    assert column(tmp_path / "read" / "gaps", "reason", "length") == [
        "no version line",
        "hidden name",
    ]
    assert column(tmp_path / "read" / "gaps", "length", "length") == [4, 6]


def test_rejects_existing_output_path(run, tmp_path):
    with pytest.raises(SystemExit):
        run("licenses @documents @benchmark")
    assert column(tmp_path / "benchmark", "item_id", "item_id") == [9]
