"""Tests that streaming deduplication matches grouping by full text, across restarts and hash collisions."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from studylake.llm.exact_dedup import (
    DedupIndex,
    drop_exact_duplicates,
    exact_duplicates,
)
from studylake.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    uses_python_worker,
    with_colliding_columns,
)
from tests.support import assert_tables_equal, to_multiset


def group_by_normalised_text(rows) -> dict[str, list]:
    """Group rows by normalised text, with the row to retain first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub("[ \t-\r]", "", row[1] or "")].append(row)
    return groups


def expected_decisions(rows) -> Counter:
    return Counter(
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(normalised_text.encode()).hexdigest(),
        )
        for normalised_text, members in group_by_normalised_text(rows).items()
        for rank, (doc_id, _) in enumerate(members)
    )


def test_matches_reference_sql_without_changing_session_conf(
    spark, medium_data, medium_database
):
    original_conf = spark.conf.getAll
    decisions_df = exact_duplicate_groups(spark, medium_data)
    assert_tables_equal(decisions_df, medium_database.sql(EXACT_DUPLICATE_GROUPS_SQL))
    assert not uses_python_worker(decisions_df)
    assert spark.conf.getAll == original_conf


def test_deduplicates_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    assert to_multiset(exact_duplicates(docs)) == expected_decisions(EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        members[0] for members in group_by_normalised_text(EDGE_CASE_ROWS).values()
    )


def test_state_persists_across_restarts_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path
):
    source_dir = str(tmp_path / "source [1,2]")
    index_dir = str(tmp_path / "index")
    first_batch = [(n, f"text {n % 300}") for n in range(400)]
    second_batch = [(n, f"te xt  {n % 450}") for n in range(400, 600)]
    for new_rows, all_rows in (
        (first_batch, first_batch),
        (second_batch, first_batch + second_batch),
        (None, first_batch + second_batch),
    ):
        if new_rows:
            documents(spark, new_rows).repartition(2).write.mode("append").parquet(
                source_dir
            )
        index = DedupIndex(spark, source_dir, index_dir, digest_bytes=1).ingest(
            files_per_batch=1
        )
        assert to_multiset(index.decisions()) == expected_decisions(all_rows)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "index/checkpoints/digests/offsets/0").read_text()
    )
    with pytest.raises(ValueError, match="was built with"):
        DedupIndex(spark, source_dir, index_dir).ingest()


def test_raises_when_matched_text_was_removed_from_source(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    index_dir = str(tmp_path / "index")
    documents(spark, [(1, "same")]).write.parquet(source_dir)
    DedupIndex(spark, source_dir, index_dir).ingest()
    documents(spark, [(2, "same")]).write.mode("overwrite").parquet(source_dir)
    with pytest.raises(FileNotFoundError, match="moved or removed"):
        DedupIndex(spark, source_dir, index_dir).ingest()


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
