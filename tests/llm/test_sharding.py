"""Tests that consistent hashing balances shards, overflows clockwise and moves few rows when a shard is added."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql.functions import xxhash64

from studylake.llm.queries import shard_assignments
from studylake.llm.sharding import (
    HashRing,
    assign_shards,
    compute_shard_capacities,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    uses_python_worker,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import to_multiset


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_assignments_match_sequential_ring_traversal(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(
        spark, [(n, "hot" if n % 3 == 0 else f"text {n % 800}") for n in range(1000)]
    )
    assigned_df = assign_shards(docs, 7, virtual_nodes=5)
    assert not uses_python_worker(assigned_df)
    rows = assigned_df.withColumns(
        {"point": xxhash64("text"), "tie": xxhash64("doc_id")}
    ).collect()
    assert_balanced_and_contiguous(rows, 7)

    ring = HashRing(7, 5)
    text_counts = Counter(row.text for row in rows)
    vnode_by_hash = {
        row.point: bisect.bisect_left(ring.points, row.point) % 35 for row in rows
    }
    load = [0] * 7
    capacity = compute_shard_capacities(1000, 7, 0)
    for row in sorted(
        rows,
        key=lambda row: (
            text_counts[row.text] == 1,
            vnode_by_hash[row.point],
            row.point,
            row.tie,
        ),
    ):
        clockwise_shards = ring.shards[vnode_by_hash[row.point] :] + ring.shards
        shard = next(
            shard for shard in clockwise_shards if load[shard] < capacity[shard]
        )
        assert (row.shard, row.slot) == (shard, load[shard])
        load[shard] += 1


def test_adding_shard_reassigns_few_rows(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(20_000)])
    for slack, max_moved_fraction in ((0.0, 0.12), (0.25, 0.05)):
        assigned_dfs = (
            assign_shards(docs, num_shards, slack=slack) for num_shards in (24, 25)
        )
        before, after = (
            dict(df.select("doc_id", "shard").collect()) for df in assigned_dfs
        )
        assert sum(before[n] != after[n] for n in before) < max_moved_fraction * 20_000
        assert max(Counter(after.values()).values()) <= 800 * (1 + slack)


def test_edge_case_rows_get_unique_slots_and_round_trip(spark, tmp_path):
    assigned_df = assign_shards(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), 5
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_contiguous(rows, 5)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {(row.point, row.row, row["a.b"]) for row in rows} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_duplicate_documents_are_assigned_to_same_shard(spark, medium_data):
    rows = shard_assignments(spark, medium_data).collect()
    assert_balanced_and_contiguous(rows, 24)
    texts = dict(read_stored_rows(medium_data, "documents", "doc_id", "text"))
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        (n, len(text.encode()) + 8) for n, text in texts.items()
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
