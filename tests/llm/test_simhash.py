"""Tests that SimHash connected components match a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from studylake.llm.components import connected_components
from studylake.llm.queries import near_duplicate_groups
from studylake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    table,
    with_colliding_columns,
)
from tests.support import to_multiset


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(
    labels: list[int], fingerprints: np.ndarray, max_distance: int
) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        propagated_labels := np.where(adjacency, labels, max(labels))
        .min(axis=1)
        .tolist()
    ) != labels:
        labels = propagated_labels
    return labels


def test_near_duplicate_groups_match_brute_force(spark, small_data):
    ids, texts = zip(*read_stored_rows(small_data, "documents", "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        reference_component_labels(list(ids), np.array(fingerprints, "u8"), 3),
    )
    assert to_multiset(
        near_duplicate_groups(spark, small_data).drop("group_size")
    ) == to_multiset(expected)


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 512), (3, 40), (5, 200)])
def test_bucket_splitting_preserves_dense_cluster_connectivity(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(200)}
    for _ in range(3):
        center, noisy_bits = rng.getrandbits(64), rng.sample(range(64), 30)
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(1, 8)))
            for _ in range(400)
        }
    fingerprints = np.array(list(values), "u8")
    signed = fingerprints.view("i8").tolist()
    edges = link_fingerprints(
        table(spark, zip(signed), fingerprint=pa.int64()), distance, bucket_size
    )
    roots = dict(connected_components(edges).collect())
    assert [roots.get(fp, fp) for fp in signed] == reference_component_labels(
        signed, fingerprints, distance
    )


def test_long_chain_forms_single_component(spark):
    edges = table(
        spark,
        [*((n, n + 1) for n in range(40)), (90, 90), (71, 70)],
        node=pa.int64(),
        root=pa.int64(),
    )
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(1, 41), 0),
        71: 70,
    }


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(4, 70_000) + " changed"),
        (21, "Two WORDS"),
        (22, "two  words"),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    components = [1, 1, 1, 4, 5, 5, 5, 7, 7, 5, None, 10, 4, 21, 21]
    expected = Counter(
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text), component in zip(rows, components)
    )
    actual = near_duplicates(docs).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        rows[i] for i in (0, 3, 4, 7, 8, 10, 11, 13)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
