"""Near-duplicate detection with SimHash and a byte-position inverted index.

Fingerprints within Hamming distance `d` (close pairs) match in at least `8 - d` byte positions.
The index builds a posting list per (position, byte), counts how many lists each pair shares, and
verifies the Hamming distance of the pairs that reach that minimum.

A single global index would put 1/256 of all fingerprints in every posting list. Instead, it is built
per bucket of fingerprints that match on several bytes, chosen so that every close pair shares at
least one bucket. Oversized buckets are split further with the same guarantee, so no match is lost.
Tasks emit spanning edges instead of all pairs, keeping output linear for large duplicate groups.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from studylake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    chunk_by_size,
    expand_ranges,
)
from studylake.llm.components import connected_components, spanning_stars
from studylake.llm.tables import identity_columns, apply_dedup_decisions, stage
from studylake.llm.tasks import map_texts
from studylake.operators.joins import lookup, with_group_totals
from studylake.workers import Batches, map_batches

_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 60_000
_PAIR_COUNT_BATCH_SIZE = 1 << 20
_EDGES_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])
_BUCKET_KEYS = ["mask", "shared"]


def near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` (a signed long), `component_id` and `group_size` of each input row.

    Documents are linked when their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked like any other; long texts are not truncated. Duplicate input rows
    are preserved. `component_id` is null only if all ids in the component are null. Other columns
    are ignored, and empty input returns no rows.
    """
    decisions_df = _resolve_duplicates(
        docs_df, shingle_words, max_distance, id_col, text_col
    )
    return decisions_df.select(
        col("id").alias(id_col), "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, choosing the smallest id and preserving all columns."""
    return apply_dedup_decisions(
        docs_df,
        _resolve_duplicates(docs_df, shingle_words, max_distance, id_col, text_col),
        id_col,
        text_col,
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed long: the bits set in over half of its XXH64 shingle hashes.

    A-Z is lowercased and words are split on ASCII whitespace. A text with too few words is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, bucket_size: int = 512
) -> DataFrame:
    """Link distinct `fingerprint` values with (`node`, `root`) edges giving the same components as all close pairs.

    `bucket_size` bounds the pair-counting work per bucket. It has no effect on the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be below {_FINGERPRINT_BYTES}, or close fingerprints need not share a byte"
        )

    def generate_edges(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for chunk in chunk_by_size(sizes * sizes // 2, _PAIR_COUNT_BATCH_SIZE):
                members = batch["members"][chunk].flatten().to_numpy()
                pairs = find_close_pairs(
                    members, sizes_to_offsets(sizes[chunk]), max_distance
                )
                yield pa.record_batch(
                    list(spanning_stars(*pairs)), schema=_EDGES_SCHEMA
                )

    buckets_df = reduce(
        DataFrame.unionByName,
        _generate_buckets(fingerprints_df, max_distance, bucket_size),
    )
    return map_batches(buckets_df, generate_edges, _EDGES_SCHEMA)


def find_close_pairs(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs in each bucket that pass the count filter and the Hamming distance check."""
    indices = np.arange(len(members))
    bucket_ids = parent_indices(offsets)
    # Each fingerprint has one counter per subsequent member of its bucket.
    pair_counts = offsets[bucket_ids + 1] - indices - 1
    pair_offsets = sizes_to_offsets(pair_counts)
    match_counts = np.zeros(pair_offsets[-1], np.uint8)
    common_byte_counts = np.zeros(len(members), np.uint8)
    for position in range(_FINGERPRINT_BYTES):
        posting_keys = bucket_ids << 8 | members >> 8 * position & 0xFF
        order = np.argsort(posting_keys, kind="stable")
        list_start, list_end = (
            np.searchsorted(posting_keys[order], posting_keys[order], side)
            for side in ("left", "right")
        )
        covers_bucket = list_end - list_start == np.diff(offsets)[bucket_ids]
        common_byte_counts += covers_bucket
        left_entries, right_entries = expand_ranges(
            indices + 1, np.where(covers_bucket, 0, list_end - indices - 1)
        )
        match_counts[
            (pair_offsets[:-1] - indices - 1)[order][left_entries]
            + order[right_entries]
        ] += 1
    candidates = np.flatnonzero(
        match_counts + np.repeat(common_byte_counts, pair_counts)
        >= _FINGERPRINT_BYTES - max_distance
    )
    left_indices = np.searchsorted(pair_offsets, candidates, "right") - 1
    left = members[left_indices]
    right = members[candidates - pair_offsets[left_indices] + left_indices + 1]
    is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_close], right[is_close]


def bucket_masks(max_distance: int) -> list[int]:
    """Choose byte masks by greedy set cover so that any two close fingerprints match under at least one."""
    uncovered = [
        set(matching)
        for matching in combinations(
            range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
        )
    ]
    candidates = [
        set(positions)
        for positions in combinations(
            range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance - 1
        )
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda positions: sum(positions <= matching for matching in uncovered),
        )
        uncovered = [matching for matching in uncovered if not best <= matching]
        masks.append(
            int.from_bytes(
                bytes(0xFF * (i in best) for i in range(_FINGERPRINT_BYTES)),
                "little",
                signed=True,
            )
        )
    return masks


def _resolve_duplicates(
    docs_df: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    fingerprint_col = map_texts(
        docs_df.sparkSession, compute_fingerprints, pa.int64(), text_col
    ).alias("fingerprint")
    fingerprints_df = stage(
        docs_df.select(*identity_columns(id_col, text_col), fingerprint_col),
        "fingerprints",
    )
    sort_key = struct(isnull("id").alias("unnamed"), "id", "text_hash")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        ),
        "classes",
    )

    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = lookup(distinct_df, roots_df, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups_df = with_group_totals(
        components_df,
        ["root"],
        F.min("first").alias("best"),
        F.sum("rows").alias("group_size"),
    )
    decisions_df = lookup(
        fingerprints_df,
        groups_df.select("fingerprint", "best", "group_size"),
        "fingerprint",
        "inner",
    )
    return decisions_df.withColumns(
        {"component_id": col("best.id"), "kept": sort_key.eqNullSafe(col("best"))}
    )


def _generate_buckets(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of size-bounded buckets (`members`) such that every close pair shares at least one bucket."""
    # A bucket with more than 2^d members has more than d varying bits, so every split makes progress.
    is_oversized = col("size") > max(bucket_size, 1 << max_distance)
    masks = array(*(lit(mask).cast("long") for mask in bucket_masks(max_distance)))
    entries_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    while True:
        keyed_df = entries_df.withColumn(
            "shared", col("fingerprint").bitwiseAND(col("mask"))
        )
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        sizes_df = stage(
            keyed_df.groupBy(*_BUCKET_KEYS)
            .agg(count("*").alias("size"), varying_bits)
            .filter("size > 1"),
            "buckets",
        )
        within_limit_df = lookup(
            keyed_df, sizes_df.filter(~is_oversized), _BUCKET_KEYS, "left_semi"
        )
        yield within_limit_df.groupBy(*_BUCKET_KEYS).agg(
            collect_list("fingerprint").alias("members")
        ).select("members")

        oversized_df = sizes_df.filter(is_oversized).select(
            *_BUCKET_KEYS, _refine_masks(col("varying"), max_distance).alias("finer")
        )
        if oversized_df.isEmpty():
            return
        split_df = lookup(keyed_df, oversized_df, _BUCKET_KEYS, "inner").select(
            "fingerprint", explode("finer").alias("mask")
        )
        entries_df = stage(split_df.distinct(), "crowded")


def _refine_masks(varying_bits: Column, max_distance: int) -> Column:
    """Split a bucket's varying bits round-robin across `max_distance + 1` masks. A close pair matches on at least one."""
    bits = F.filter(
        expr("transform(sequence(0, 63), n -> shiftleft(1L, n))"),
        lambda b: varying_bits.bitwiseAND(b) != 0,
    )

    def build_mask(mask_index: int) -> Column:
        assigned_bits = F.filter(
            bits, lambda _, i: i % (max_distance + 1) == mask_index
        )
        return aggregate(
            assigned_bits,
            bitwise_not(varying_bits),
            lambda acc, bit: acc.bitwiseOR(bit),
        )

    return array(*map(build_mask, range(max_distance + 1)))
