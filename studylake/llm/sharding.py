"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many virtual nodes on a 64-bit hash ring. A row is assigned to the first node
clockwise from its key's hash whose shard has spare capacity. Rows are allocated one ring arc at a
time, so the assignment depends only on the row count per arc. Only those counts, at most two per
virtual node, are collected to the driver. The rows are processed with built-in functions only.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from studylake.llm.tables import stage, text_or_empty
from studylake.operators.joins import with_group_totals
from studylake.operators.ordered import with_running_aggregates, running_sum

_ALLOCATIONS_TYPE = "array<struct<alone: boolean, arc: int, first: long, rows: long, shard: int, first_slot: long>>"


class HashRing:
    """Virtual nodes in clockwise order. A node's position does not depend on the number of shards."""

    def __init__(self, shards: int, virtual_nodes: int):
        nodes = sorted(
            (_hash_virtual_node(shard, node), shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self.points = [point for point, _ in nodes]
        self.shards = [shard for _, shard in nodes]

    def arc(self, point: Column) -> Column:
        """Return the index of the first node at or after `point`, using binary search."""
        points = from_json(lit(json.dumps(self.points)), "array<long>")
        steps = lit(
            [1 << bit for bit in reversed(range(len(self.points).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return when(get(points, index + step - 1) < point, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance) % len(self.points)

    def admit(
        self, arc_counts: Iterable[tuple[bool, int, int]], capacities: list[int]
    ) -> Iterator[dict]:
        """Allocate each arc's rows to the shards clockwise from it, yielding ranges of global row positions."""
        loads, position = [0] * len(capacities), 0
        for is_singleton, arc, remaining in arc_counts:
            node = arc
            while remaining:
                shard = self.shards[node % len(self.shards)]
                row_count = min(remaining, capacities[shard] - loads[shard])
                if row_count:
                    yield dict(
                        alone=is_singleton,
                        arc=arc,
                        first=position,
                        rows=row_count,
                        shard=shard,
                        first_slot=loads[shard],
                    )
                loads[shard] += row_count
                position = position + row_count
                remaining = remaining - row_count
                node = node + 1


def assign_shards(
    df: DataFrame,
    shards: int,
    key_col: str = "text",
    id_col: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based index within the shard.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer rows move when a shard is added.

    Rows with equal keys form a group. Groups are allocated before singletons, so a group stays in one
    shard unless groups alone fill it; an oversized group overflows into as many shards as it needs.
    Null keys are treated as empty strings, and keys may be any length. Ties are broken by a hash of
    the id; rows with null or duplicate ids still get distinct slots. Existing `shard` and `slot`
    columns are replaced, and other columns pass through. Empty input returns no rows.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = HashRing(shards, virtual_nodes)
    join_keys = ["point", "tie"]
    hash_cols = [
        xxhash64(text_or_empty(key_col)).alias("point"),
        xxhash64(id_col).alias("tie"),
    ]

    entries_df = stage(
        df.select(*hash_cols).groupBy(*join_keys).agg(F.count("*").alias("copies")),
        "ring-entries",
    )
    ring_df = with_group_totals(
        entries_df, ["point"], (F.sum("copies") == 1).alias("alone")
    )
    ring_df = ring_df.withColumn("arc", ring.arc(col("point")))
    offsets_df = with_running_aggregates(
        ring_df, [], ["alone", "arc", *join_keys], {"end": running_sum(col("copies"))}
    )

    arc_counts = sorted(
        map(tuple, offsets_df.groupBy("alone", "arc").sum("copies").collect())
    )
    capacities = compute_shard_capacities(
        sum(count for _, _, count in arc_counts), shards, slack
    )
    allocations = from_json(
        lit(json.dumps(list(ring.admit(arc_counts, capacities)))), _ALLOCATIONS_TYPE
    )
    allocations_df = df.sparkSession.range(1).select(inline(allocations))

    positioned_df = (
        df.select(struct("*").dropFields("shard", "slot").alias("row"), *hash_cols)
        .join(offsets_df.hint("shuffle_hash"), join_keys)
        .withColumn(
            "place",
            col("end")
            - row_number().over(Window.partitionBy(*join_keys).orderBy("end")),
        )
    )
    range_offset = col("place") - col("first")
    assigned_df = positioned_df.join(
        broadcast(allocations_df), ["alone", "arc"]
    ).filter(range_offset.between(0, col("rows") - 1))
    return assigned_df.select(
        "row.*", "shard", (col("first_slot") + range_offset).alias("slot")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new `shard=<n>` partition per shard, with files and rows in slot order. Many tasks may write a shard."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack:
        return [math.ceil((1 + slack) * row_count / shards)] * shards
    return [
        row_count // shards + (shard < row_count % shards) for shard in range(shards)
    ]


def _hash_virtual_node(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
        "big",
        signed=True,
    )
