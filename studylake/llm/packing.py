"""Pack documents into training sequences, keeping similar documents adjacent.

Each text is tokenized once and assigned a Hilbert key. Only keys and lengths are range-sorted. A
cumulative sum of the lengths gives each document's offset in a global token stream, which is split
every `sequence_length` tokens. Only the last sequence of the corpus needs padding, and the result
is independent of input partitioning.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from studylake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_flat_bytes,
    expand_ranges,
    chunk_texts,
)
from studylake.llm.hilbert import CurveConfig
from studylake.llm.tables import stage
from studylake.llm.tasks import map_texts
from studylake.llm.tokenizing import vocabulary_size, worker_encoder
from studylake.operators.ordered import with_running_aggregates, running_sum
from studylake.workers import Batches, map_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKENIZED_TYPE = pa.struct(
    [("curve_key", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
)
_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "curve_key",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    eos_id: int = 1,
    curve: CurveConfig = CurveConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment with its position.

    Each document has `doc_tokens` tokens, including a trailing `eos_id`. A segment stores `length` of
    them, beginning at `start`, in `ids` (little-endian uint32) and is placed at `offset` in sequence
    `sequence_id`. Sequences are numbered from 0 in Hilbert order. `tokenizer_file` defaults to a file
    in `$TOKENIZER_DIR`.

    A null or empty text becomes a single EOS token, and long texts span multiple sequences. Ties on
    `curve_key` are broken by id, nulls first. All rows are packed, including those with null or
    duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    storage_dtype = (
        "<u2" if max(vocabulary_size(tokenizer_json) - 1, eos_id) < 1 << 16 else "<u4"
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = worker_encoder(tokenizer_bc.value).encode(texts)
        sizes = np.diff(offsets) + 1
        ids_with_eos = to_binary_array(
            np.insert(ids.astype(storage_dtype), offsets[1:], eos_id),
            sizes_to_offsets(sizes),
        )
        return pa.StructArray.from_arrays(
            [curve.keys(ids, offsets), sizes, ids_with_eos], _TOKENIZED_TYPE.names
        )

    tokenized = docs.select(
        col(id_col).alias("id"),
        map_texts(spark, tokenize, _TOKENIZED_TYPE, text_col).alias("doc"),
    )
    with_row_ids = tokenized.select(
        "id",
        "doc.*",
        xxhash64("doc.ids").alias("content"),
        monotonically_increasing_id().alias("row"),
    )
    tokens = stage(with_row_ids, "tokens")

    sort_keys = ["curve_key", "id", "content", "row"]
    end_offsets = with_running_aggregates(
        tokens.drop("ids"),
        [],
        sort_keys,
        {"stream_end": running_sum(col("doc_tokens"))},
    )
    docs_with_offsets = tokens.drop("content").join(
        end_offsets.select("row", "stream_end").hint("shuffle_hash"), "row"
    )
    return _split_at_sequence_boundaries(
        docs_with_offsets, sequence_length, storage_dtype
    ).withColumnRenamed("id", id_col)


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `piece_offsets` (for attention masks) and `ids`.

    A short sequence is right-padded with `pad_id` unless its length is a power of two.
    """
    sorted_segments = array_sort(collect_list(struct("offset", "ids")))
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded = rpad(ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, sequence_length: int, storage_dtype: str
) -> DataFrame:
    """Split each document into one segment per sequence it spans."""
    id_field = ("id", to_arrow_type(docs_with_offsets.schema["id"].dataType))
    schema = pa.schema(
        [
            id_field,
            *((name, pa.int64()) for name in _PLACEMENT_COLUMNS),
            ("ids", pa.binary()),
        ]
    )

    def split_documents(docs: pa.RecordBatch) -> pa.RecordBatch:
        sizes = docs["doc_tokens"].to_numpy()
        stream_end = docs["stream_end"].to_numpy()
        stream_start = stream_end - sizes
        first_sequence = stream_start // sequence_length
        doc_idx, sequence_id = expand_ranges(
            first_sequence, (stream_end - 1) // sequence_length - first_sequence + 1
        )
        segment_start = np.maximum(stream_start[doc_idx], sequence_id * sequence_length)
        length = (
            np.minimum(stream_end[doc_idx], (sequence_id + 1) * sequence_length)
            - segment_start
        )
        ids = to_flat_bytes(docs["ids"])[0].view(storage_dtype).astype("<u4")
        columns = {
            "id": docs["id"].take(doc_idx),
            "start": segment_start - stream_start[doc_idx],
            "length": length,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_id,
            "offset": segment_start % sequence_length,
            "curve_key": docs["curve_key"].take(doc_idx),
            "ids": to_binary_array(ids, sizes_to_offsets(length)),
        }
        return pa.record_batch(columns).cast(schema)

    def process_partition(batches: Batches) -> Batches:
        return (
            split_documents(batch[chunk])
            for batch in batches
            for chunk in chunk_texts(batch["ids"])
        )

    return map_batches(docs_with_offsets, process_partition, schema)
