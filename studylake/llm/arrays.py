"""Array helpers for code that runs inside tasks.

Ragged data is held flat, with `bounds`: item `i` owns the values `bounds[i]:bounds[i + 1]`.
"""

import sys
import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 4 << 20
_BYTES_PER_ROW = 256


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive items with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every number of every range `starts[i]:starts[i] + sizes[i]`, as (i, number)."""
    bounds = sizes_to_offsets(sizes)
    item = parent_indices(bounds)
    return item, np.arange(bounds[-1]) + (starts - bounds[:-1])[item]


def chunk_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Consecutive runs of items. A run is over `budget` by its last item at most."""
    if not len(sizes):
        return []
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // budget)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(sizes)])
    ]


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Runs of whole texts that are small enough to work on at once."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, _CHUNK_BYTES
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of non-null strings or binaries, without a copy of the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of each item's values as one binary."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters between ASCII white space, and each text's bounds in them."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    filled = pc.binary_length(parts).to_numpy() > 0
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return parts.filter(filled).cast(pa.string()), bounds - np.searchsorted(
        np.flatnonzero(~filled), bounds
    )


def split_normalized_words(
    texts: pa.Array, categories: str
) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased runs of characters in these major Unicode categories, and each text's bounds in them."""
    table = _build_normalization_table(categories)
    folded = [
        table.take(code_points(text)).tobytes().decode("utf-32-le")
        for text in texts.to_pylist()
    ]
    return split_words(pa.array(folded, pa.string()))


def code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def index_in(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each value in `known`, or -1."""
    return pc.index_in(values, known).fill_null(-1).to_numpy()


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(each.lower()[0]) if unicodedata.category(each)[0] in categories else 0x20
        for each in characters
    )
    return np.fromiter(folded, "<u4", sys.maxunicode + 1)
