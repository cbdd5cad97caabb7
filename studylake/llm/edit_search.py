"""Approximate passage search in a symbol stream, using CGK embeddings and locality-sensitive hashing (LSH).

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step
emits the current symbol, and a random bit determined by the step and symbol decides whether to advance.
Walks over strings with a small edit distance tend to resynchronize, so their outputs are close in
Hamming distance. A few sampled output positions then form an LSH key.

Symbols are non-negative integers. `UNKNOWN_SYMBOL` represents any symbol that appears in no passage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from studylake.llm.arrays import sizes_to_offsets, chunk_by_size, expand_ranges

UNKNOWN_SYMBOL = -1

_KEYS_PER_WALK = 6
_POSITIONS_PER_KEY = 3
_WALK_BATCH_SIZE = 4
_CALIBRATION_TRIALS = 2000
_WINDOW_BATCH_SIZE = 1024
_CANDIDATE_BATCH_SIZE = 8192
_SYMBOL_CELLS = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each edit type is encoded as the index shift it applies to subsequent symbols.
_INSERTION, _SUBSTITUTION, _DELETION = _EDIT_KINDS = (-1, 0, 1)


class HashFilter:
    """Single-hash Bloom filter over 64-bit hashes, with a few false positives and no false negatives."""

    def __init__(self, hashes: np.ndarray):
        index_bits = min(max(len(hashes), 1).bit_length() + 6, 25)
        self._shift = np.uint64(64 - index_bits)
        bitmap = np.zeros(1 << index_bits, bool)
        bitmap[hashes >> self._shift] = True
        self._bytes = np.packbits(bitmap, bitorder="little")

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the set."""
        bit_indices = (hashes >> self._shift).view(np.int64)
        return (
            self._bytes.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


@dataclass(frozen=True)
class Stream:
    """Concatenated symbols of multiple texts, with per-text offsets in `bounds`.

    Each text is left-padded with `lead` unknown symbols, so a window can align with the end of a shortened
    passage even when that passage is at the start of the text.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    lead: int = 0

    @classmethod
    def padded(cls, symbols: np.ndarray, offsets: np.ndarray, padding: int) -> "Stream":
        """Build a stream with `padding` unknown symbols prepended to each text."""
        symbols = np.insert(symbols, np.repeat(offsets[:-1], padding), UNKNOWN_SYMBOL)
        return cls(symbols, offsets + padding * np.arange(len(offsets)), padding)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return `width` symbols from each start, padded with `UNKNOWN_SYMBOL` past the end of its text."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = positions < self.bounds[self.text_at(starts) + 1, None]
        return np.where(
            in_bounds, self.symbols.take(positions, mode="clip"), UNKNOWN_SYMBOL
        )


class LengthBandIndex:
    """LSH index over passages of similar length. The window width is the length of the shortest passage."""

    def __init__(self, passages: Sequence[np.ndarray], edit_rate: float, recall: float):
        self.lengths = np.array([len(passage) for passage in passages])
        self.allowed = (self.lengths * edit_rate + 1e-9).astype(int)
        self.width, max_length = int(self.lengths.min()), int(self.lengths.max())
        stream = Stream(np.concatenate(passages), sizes_to_offsets(self.lengths))
        self._passages = stream.windows(stream.bounds[:-1], max_length)
        min_lengths = {
            edits: self.lengths[self.allowed == edits].min()
            for edits in np.unique(self.allowed)
        }
        self._walks = range(
            max(
                walks_needed(self.width, length, edits, recall)
                for edits, length in min_lengths.items()
            )
        )

        keys = compute_lsh_keys(self._passages[:, : self.width], self._walks)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)
        self._key_filter = HashFilter(self._keys)
        # An edit changes at most n of a passage's n-grams, so a match must preserve the rest (q-gram lemma).
        self.gram = next((n for n in (3, 2) if self._surviving(n) > 1), 1)
        self._gram_filter = HashFilter(hash_ngrams(stream.symbols, self.gram))

    def possible_starts(self, positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return window starts followed by enough indexed n-grams, given candidate n-gram positions and hashes."""
        min_hits = self._surviving(self.gram)
        max_span = int((self.lengths + self.allowed).max()) - self.gram + 1
        hit_positions = positions[self._gram_filter.holds(hashes)]
        last_hit = hit_positions[min_hits - 1 :]
        # Select starts whose next n-gram hit is `first_hit` and whose span still covers the required `last_hit`.
        first_hit = hit_positions[: len(last_hit)]
        earliest_start = (
            np.maximum(last_hit - max_span, np.append(-1, first_hit)[:-1]) + 1
        )
        return expand_ranges(
            earliest_start, np.maximum(first_hit - earliest_start + 1, 0)
        )[1]

    def search(self, stream: Stream, starts: np.ndarray) -> list[np.ndarray]:
        """Return batches of verified (passage, edits, start, end) matches around windows with a matching LSH key."""
        match_batches = []
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            keys = compute_lsh_keys(
                stream.windows(batch_starts, self.width), self._walks
            )
            window_idx, key_idx = np.nonzero(self._key_filter.holds(keys))
            low, high = (
                np.searchsorted(self._keys, keys[window_idx, key_idx], side)
                for side in ("left", "right")
            )
            for chunk in chunk_by_size(high - low, _CANDIDATE_BATCH_SIZE):
                hit_idx, entry_idx = expand_ranges(low[chunk], (high - low)[chunk])
                pairs = np.unique(
                    batch_starts[window_idx[chunk][hit_idx]] * len(self.lengths)
                    + self._owners[entry_idx]
                )
                match_batches.append(
                    self._verify(stream, *np.divmod(pairs, len(self.lengths)))
                )
        return match_batches

    def _verify(
        self, stream: Stream, starts: np.ndarray, passage_idx: np.ndarray
    ) -> np.ndarray:
        max_edits, text_idx = int(self.allowed.max()), stream.text_at(starts)
        starts = np.maximum(starts - max_edits, stream.bounds[text_idx] + stream.lead)
        regions = stream.windows(starts, self._passages.shape[1] + 3 * max_edits)
        # Each passage symbol missing from the region costs an edit. This lower bound prunes most candidates cheaply.
        row = np.arange(len(starts))[:, None]
        present = np.zeros((len(starts), _SYMBOL_CELLS), bool)
        present[row, regions % _SYMBOL_CELLS] = present[:, UNKNOWN_SYMBOL] = True
        is_viable = (~present[row, self._passages[passage_idx] % _SYMBOL_CELLS]).sum(
            axis=1
        ) <= self.allowed[passage_idx]
        starts, passage_idx, regions, text_idx = (
            arr[is_viable] for arr in (starts, passage_idx, regions, text_idx)
        )
        edits, begin, end = find_best_alignments(
            self._passages[passage_idx], self.lengths[passage_idx], regions
        )
        matches = np.column_stack(
            [
                passage_idx,
                edits,
                starts + begin,
                np.minimum(starts + end, stream.bounds[text_idx + 1]),
            ]
        )
        return matches[edits <= self.allowed[passage_idx]]

    def _surviving(self, n: int) -> int:
        return int((self.lengths - n + 1 - n * self.allowed).min())


def cgk_embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute CGK embeddings with shape (step, window, walk).

    `multipliers` holds one random 32-bit integer per step and walk. Outputs are hashed symbols, or 0 once a
    walk has passed the end of its window.
    """
    num_windows, width = windows.shape
    padded = np.zeros((num_windows, width + 1), np.uint32)
    hashed = (windows + 2).astype(np.uint32) * np.uint32(0x9E3779B1)
    padded[:, :width] = hashed ^ hashed >> 15
    positions = np.repeat(
        np.arange(num_windows)[:, None] * (width + 1), multipliers.shape[1], axis=1
    )
    outputs = np.empty((len(multipliers), *positions.shape), np.uint32)
    for output, multiplier in zip(outputs, multipliers):
        padded.take(positions, out=output, mode="clip")
        positions += output * multiplier >> 31
    return outputs


def compute_lsh_keys(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute several LSH keys per window and walk by hashing fixed sampled positions of the embedding."""
    multipliers, positions = _sample_walk_parameters(windows.shape[1], walks)
    embeddings = cgk_embed(windows, multipliers)
    walk_idx = np.repeat(np.arange(len(walks)), _KEYS_PER_WALK)
    keys = (np.arange(1, len(walk_idx) + 1, dtype=np.uint64) * _HASH_MULTIPLIER)[
        :, None
    ]
    for steps in positions.T:
        keys = (keys ^ embeddings[steps, :, walk_idx]) * _HASH_MULTIPLIER
    return keys.T


@cache
def walks_needed(width: int, length: int, edits: int, recall: float) -> int:
    """Estimate by simulation how many walks are needed to reach `recall` for passages with `edits` edits.

    A copy counts as found if it shares an LSH key with the original, and each edit pattern must reach the
    target separately. Only the two windows aligned with the passage's start and end are considered.
    """
    if not edits:
        return 1
    rng = np.random.default_rng([width, length, edits])
    required_walks = 0
    # Surround each passage with `edits` symbols of context on both sides.
    original = rng.integers(1 << 20, size=(_CALIBRATION_TRIALS, length + 2 * edits))
    columns = np.arange(original.shape[1])
    window = edits + np.arange(width)
    for positions, shifts in _generate_edit_patterns(rng, length, edits):
        edited = original
        for pos, shift in zip(edits + positions, shifts):
            shifted = np.take_along_axis(
                edited,
                np.clip(columns + shift * (columns >= pos), 0, columns[-1]),
                axis=1,
            )
            edited = np.where(
                (columns == pos) & (shift != _DELETION), UNKNOWN_SYMBOL, shifted
            )
        windows = (
            original[:, window],
            edited[:, window],
            np.take_along_axis(edited, window - shifts.sum(axis=0), 1),
        )
        num_walks, missed = 0, np.arange(_CALIBRATION_TRIALS)
        while len(missed) > (1 - recall) * _CALIBRATION_TRIALS:
            walk_batch = range(num_walks, num_walks + _WALK_BATCH_SIZE)
            keys, start_keys, end_keys = (
                compute_lsh_keys(variant[missed], walk_batch) for variant in windows
            )
            num_walks, missed = (
                walk_batch.stop,
                missed[~((keys == start_keys) | (keys == end_keys)).any(axis=1)],
            )
        required_walks = max(required_walks, num_walks)
    return required_walks


def find_best_alignments(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each pattern's minimum edit distance to a substring of its text, with that substring's start and end."""
    # Encode each DP cell as edits * edit_cost + start, so a single minimum selects both.
    edit_cost = texts.shape[1] + 1
    gap_costs = np.arange(edit_cost, dtype=np.int32) * edit_cost
    dp_row = np.tile(np.arange(edit_cost, dtype=np.int32), (len(texts), 1))
    final_row = dp_row.copy()
    for prefix_length, symbols in enumerate(patterns.T, start=1):
        diagonal = dp_row[:, :-1] + (texts != symbols[:, None]) * np.int32(edit_cost)
        dp_row += edit_cost
        np.minimum(dp_row[:, 1:], diagonal, out=dp_row[:, 1:])
        dp_row = np.minimum.accumulate(dp_row - gap_costs, axis=1) + gap_costs
        final_row[lengths == prefix_length] = dp_row[lengths == prefix_length]
    return *np.divmod(final_row.min(axis=1), edit_cost), final_row.argmin(axis=1)


def hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position."""
    padded = (np.append(symbols, np.full(n - 1, UNKNOWN_SYMBOL)) + 2).view(np.uint64)
    hashes = np.zeros(len(symbols), np.uint64)
    for offset in range(n):
        hashes = (hashes ^ padded[offset : offset + len(symbols)]) * _HASH_MULTIPLIER
    return hashes


def _generate_edit_patterns(
    rng: np.random.Generator, length: int, edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, kinds) by edit and trial: mixed edits, then each kind scattered, contiguous and centred."""
    shape = (edits, _CALIBRATION_TRIALS, 1)
    edit_idx = np.arange(edits)[:, None, None]
    yield rng.integers(length, size=shape), rng.choice(_EDIT_KINDS, shape)
    for kind in _EDIT_KINDS:
        kinds = np.full(shape, kind)
        max_start = length if kind == _INSERTION else length - edits
        yield rng.integers(length - kind * edit_idx, size=shape), kinds
        for start in (
            rng.integers(max_start + 1, size=shape[1:]),
            np.full(shape[1:], max_start // 2),
        ):
            yield start + edit_idx * (kind == _SUBSTITUTION), kinds


@cache
def _sample_walk_parameters(width: int, walks: range) -> tuple[np.ndarray, np.ndarray]:
    """Sample a random multiplier for each step and walk, and the embedding positions for each key.

    A walk averages two steps per symbol. Positions are sampled uniformly so that some keys fall entirely
    on one side of a gap, because walks rarely resynchronize after a long gap.
    """
    num_steps = max(2 * width, _POSITIONS_PER_KEY)
    multipliers = []
    positions = []
    for walk in walks:
        rng = np.random.default_rng([width, walk])
        multipliers.append(rng.integers(1 << 32, size=num_steps, dtype=np.uint32))
        positions.extend(
            rng.permutation(num_steps)[:_POSITIONS_PER_KEY]
            for _ in range(_KEYS_PER_WALK)
        )
    return np.column_stack(multipliers), np.array(positions)
