"""Map documents onto a Hilbert curve so that documents with similar tokens get nearby keys."""

from dataclasses import dataclass

import numpy as np

from studylake.llm.arrays import parent_indices


@dataclass(frozen=True)
class CurveConfig:
    """Settings for hashing tokens into `features` buckets and projecting onto `dimensions` axes of `bits` bits each."""

    features: int = 512
    dimensions: int = 6
    bits: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError("A curve key has between 1 and 63 bits")

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the Hilbert key of each document. A key depends only on that document's token ids."""
        buckets = ((token_ids * np.uint32(0x9E3779B1)) >> np.uint32(12)) % np.uint32(
            self.features
        )
        counts = np.bincount(
            parent_indices(offsets) * self.features + buckets,
            minlength=(len(offsets) - 1) * self.features,
        )
        vectors = np.sqrt(counts.reshape(-1, self.features))
        vectors -= vectors.mean(axis=1, keepdims=True)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        points = vectors @ np.random.default_rng(self.seed).standard_normal(
            (self.features, self.dimensions)
        )
        # The coordinates are roughly standard normal, so this logistic function spreads them evenly over the grid.
        grid_size = 1 << self.bits
        cells = np.minimum(grid_size / (1 + np.exp(-1.7 * points)), grid_size - 1)
        return hilbert_index(cells.astype(np.int64), self.bits)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = [column.copy() for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
