"""Hilbert curve keys for randomly projected and shifted vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# A key has NUM_AXES * BITS_PER_AXIS bits, which must fit in a signed 64-bit integer.
NUM_AXES = 15
BITS_PER_AXIS = 4
# Maximum random shift of a curve's grid along each axis, as a fraction of the data.
MAX_SHIFT = 0.25


@dataclass(frozen=True)
class HilbertCurve:
    """The directions of one random projection and the grid cell boundaries along each."""

    directions: np.ndarray
    borders: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> Self:
        """Sample orthogonal directions biased towards high variance in `sample`, and bin each at shifted quantiles."""
        rng = np.random.default_rng(seed)
        centred = sample - sample.mean(0)
        directions = np.linalg.qr(
            centred.T @ rng.standard_normal((len(sample), NUM_AXES))
        )[0]
        grid = np.arange(1, 2**BITS_PER_AXIS) / 2**BITS_PER_AXIS * (1 + MAX_SHIFT)
        shifts = rng.uniform(0, MAX_SHIFT, directions.shape[1])
        bin_edges = map(
            np.quantile, (sample @ directions).T, np.clip(grid - shifts[:, None], 0, 1)
        )
        return cls(directions, np.stack(list(bin_edges)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector's grid cell."""
        cells = map(np.searchsorted, self.borders, (vectors @ self.directions).T)
        return hilbert_index(np.stack(list(cells)), BITS_PER_AXIS)


def hilbert_index(cells: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Compute the Hilbert index of each column of `cells` using Skilling's transform (2004)."""
    axes = cells.astype(np.int64)
    for bit in range(bits_per_axis - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleave the bits and decode the resulting Gray code into the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits_per_axis - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index
