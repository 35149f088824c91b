"""Randomly rotated and shifted Hilbert curves that map similar unit vectors to nearby keys."""

from dataclasses import dataclass

import numpy as np

_BITS = 8
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each grid cell as a row of big-endian bytes.

    ``cells`` has one row of 8-bit coordinates per axis. Implements the transform from Skilling,
    "Programming the Hilbert Curve" (2004), vectorized over all cells.
    """
    axes = cells.astype(np.uint8, order="C")
    for bit in range(_BITS - 1, 0, -1):
        low_mask = np.uint8(2**bit - 1)
        for axis in axes:
            invert_mask = ((axis >> bit) & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.unpackbits(axes.T[:, None, :], axis=1).reshape(axes.shape[1], -1)
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)


@dataclass(frozen=True)
class Curves:
    """Per-curve parameters: a low-dimensional projection scaled to the data, and a grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, num_axes: int) -> "Curves":
        """Fit curves that distribute a ``sample`` of unit vectors roughly evenly over each grid."""
        rng, (_, dim) = np.random.default_rng(0), sample.shape
        bases = np.linalg.qr(rng.normal(size=(num_curves, dim, min(num_axes, dim)))).Q
        std_devs = np.stack(
            [(sample @ basis).std(axis=0, keepdims=True) for basis in bases]
        )
        shifts = rng.uniform(0, _MAX_SHIFT, std_devs.shape)
        return cls(sample.mean(axis=0), bases / (std_devs + 1e-9), shifts)

    def keys(self, unit_vectors: np.ndarray, curve: int) -> np.ndarray:
        """Return the Hilbert keys of ``unit_vectors`` on the given curve."""
        normalized = (
            1 + np.tanh(0.85 * (unit_vectors - self.centre) @ self.projections[curve])
        ) / 2
        shifted = (normalized + self.shifts[curve]) / (1 + _MAX_SHIFT)
        return hilbert_keys(np.minimum(shifted * 2**_BITS, 2**_BITS - 1).T)
