"""Hilbert curve keys, which order grid cells so that nearby keys map to nearby cells."""

from __future__ import annotations

import numpy as np


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``cells``, with ``bits`` bits per coordinate (Skilling, 2004).

    Starting from the most significant bit, the lower bits are inverted or swapped to undo the curve's
    rotations and reflections. The interleaved bits then form the Gray code of the index.
    """
    axes = np.array(cells, np.int64).T
    if bits * len(axes) > 63:
        raise ValueError("a key holds at most 63 bits")
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            keys = keys << 1 | bit ^ keys & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - bit)
            axes[0] ^= swap_mask | low_bits_mask * bit
            axis ^= swap_mask
    return keys
