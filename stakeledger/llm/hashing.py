"""64-bit hashes of many runs of symbols at once."""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(symbols: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each run ``symbols[first:last]``; runs are in order and don't overlap.

    Each symbol is spread together with its place in the run before they are added up.
    Sums of powers would be cheaper, but give some long words of two letters the same hash.
    """
    places = np.arange(len(symbols))
    starts = np.zeros(len(symbols), np.int64)
    starts[first] = first
    places -= np.maximum.accumulate(starts)
    spread = mix((places.astype(np.uint64) << np.uint64(21)) + symbols + np.uint64(1))
    sums = np.r_[np.uint64(0), np.cumsum(spread, dtype=np.uint64)]
    return mix(sums[last] - sums[first])
