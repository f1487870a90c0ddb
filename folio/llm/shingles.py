"""Words of whole texts and hashes of their five-word windows, for operators that compare texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WINDOW = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, so that neighbouring ones share no pattern."""
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    return (values ^ (values >> _SHIFT)) * _FACTOR


def words(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space."""
    return text.encode("utf-8").split() if text else []


def window_hashes(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each window of five words; fewer words count as one window, none as no window."""
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(WINDOW, len(hashes))
    last = len(hashes) - size + 1
    # The start value keeps windows of different lengths apart.
    total = np.full(last, size, np.uint64)
    for i in range(size):
        total = scrambled(total + hashes[i:last + i])
    return total
