"""Runs of wanted bytes in the texts of a batch, found for all texts at once."""

from __future__ import annotations

import numpy as np

#: Bytes with A-Z folded to a-z; UTF-8 writes no other letter with these bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``inside`` that cross none of ``bounds``.

    ``bounds`` are those of the texts, from 0 to the length of ``inside``.
    """
    bound = np.zeros(len(inside) + 1, bool)
    bound[bounds] = True
    starts = inside & bound[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & bound[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1
