"""Vectorised 64-bit hashes of the words and shingles of many texts at once.

A batch of texts is handled as one byte array. Words are runs of bytes other
than space and the control characters 9 to 13, so a word never needs a Python
object of its own. Batches are cut into pieces of about ``CHUNK_BYTES`` (a
longer text is a piece by itself) to keep temporary arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POSITIONS = np.random.default_rng(20240229).integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective mixing of 64-bit integers: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[bounds[i]:bounds[i + 1]]`` are text i's."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray  # the texts' bytes; text i has data[cuts[i]:cuts[i + 1]]
    cuts: np.ndarray
    starts: np.ndarray  # of the words, in data
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and their bounds in it; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together, at least one text each."""
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, j
        i = j


def word_batches(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash every word of every text; ``lower`` folds A-Z first."""
    data, bounds = text_bytes(texts)
    for i, j in pieces(bounds):
        part, cuts = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        if lower:
            part = _LOWER[part]
        inside = ~_SPACE[part]
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        before[cuts[:-1][cuts[:-1] < len(part)]] = False
        after = np.zeros(len(part), bool)
        after[:-1] = ~before[1:] | ~inside[1:]
        after[-1:] = True
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & after) + 1
        yield Words(i, span_hashes(part, starts, ends), np.searchsorted(starts, cuts), part, cuts, starts, ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans that follow each other and don't overlap; empty spans are not allowed."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    weights = _POSITIONS[at & 0xFFFF]
    if lengths.max() > 1 << 16:
        weights = weights * (mix((at >> 16).astype(np.uint64)) | np.uint64(1))
    values = (data[at + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * weights
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))


def shingles(words: Words, size: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each one is from.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle if ``whole_if_short``.
    """
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    n = len(words.hashes)
    runs = max(0, n - size + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(size if runs else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : runs + k]
    keep = owner[:runs] == owner[size - 1 :][:runs]
    found, owners = mix(total[keep]), owner[:runs][keep]
    if whole_if_short:
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            whole = np.array([_fold(words.hashes[words.bounds[i] : words.bounds[i + 1]]) for i in short], np.uint64)
            found, owners = np.concatenate([found, mix(whole)]), np.concatenate([owners, short])
            order = np.argsort(owners, kind="stable")
            found, owners = found[order], owners[order]
    return found, owners


def _fold(hashes: np.ndarray) -> int:
    total = len(hashes) * 0x632BE59BD9B4E019
    for h in hashes:
        total = (total * 0x9E3779B97F4A7C15 + int(h)) & 0xFFFFFFFFFFFFFFFF
    return total


def distinct_by_owner(values: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each owner; bounds of each of the ``n`` owners' runs."""
    cuts = np.searchsorted(owners, np.arange(n + 1))
    sets = [np.unique(values[cuts[i] : cuts[i + 1]]) for i in range(n)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else values[:0]), bounds
