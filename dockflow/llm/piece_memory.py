"""Encoding texts piece by piece, each different piece only once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class _Places(dict):
    """Number pieces in order of their first appearance; ``new`` lists the latest."""

    new: list[str]

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        self.new.append(piece)
        return place


class PieceMemory:
    """Ids of texts that ``split`` cuts into pieces and ``encode_new`` encodes.

    ``encode_new`` takes a list of pieces and returns their ids after each other
    and how many each has. About ``remembered`` different pieces are kept.
    """

    def __init__(
        self, split: Callable[[str], list[str]], encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        remembered: int,
    ):
        self._split, self._encode_new, self._remembered = split, encode_new, remembered
        self._forget()

    def _forget(self) -> None:
        self._places = _Places()
        self._ids = np.zeros(0, np.int64)
        self._ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the texts' bounds in them."""
        if len(self._places) > self._remembered:
            self._forget()
        split = [self._split(t) for t in texts]
        counts = np.array([len(s) for s in split], np.int64)
        self._places.new = []
        places = np.fromiter(map(self._places.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        if self._places.new:
            ids, sizes = self._encode_new(self._places.new)
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        starts = self._ends[places]
        sizes = self._ends[places + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.arange(total) + np.repeat(starts - ends + sizes, sizes)]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
