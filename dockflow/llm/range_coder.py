"""Adaptive compression of token ids by context mixing and range coding.

Ids are cut into blocks that know nothing of each other and carry a checksum, so
any block can be read, or found damaged, alone. All blocks of a segment are coded
in step with each other, one id of each at a time, as arrays.

An id is first compared with what followed the last two ids before (order 2) and
what followed the last one (order 1). Which of them is right, or else whether the
block has the id already, or how many bits a new id has, is one symbol. Its odds are
mixed from two adaptive counts: of all symbols of the block so far, and of those met
while the two predictions had the same recent success. An id that the block has
already is coded by how often it occurred there (order 0). Bits of a new id have
even odds.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
#: Ids must be below this, so that their bits fit one coding step.
MAX_ID = 1 << 16
_SYMBOLS = 20  # predicted by order 2, by order 1, in the block already, or new with 0 to 16 bits
_SLOTS = 1024
_GAIN, _FULL = 24, 1 << 12
_HEAD = struct.Struct("<4sII")
_MAGIC = b"TKR2"
_LOW = np.uint64(0xFFFFFF)


class _Model:
    """Adaptive state of ``n`` blocks. Arrays shrink with ``keep`` when blocks end.

    An id is known by its place among the block's distinct ids, in order of appearance.
    """

    def __init__(self, n: int, block_ids: int):
        self.n = n
        self.counts = np.ones((n, _SYMBOLS), np.int32)
        self.hits = np.zeros((n, 16, _SYMBOLS), np.int32)
        self.next1 = np.full((n, _SLOTS), -1, np.int32)
        self.next2 = np.full((n, _SLOTS), -1, np.int32)
        self.last, self.last2 = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.trust1, self.trust2 = np.zeros(n, np.int64), np.zeros(n, np.int64)
        side = int(np.ceil(np.sqrt(block_ids)))
        self.seen = np.zeros((n, side, side), np.int32)  # how often each place occurred
        self.rows = np.zeros((n, side), np.int32)  # sums of its rows

    def keep(self, n: int) -> None:
        for name, value in vars(self).items():
            if name != "n":
                setattr(self, name, value[:n])
        self.n = n

    def odds(self) -> np.ndarray:
        """Cumulative odds of all symbols, from 0 to each block's total."""
        every = np.arange(self.n)
        self.slot1 = self.last & (_SLOTS - 1)
        self.slot2 = (self.last * 40503 + self.last2 * 30011 >> 3) & (_SLOTS - 1)
        self.guess1, self.guess2 = self.next1[every, self.slot1], self.next2[every, self.slot2]
        self.trust = self.trust2 * 4 + self.trust1
        total = np.zeros((self.n, _SYMBOLS + 1), np.int32)
        np.cumsum(self.counts + self.hits[every, self.trust], axis=1, out=total[:, 1:])
        return total

    def span(self, blocks: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids so far have a lower place, and how many have this one."""
        row, column = np.divmod(places, self.rows.shape[1])
        every, rows, seen = np.arange(len(blocks)), self.rows[blocks], self.seen[blocks, row]
        size = seen[every, column]
        return rows.cumsum(axis=1)[every, row] - rows[every, row] + seen.cumsum(axis=1)[every, column] - size, size

    def find(self, blocks: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The places whose spans hold ``values``."""
        last, every = self.rows.shape[1] - 1, np.arange(len(blocks))
        rows = self.rows[blocks]
        ends = rows.cumsum(axis=1)
        row = np.minimum((ends <= values[:, None]).sum(axis=1), last)
        values = values - ends[every, row] + rows[every, row]
        column = (self.seen[blocks, row].cumsum(axis=1) <= values[:, None]).sum(axis=1)
        return row * (last + 1) + np.minimum(column, last)

    def learn(self, places: np.ndarray, symbols: np.ndarray) -> None:
        every = np.arange(self.n)
        row, column = np.divmod(places, self.rows.shape[1])
        self.rows[every, row] += 1
        self.seen[every, row, column] += 1
        for counts, gain, place in ((self.counts, _GAIN, (every,)), (self.hits, 2 * _GAIN, (every, self.trust))):
            grown = counts[(*place, symbols)] + gain
            counts[(*place, symbols)] = grown
            full = np.flatnonzero(grown > _FULL)
            if len(full):
                rows = tuple(p[full] for p in place)
                counts[rows] = (counts[rows] + 1) // 2
        self.trust1 = np.where(self.guess1 == places, np.minimum(self.trust1 + 1, 3), 0)
        self.trust2 = np.where(self.guess2 == places, np.minimum(self.trust2 + 1, 3), 0)
        self.next1[every, self.slot1] = self.next2[every, self.slot2] = places
        self.last2, self.last = self.last, places


def _bits(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


def _places(ids: np.ndarray, block_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id's place among the distinct ids of its block, and whether it is new there."""
    block = np.arange(len(ids)) // block_ids
    _, first, same = np.unique(block * MAX_ID + ids, return_index=True, return_inverse=True)
    new = np.zeros(len(ids), bool)
    new[first] = True
    count = np.cumsum(new)
    return (count - count[block * block_ids])[first[same]], new


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Compress ids from 0 to ``MAX_ID`` - 1 to a segment of independent blocks."""
    ids = np.ascontiguousarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < MAX_ID:
        raise ValueError(f"ids must be from 0 to {MAX_ID - 1}")
    n = -(-len(ids) // block_ids)
    lengths = np.minimum(block_ids, len(ids) - np.arange(n) * block_ids)
    table, places, new = (np.zeros((n, block_ids), kind) for kind in (np.int64, np.int32, bool))
    table.ravel()[: len(ids)] = ids
    places.ravel()[: len(ids)], new.ravel()[: len(ids)] = _places(ids, block_ids)
    digits = np.zeros((n, 6 * block_ids + 8), np.uint16)
    used = np.zeros(n, np.int64)
    low, width = np.zeros(n, np.uint64), np.full(n, 1 << 32, np.uint64)
    model = _Model(n, block_ids)

    def put(start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        m = len(start)
        unit = width[:m] // total.astype(np.uint64)
        low[:m] += unit * start.astype(np.uint64)
        width[:m] = unit * size.astype(np.uint64)
        while len(small := np.flatnonzero(width[:m] <= _LOW)):
            _shift(small)
            width[small] <<= np.uint64(8)

    def _shift(lanes: np.ndarray) -> None:
        # A digit above 255 holds a carry for the one before; see below.
        digits[lanes, used[lanes]] = low[lanes] >> np.uint64(24)
        used[lanes] += 1
        low[lanes] = (low[lanes] & _LOW) << np.uint64(8)

    for t in range(block_ids if n > 1 else len(ids)):
        if t == lengths[-1] and n:
            model.keep(n - 1)
        now, place, every = table[: model.n, t], places[: model.n, t].astype(np.int64), np.arange(model.n)
        odds = model.odds()
        bits = _bits(now)
        symbols = np.where(new[: model.n, t], bits + 3, 2)
        symbols = np.where(model.guess2 == place, 0, np.where(model.guess1 == place, 1, symbols))
        start = odds[every, symbols]
        put(start, odds[every, symbols + 1] - start, odds[:, -1])
        total = np.where((symbols > 2) & (bits > 1), 1 << np.maximum(bits - 1, 0), 1)
        start, size = np.where(total > 1, now - total, 0), np.ones(model.n, np.int64)
        again = np.flatnonzero(symbols == 2)
        start[again], size[again] = model.span(again, place[again])
        total[again] = t
        put(start, size, total)
        model.learn(place, symbols)
    for _ in range(5):
        _shift(np.arange(n))
    while (digits > 255).any():
        carry = digits >> 8
        digits &= 255
        digits[:, :-1] += carry[:, 1:]
    parts = [digits[i, : used[i]].astype(np.uint8).tobytes() for i in range(n)]
    sums = [zlib.crc32(ids[i * block_ids : (i + 1) * block_ids].astype("<u4")) for i in range(n)]
    heads = np.array([[length, len(p), s] for length, p, s in zip(lengths, parts, sums)], "<u4").tobytes()
    return b"".join([_HEAD.pack(_MAGIC, n, block_ids), heads, *parts])


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment; a damaged block raises ``ValueError``."""
    magic, n, block_ids = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    heads = np.frombuffer(data, "<u4", 3 * n, _HEAD.size).reshape(n, 3).astype(np.int64)
    lengths, sizes, sums = heads.T
    ends = _HEAD.size + 12 * n + np.cumsum(sizes)
    given = np.zeros((n, sizes.max(initial=0) + 8), np.uint64)
    for i in range(n):
        given[i, : sizes[i]] = np.frombuffer(data, np.uint8, sizes[i], ends[i] - sizes[i])
    code = np.zeros(n, np.uint64)
    for k in range(4):
        code = code << np.uint64(8) | given[:, k]
    at, width = np.full(n, 4), np.full(n, 1 << 32, np.uint64)
    model, table = _Model(n, block_ids), np.zeros((n, block_ids), np.int64)
    # Ids by place. Damaged data can lead to places that no id has.
    known, distinct = np.zeros((n, model.rows.shape[1] ** 2), np.int64), np.zeros(n, np.int64)

    def take(start: np.ndarray, size: np.ndarray, unit: np.ndarray) -> None:
        m = len(start)
        code[:m] -= unit * start.astype(np.uint64)
        width[:m] = unit * size.astype(np.uint64)
        while len(small := np.flatnonzero(width[:m] <= _LOW)):
            code[small] = code[small] << np.uint64(8) | given[small, np.minimum(at[small], given.shape[1] - 1)]
            width[small] <<= np.uint64(8)
            at[small] += 1

    for t in range(lengths.max(initial=0)):
        if t == lengths[-1]:
            model.keep(n - 1)
        m, every = model.n, np.arange(model.n)
        odds = model.odds()
        unit = width[:m] // odds[:, -1].astype(np.uint64)
        value = np.minimum((code[:m] // unit).astype(np.int64), odds[:, -1] - 1)
        symbols = (odds[:, 1:] <= value[:, None]).sum(axis=1)
        start = odds[every, symbols]
        take(start, odds[every, symbols + 1] - start, unit)
        bits = symbols - 3
        free = np.where(bits > 1, 1 << np.maximum(bits - 1, 0), 1)
        total = np.where(symbols == 2, max(t, 1), free)
        unit = width[:m] // total.astype(np.uint64)
        value = np.minimum((code[:m] // unit).astype(np.int64), total - 1)
        place = np.where(symbols == 0, model.guess2, np.where(symbols == 1, model.guess1, distinct[:m]))
        start, size = value.copy(), np.ones(m, np.int64)
        again, new = np.flatnonzero(symbols == 2), np.flatnonzero(symbols > 2)
        place[again] = model.find(again, value[again])
        start[again], size[again] = model.span(again, place[again])
        take(start, np.maximum(size, 1), unit)  # only damaged data has a size of 0
        known[new, distinct[new]] = np.where(free > 1, free + value, bits)[new]
        distinct[new] += 1
        table[:m, t] = known[every, place]
        model.learn(place, symbols)
    ids = table.ravel()[: lengths.sum()]
    for i in range(n):
        if zlib.crc32(ids[i * block_ids : i * block_ids + lengths[i]].astype("<u4")) != sums[i]:
            raise ValueError(f"block {i} is damaged")
    return ids
