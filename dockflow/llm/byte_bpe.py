"""Byte-level byte-pair encoding of whole text columns, and decoding.

Equal pieces are encoded once per task: a batch's new pieces become padded
matrices of symbols, one per length class. In each round every row merges its
leftmost pair of least rank, looked up in a hash table of pairs, and loses one
column; rows without a pair left leave the matrix. Very long pieces follow the
same rule with a priority queue, whose cost doesn't grow with the square of
the length.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import mix, pieces, text_bytes
from dockflow.llm.piece_memory import PieceMemory

#: How texts are cut before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Widths of the padded matrices; longer pieces take the priority queue.
WIDTHS = (2, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 128)
#: Distinct pieces that a task remembers before it starts anew.
REMEMBERED = 200_000
_NONE = np.int64(2**62)


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the token ids of ``text_col`` as array column ``ids_col``.

    ``ranks_path`` is a rank file with one base64 token and its rank a line, read
    by the driver. Each match of ``pattern`` is encoded by itself; there are no
    special tokens. Null and empty texts get an empty array. All other columns
    stay; an earlier column named ``ids_col`` is replaced.
    """
    ranks = _read(ranks_path)

    def add(texts: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
        encoder = _encoder(ranks, pattern)
        for i, j in pieces(text_bytes(texts)[1]):
            ids, bounds = encoder.encode(["" if t is None else t for t in texts.slice(i, j - i).to_pylist()])
            yield i, j, pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))

    return _with_column(docs, text_col, ids_col, T.ArrayType(T.IntegerType()), add)


def decode_ids(
    docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded"
) -> DataFrame:
    """Add the bytes that the token ids in ``ids_col`` stand for as ``bytes_col``.

    Null counts as no ids and gives empty bytes; an id without a token raises.
    """
    ranks = _read(ranks_path)

    def add(lists: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
        decoder = _decoder(ranks)
        lists = lists.fill_null([])
        bounds = np.asarray(lists.offsets).astype(np.int64)
        ids = np.asarray(lists.values)
        for i, j in pieces(bounds * 4):
            data, cuts = decoder.decode(ids[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            yield i, j, pa.Array.from_buffers(
                pa.binary(), j - i, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
            )

    return _with_column(docs, ids_col, bytes_col, T.BinaryType(), add)


def _with_column(docs: DataFrame, source: str, name: str, kind: T.DataType, add) -> DataFrame:
    kept = docs.drop(name) if name != source else docs
    spare = max(docs.columns, key=len) + "_"  # longer than every other name
    kept = kept.withColumn(spare, F.col(source))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, values = batch.columns
            for i, j, made in add(values):
                yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in columns), made], names=schema.names)

    return map_batches(kept, run, schema)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines())}


@lru_cache(1)
def _encoder(data: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(_ranks(data), pattern)


@lru_cache(1)
def _decoder(data: bytes) -> TokenBytes:
    return TokenBytes(_ranks(data))


class TokenBytes:
    """Decodes ids to the bytes of their tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        by_id = dict(zip(ranks.values(), ranks))
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids after each other, and the texts' bounds in them."""
        sizes = self._sizes[ids]
        if (sizes == 0).any() or (ids < 0).any():
            raise ValueError("an id has no token")
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._bytes[at], np.concatenate([[0], ends])[bounds]


class BytePairEncoder:
    """Encodes texts with a fixed vocabulary of byte tokens and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = (
            x
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
            for x in (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
        )
        self._build_table(*np.fromiter(pairs, np.int64).reshape(-1, 2).T)
        merge = lambda new: self._merge([p.encode() for p in new])
        self.encode = PieceMemory(regex.compile(pattern).findall, merge, REMEMBERED).encode

    def _build_table(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing: a pair lies in the first free slot from its hash on."""
        self._mask = (1 << max(4, (2 * len(keys)).bit_length())) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._values = np.full(self._mask + 1, _NONE, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self._mask

    @cached_property
    def _pairs(self) -> dict[int, int]:
        """The table as a dictionary, which is faster for one pair at a time."""
        used = self._keys >= 0
        return dict(zip(self._keys[used].tolist(), self._values[used].tolist()))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) & np.uint64(self._mask)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``_NONE``. A negative symbol is padding."""
        keys = left << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found, ranks = self._keys[slots], self._values[slots]
        ranks[found != keys] = _NONE
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys != -2))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self._values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return ranks

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in words], np.int64)
        flat = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        starts = np.cumsum(lengths) - lengths
        sizes = lengths.copy()
        out = flat.copy()  # a piece's ids take the first places of its bytes
        low = 0
        for width in WIDTHS:
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            if len(rows):
                columns = np.arange(width)
                inside = columns < lengths[rows, None]
                symbols = np.where(inside, flat[np.minimum(starts[rows, None] + columns, len(flat) - 1)], -1)
                self._merge_matrix(symbols, rows, starts, sizes, out)
        for row in np.flatnonzero(lengths > low):
            ids = self._merge_long(flat[starts[row] : starts[row] + lengths[row]].tolist())
            out[starts[row] : starts[row] + len(ids)] = ids
            sizes[row] = len(ids)
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return out[at], sizes

    def _merge_matrix(self, symbols, rows, starts, sizes, out) -> None:
        """Merge all rows to the end; write ids to ``out`` and their number to ``sizes``."""
        ranks = self._rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(rows), -1)
        while True:
            n, width = symbols.shape
            every = np.arange(n)
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(n, np.int64)
            best = ranks[every, at] if width > 1 else np.full(n, _NONE)
            done = best == _NONE
            if done.any():
                kept = symbols[done]
                real = kept >= 0
                sizes[rows[done]] = real.sum(axis=1)
                out[(starts[rows[done], None] + np.arange(width))[real]] = kept[real]
                symbols, ranks, rows, at, best = (x[~done] for x in (symbols, ranks, rows, at, best))
                n = len(rows)
                every = np.arange(n)
            if not n:
                return
            symbols[every, at] = best  # a token's rank is its id
            stay = np.ones(symbols.shape, bool)
            stay[every, at + 1] = False
            symbols = symbols[stay].reshape(n, -1)
            stay = np.ones(ranks.shape, bool)
            stay[every, at] = False
            ranks = ranks[stay].reshape(n, -1)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            ranks[before, at[before] - 1] = self._rank(symbols[before, at[before] - 1], best[before])
            ranks[after, at[after]] = self._rank(best[after], symbols[after, at[after] + 1])

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one piece of any length, next pairs from a heap."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = self._pairs
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := pairs.get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := pairs.get(rank << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, (r, i, rank, symbols[k]))
            if (h := before[i]) >= 0 and (r := pairs.get(symbols[h] << 32 | rank)) is not None:
                heapq.heappush(heap, (r, h, symbols[h], rank))
        return [s for s in symbols if s >= 0]
