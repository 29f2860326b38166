"""Removal of passages that an earlier document has already.

A single line can be common by chance, so each line is joined with the next
ones until they hold ``min_words`` words. Such a run is rare: documents that
share one overlap. Every document is paired with the earliest holder of each of
its runs, which leaves no repeated passage out and needs no pairs among the
many holders of a common one. Each pair is aligned by patience diff, and the
later document loses the aligned blocks of ``min_words`` words or more.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import mix, span_hashes, word_batches
from dockflow.llm.sizes import small_or_shuffled
from dockflow.session import materialise


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """``docs`` with shortened texts and ``removed_lines``, the places of lines taken out.

    Lines end at ``\\n`` and are equal if all their characters are. The document
    with the least id keeps a passage (null ids come first, equal ids are put in
    order by a hash of their texts). Repeated rows, equal in id and text, are one
    document and get the same result. Passages that repeat only inside one
    document stay, and so do null and empty texts. All other columns are kept;
    an earlier column ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    text = F.col(text_col).cast("string")
    key = F.xxhash64(id_col, text)
    lines = materialise(_lines(docs.select(key.alias("key"), F.col(id_col).alias("id"), text.alias("text")), min_words), "lines")
    runs = lines.select("key", "id", F.explode("runs").alias("run"))
    owner = F.struct("id", "key")
    earliest = (
        runs.groupBy("run").agg(F.min(owner).alias("first"), F.max(owner).alias("last"))
        .where("first.key != last.key").select("run", F.col("first.key").alias("holder"))
    )
    pairs = materialise(runs.join(earliest, "run").where("key != holder").select("key", "holder").distinct(), "overlaps")
    each = lines.select("key", "lines", "words").dropDuplicates(["key"])
    holders = each.select(F.col("key").alias("holder"), F.col("lines").alias("held"))
    removed = (
        pairs.join(holders, "holder").join(each, "key").select("key", "lines", "words", "held")
        .mapInArrow(_aligner(min_words), "key long, place int")
        .groupBy("key").agg(F.array_sort(F.collect_set("place")).alias("removed_lines"))
    )
    spare = max(docs.columns, key=len) + "_"  # longer than every other name
    found = small_or_shuffled(removed.withColumnRenamed("key", spare), "removed", rows=200_000)
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("removed_lines", i))
    shortened = F.when(F.col("removed_lines").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return (
        docs.withColumn(spare, key).join(found, spare, "left")
        .select(
            *[shortened.alias(c) if c == text_col else F.col(c) for c in docs.columns],
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        )
    )


def _lines(texts: DataFrame, min_words: int) -> DataFrame:
    """Per row: a hash and a word count for every line, and its distinct runs of lines."""
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([
        *texts.schema.fields[:-1],
        T.StructField("lines", longs), T.StructField("words", T.ArrayType(T.IntegerType())), T.StructField("runs", longs),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts = batch.columns
            at = 0
            for hashes, words, bounds in line_batches(texts):
                n = len(bounds) - 1
                runs = [line_runs(hashes[a:b], words[a:b], min_words) for a, b in zip(bounds[:-1], bounds[1:])]
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                cuts = pa.array(bounds.astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(at, n) for c in columns),
                    pa.ListArray.from_arrays(cuts, hashes.view(np.int64)),
                    pa.ListArray.from_arrays(cuts, words.astype(np.int32)),
                    pa.ListArray.from_arrays(ends, np.concatenate(runs).view(np.int64)),
                ], names=schema.names)
                at += n

    return map_batches(texts, run, schema)


def line_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash and word count of every line, and the texts' bounds in the lines."""
    for part in word_batches(texts):
        breaks = np.flatnonzero(part.data == 10)
        cuts = part.cuts
        # A text has one line more than it has line breaks.
        first = np.searchsorted(breaks, cuts) + np.arange(len(cuts))
        starts = np.empty(first[-1], np.int64)
        is_first = np.zeros(first[-1], bool)
        is_first[first[:-1]] = True
        starts[is_first], starts[~is_first] = cuts[:-1], breaks + 1
        ends = np.empty_like(starts)
        is_last = np.roll(is_first, -1)
        ends[is_last], ends[~is_last] = cuts[1:], breaks
        hashes = np.zeros(len(starts), np.uint64)
        full = ends > starts
        hashes[full] = span_hashes(part.data, starts[full], ends[full])
        yield hashes, np.searchsorted(part.starts, ends) - np.searchsorted(part.starts, starts), first


def line_runs(hashes: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Distinct hashes of the shortest runs of ``min_words`` words from every line with words."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.flatnonzero((ends < len(total)) & (words > 0))
    ends = ends[starts]
    single = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    double = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(mix(hashes[:-1]) + hashes[1:]))])
    return np.unique(mix(single[ends] - single[starts] + mix(double[ends - 1] - double[starts])))


def _aligner(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                key, lines, words, held = (c[i].as_py() for c in batch.columns)
                places = repeated_lines(held, lines, words, min_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(places), pa.int64()), pa.array(places, pa.int32())], names=["key", "place"]
                )

    return run


def repeated_lines(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[int]:
    """Places in ``later`` of all blocks of ``min_words`` words that ``earlier`` has too.

    The texts are aligned until nothing more is found: what an alignment
    leaves over, because passages stand in another order, is aligned again.
    """
    gone: set[int] = set()
    while True:
        rest = [i for i in range(len(later)) if i not in gone]
        found = []
        for block in _blocks(patience_diff(earlier, [later[i] for i in rest])):
            places = [rest[i] for i in block]
            if sum(words[i] for i in places) >= min_words and places[-1] - places[0] == len(places) - 1:
                found += places
        if not found:
            return sorted(gone | _moved(earlier, later, words, min_words, gone))
        gone.update(found)


def _blocks(matches: list[tuple[int, int]]) -> Iterator[list[int]]:
    """Runs of matches that follow each other on both sides, as places on the second."""
    block: list[int] = []
    last = None
    for i, j in matches:
        if last and (i, j) != (last[0] + 1, last[1] + 1):
            yield block
            block = []
        block.append(j)
        last = (i, j)
    if block:
        yield block


def patience_diff(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of equal lines, in ascending order on both sides.

    Lines that are unique on either side anchor the alignment along their longest
    ascending chain; equal lines around the anchors join them, and the gaps
    between are aligned in the same way.
    """
    matches, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        i, k, j, l = open_.pop()
        while i < k and j < l and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < k and j < l and a[k - 1] == b[l - 1]:
            k, l = k - 1, l - 1
            matches.append((k, l))
        if i == k or j == l:
            continue
        in_a, in_b = Counter(a[i:k]), Counter(b[j:l])
        place = {x: p for p, x in enumerate(a[i:k], i) if in_a[x] == 1}
        anchors = _longest_chain([(place[x], q) for q, x in enumerate(b[j:l], j) if in_b[x] == 1 and x in place])
        if anchors:
            for p, q in [*anchors, (k, l)]:
                open_.append((i, p, j, q))
                if p < k:
                    matches.append((p, q))
                i, j = p + 1, q + 1
    return sorted(matches)


def _longest_chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence whose first members ascend, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int | None] = []
    for n, (p, _) in enumerate(pairs):
        pile = bisect_left(tops, p)
        before.append(piles[pile - 1] if pile else None)
        tops[pile : pile + 1], piles[pile : pile + 1] = [p], [n]
    chain, n = [], piles[-1] if piles else None
    while n is not None:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def _moved(earlier: list[int], later: list[int], words: list[int], min_words: int, gone: set[int]) -> set[int]:
    """Places of passages without a unique line, which no alignment can anchor."""
    sizes = dict(zip(later, words))
    held = {tuple(earlier[i:j]) for i, j in _spans([sizes.get(x, min_words) for x in earlier], min_words)}
    return {p for i, j in _spans(words, min_words) if tuple(later[i:j]) in held for p in range(i, j)} - gone


def _spans(words: list[int], min_words: int) -> Iterator[tuple[int, int]]:
    """The shortest run of ``min_words`` words from every line that has words."""
    j = total = 0
    for i, n in enumerate(words):
        while j < len(words) and total < min_words:
            total += words[j]
            j += 1
        if total < min_words:
            return
        if n:
            yield i, j
        total -= n
