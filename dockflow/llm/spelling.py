"""Groups of spelling variants: words one letter apart, led by their most frequent form.

``count_words`` counts the words of a corpus. ``variant_forms`` finds for every
word all others that differ by one inserted, deleted or replaced letter, through
a bit-sliced index: for each position and letter, a bitset over the vocabulary
marks the words with that letter there. Reading a word letter by letter, a few
bitwise operations keep track of all words of the vocabulary that agree so far,
and of those that agree but for one error, 64 words at a time.

Two words one letter apart share their first or last letters up to the middle.
Words are therefore compared only within groups of equal beginnings or ends, and
large groups are cut into tiles, so that no task holds more than two tiles of one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import pieces, text_bytes
from dockflow.llm.runs import LOWER, runs
from dockflow.session import materialise

#: Bytes of text that are searched for words at once.
TEXT_BYTES = 1 << 23
#: Words of one group that a task compares with as many others.
TILE = 4096
#: Rows that a task reads before it compares them.
ROWS_AT_ONCE = 20_000

# In UTF-8, the letters from U+00C0 to U+00FF are the byte 0xC3 and one more.
_LEAD = 0xC3
_ASCII = np.zeros(256, bool)
_ASCII[np.r_[65:91, 97:123]] = True
_LETTERS = 26 + 64


def letters(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of a-z, A-Z and U+00C0 to U+00FF."""
    lead = data == _LEAD
    inside = _ASCII[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    A word is a longest run of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z
    lower-cased; shorter ones than ``least_length`` aren't counted. Null texts
    have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            for i, j in pieces(bounds, TEXT_BYTES):
                part = LOWER[data[bounds[i] : bounds[j]]]
                starts, ends = runs(letters(part), bounds[i : j + 1] - bounds[i])
                leads = np.append(0, np.cumsum(part == _LEAD))
                long = ends - starts - (leads[ends] - leads[starts]) >= least_length
                counted = _strings(part, starts[long], ends[long]).value_counts()
                yield pa.RecordBatch.from_arrays([counted.field(0).cast(pa.string()), counted.field(1)], names=["word", "n"])

    counts = map_batches(docs.select(F.col(text_col).cast("string")), run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans, which don't overlap, as an array of strings."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    kept = data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))


def variant_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For each of the distinct words, its near words and the form it is a variant of.

    ``words`` has ``word`` (letters as in ``count_words``) and ``n``. Two words are
    near if they differ by exactly one inserted, deleted or replaced letter.
    ``n_near`` counts a word's near words. ``form`` is the most frequent of them
    (ties: the first in code-point order) if it is at least ``ratio`` times as
    frequent as the word, else null, and ``form_n`` its ``n``. ``root`` is where the
    forms lead to, the word itself if it has none. ``ratio`` is 2 or more.
    """
    words = materialise(words.select("word", "n"), "vocabulary")
    found = _tiles(words).repartition("side", "part", "tile").sortWithinPartitions("side", "part", "tile", F.desc("n"), "word")
    near = map_batches(found.select("side", "part", "tile", "word", "n", "listed", "sought"), _compare, _NEAR)
    first = F.struct((-F.col("form_n")).alias("n"), "form")
    best = (
        near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.when(F.col("form").isNotNull(), first)).alias("best"))
        .join(words, "word")
        .withColumn("is_variant", F.coalesce(-F.col("best.n") >= ratio * F.col("n"), F.lit(False)))
        .select(
            "word", "n", "n_near", F.when(F.col("is_variant"), F.col("best.form")).alias("form"),
            F.when(F.col("is_variant"), -F.col("best.n")).alias("form_n"),
        )
    )
    best = materialise(best, "near-words")
    roots = _follow(best.where("form is not null").select("word", F.col("form").alias("root")), words, ratio)
    return best.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(links: DataFrame, words: DataFrame, ratio: int) -> DataFrame:
    """Each word's last form. A step multiplies ``n`` by the ratio, and each join doubles the steps taken."""
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        links = materialise(links, "word-roots")
    return links


def _tiles(words: DataFrame) -> DataFrame:
    """Every word under each beginning and end that a near word may share with it.

    A word and another of its length or one letter more share ``half`` the letters
    of the shorter one, rounded down, on one side. In a large group, words are
    listed in the tiles of one row and sought in those of one column.
    """
    length = F.char_length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2))).cast("array<int>")
    parts = words.withColumn("half", F.explode(halves)).select(
        "word", "n", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), F.col("half")).alias("part")),
            F.struct(F.lit(1).alias("side"), F.substring("word", length - F.col("half") + 1, F.col("half")).alias("part")),
        )).alias("of"),
    ).select("word", "n", "of.*")
    large = parts.groupBy("side", "part").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("cuts")).where("cuts > 1")
    parts = parts.join(large, ["side", "part"], "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("cuts")).cast("int")
    return (
        parts.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .withColumn("as", F.explode(F.when(F.col("own") == F.col("other"), F.array(F.lit("both"))).otherwise(F.array(F.lit("listed"), F.lit("sought")))))
        .select(
            "side", "part", "word", "n", (F.col("as") != "sought").alias("listed"), (F.col("as") != "listed").alias("sought"),
            F.when(F.col("as") == "sought", F.col("other") * F.col("cuts") + F.col("own"))
            .otherwise(F.col("own") * F.col("cuts") + F.col("other")).alias("tile"),
        )
    )


_NEAR = "word string, n_near long, form string, form_n long"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; rows come group by group, the most frequent word first."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        if len(rest) >= ROWS_AT_ONCE:
            groups = _groups(rest)
            last = int(np.searchsorted(groups, groups[-1]))
            yield from _near_words(rest.slice(0, last).combine_chunks(), groups[:last])
            rest = rest.slice(last)
    if rest is not None and len(rest):
        yield from _near_words(rest.combine_chunks(), _groups(rest))


def _groups(rows: pa.Table) -> np.ndarray:
    """Numbers of the groups, in order of the rows."""
    changes = np.zeros(len(rows), np.int64)
    for name in ("side", "part", "tile"):
        column = rows.column(name).combine_chunks()
        changes[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(changes)


def _near_words(rows: pa.Table, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    words, n = rows.column("word").combine_chunks(), rows.column("n").to_numpy()
    listed, sought = (np.flatnonzero(rows.column(c).to_numpy()) for c in ("listed", "sought"))
    half = pc.utf8_length(rows.column("part")).to_numpy().astype(np.int64)
    counts, best = near_words(words, groups, half, rows.column("side").to_numpy() == 1, listed, sought)
    forms = pa.array(np.maximum(best, 0), mask=best < 0)
    yield pa.RecordBatch.from_arrays(
        [words.take(pa.array(sought)), pa.array(counts), words.take(forms), pa.array(n[best], mask=best < 0)],
        names=["word", "n_near", "form", "form_n"],
    )


def near_words(
    words: pa.Array, groups: np.ndarray, half: np.ndarray, at_end: np.ndarray, listed: np.ndarray, sought: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """How many listed words of its group are near each sought one, and the first of them.

    Rows of a group are next to each other. Its words share their first ``half``
    letters, or their last if ``at_end``. Pairs whose shorter word has other than
    two times ``half`` letters or one more are left to another group, and so are
    pairs of a group of ends that share their beginning too.
    """
    data, bounds = text_bytes(words)
    first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
    codes = np.where(data >= 0x80, data.astype(np.int64) - 0x80 + 26, data.astype(np.int64) - 97)[data != _LEAD]
    lengths = np.diff(first)

    # A group's listed words fill blocks of 64 bits, in order.
    n_listed = np.bincount(groups[listed], minlength=groups[-1] + 1)
    n_blocks = -(-n_listed // 64)
    first_block = np.cumsum(n_blocks) - n_blocks
    nth = np.arange(len(listed)) - np.repeat(np.cumsum(n_listed) - n_listed, n_listed)
    block, bit = first_block[groups[listed]] + nth // 64, np.uint64(1) << (nth % 64).astype(np.uint64)
    blocks = int(n_blocks.sum())
    of_length = np.zeros((blocks, 3), np.uint64)
    surplus = lengths - 2 * half  # 0, 1 or 2
    np.bitwise_or.at(of_length, (block, surplus[listed]), bit)

    # One entry for each sought word and each block of its group, the longest words first.
    per_word = n_blocks[groups[sought]]
    word = np.repeat(np.arange(len(sought)), per_word)
    entry_block = np.arange(len(word)) - np.repeat(np.cumsum(per_word) - per_word, per_word) + first_block[groups[sought[word]]]
    order = np.argsort(-lengths[sought[word]], kind="stable")
    word, entry_block = word[order], entry_block[order]
    row = sought[word]
    length, begin = lengths[row], first[row]

    own = np.full(len(words), -1)
    own[listed] = np.arange(len(listed))
    same = np.bitwise_or.reduce(of_length, 1)[entry_block]  # at first, every other word agrees
    itself = own[row] >= 0
    itself[itself] = block[own[row[itself]]] == entry_block[itself]
    same[itself] &= ~bit[own[row[itself]]]

    replaced, inserted, deleted, began = (np.zeros(len(row), np.uint64) for _ in range(4))
    before = np.zeros((blocks, _LETTERS), np.uint64)

    def letters_at(i: int) -> np.ndarray:
        marks = np.zeros((blocks, _LETTERS), np.uint64)
        there = lengths[listed] > i
        np.bitwise_or.at(marks, (block[there], codes[first[listed[there]] + i]), bit[there])
        return marks

    here = letters_at(0)
    for i in range(int(length.max(initial=0))):
        after = letters_at(i + 1)
        n = int(np.searchsorted(-length, -i))  # entries of words with more than i letters
        middle = np.flatnonzero(half[row[:n]] == i)
        began[middle] = same[middle]
        z, s, a, d = same[:n], replaced[:n], inserted[:n], deleted[:n]
        if not (z.any() or s.any() or a.any() or d.any()):
            break
        at = (entry_block[:n], codes[begin[:n] + i])
        agree = here[at]
        replaced[:n] = (s & agree) | (z & ~agree)
        inserted[:n] = (a | z) & after[at]
        deleted[:n] = (d & before[at]) | z
        same[:n] = z & agree
        before, here = here, after

    more = length - 2 * half[row]
    near = np.where(more <= 1, replaced & of_length[entry_block, np.minimum(more, 2)], np.uint64(0))
    near |= np.where(more <= 1, (inserted | same) & of_length[entry_block, np.minimum(more + 1, 2)], np.uint64(0))
    near |= np.where(more >= 1, deleted & of_length[entry_block, np.maximum(more - 1, 0)], np.uint64(0))
    near &= ~np.where(at_end[row], began, np.uint64(0))

    counts = np.bincount(word, np.bitwise_count(near), minlength=len(sought)).astype(np.int64)
    hit = np.flatnonzero(near)
    lowest = np.bitwise_count((near[hit] & (~near[hit] + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    in_group = (entry_block[hit] - first_block[groups[row[hit]]]) * 64 + lowest
    none = len(words)
    best = np.full(len(sought), none)
    np.minimum.at(best, word[hit], in_group)
    start = (np.cumsum(n_listed) - n_listed)[groups[sought]]
    return counts, np.where(best < none, np.append(listed, -1)[np.where(best < none, start + best, -1)], -1)
