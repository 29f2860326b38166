"""Ranked search for texts that share words with a query, in integer arithmetic.

``build_index`` writes an inverted index as a Parquet table. A row is a segment:
some thousand documents, the documents that hold each term, and how much each
occurrence weighs. For the most frequent terms a segment also holds, per pair,
the greatest sum of both impacts that one document reaches. Such a joint maximum
is mostly well below the sum of the two terms' own maxima, so a search can tell
earlier that frequent terms alone lift no document into the result, and then
looks them up only for documents that rarer terms have found.

A term is a run of digits, A-Z, a-z and characters beyond ASCII, with A-Z
lower-cased. Terms are kept as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import pieces, span_hashes, text_bytes
from dockflow.llm.runs import LOWER, runs
from dockflow.session import materialise

#: Term occurrences in a segment; a longer document is a segment by itself.
SEGMENT_TERMS = 2_000_000
#: Frequent terms with joint maxima for each pair.
PAIRED_TERMS = 64
#: Queries, and their terms, that one pass over the index answers.
BLOCK_QUERIES, BLOCK_TERMS = 1000, 200_000
#: A segment has some ten megabytes. With a row group each, writers and readers hold one at a time, not a whole file's.
_ONE_BY_ONE = {"parquet.block.row.count.limit": "1"}

_IN_TERM = np.zeros(256, bool)
_IN_TERM[np.r_[48:58, 65:91, 97:123, 128:256]] = True


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Terms of consecutive texts: the first text's number, the hashes, and how many each text has."""
    data, bounds = text_bytes(texts)
    for i, j in pieces(bounds):
        part, cuts = LOWER[data[bounds[i] : bounds[j]]], bounds[i : j + 1] - bounds[i]
        starts, ends = runs(_IN_TERM[part], cuts)
        yield i, span_hashes(part, starts, ends), np.diff(np.searchsorted(starts, cuts))


def build_index(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", segment_terms: int = SEGMENT_TERMS,
) -> None:
    """Write the index of all ``docs`` to the new ``folder``.

    Null texts have no terms. Every row is a document of its own, also with an id
    that is null or repeats.
    """
    counted = materialise(_count_terms(docs, id_col, text_col, segment_terms), "term-counts", **_ONE_BY_ONE)
    n_docs, n_terms = _totals(counted)
    common = (
        _per_segment(counted.select("terms", "n_holders", "ids"), _frequent_terms, "term long, df long")
        .groupBy("term").agg(F.sum("df").alias("df")).orderBy(F.desc("df"), "term").limit(PAIRED_TERMS)
    )
    paired = np.sort(np.array([r.term for r in common.collect()], np.int64).view(np.uint64))
    weights = term_weights(_document_frequencies(counted, paired), n_docs)
    schema = T.StructType([*counted.drop("occurrences").schema, *(T.StructField(n, T.BinaryType()) for n in _ADDED)])
    at = {name: i for i, name in enumerate(counted.columns)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                terms, n_holders, holders, lengths, occurrences = (
                    _array(row, name) for name in ("terms", "n_holders", "holders", "lengths", "occurrences")
                )
                factors = occurrence_factors(occurrences, length_marks(lengths, n_docs, n_terms)[holders])
                postings = Postings(terms, n_holders, holders, factors)
                added = [factors.astype("<u4"), paired, _joint_maxima(postings, paired, weights, len(lengths))]
                kept = [row.column(i) for name, i in at.items() if name != "occurrences"]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array([a.tobytes()]) for a in added)], names=schema.names)

    counted.mapInArrow(run, schema).write.options(**_ONE_BY_ONE).parquet(folder)


_ADDED = ("factors", "paired", "joint_maxima")
_TYPES = {
    "terms": "<u8", "n_holders": "<u4", "holders": "<u4", "occurrences": "<u4", "lengths": "<i8", "factors": "<u4",
    "paired": "<u8", "joint_maxima": "<i8",
}


def _array(row: pa.RecordBatch, name: str) -> np.ndarray:
    values = np.frombuffer(row.column(name)[0].as_buffer(), _TYPES[name])
    return values.astype(np.int64) if _TYPES[name] == "<u4" else values


class Postings(NamedTuple):
    """Sorted terms of a segment, how many documents hold each, and these with the occurrences' factors."""

    terms: np.ndarray
    n_holders: np.ndarray
    holders: np.ndarray
    factors: np.ndarray

    def impacts(self, wanted: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of the sorted terms ``wanted``, its documents and its part of their scores."""
        ends = np.cumsum(self.n_holders)
        at = np.searchsorted(self.terms, wanted)
        there = np.append(self.terms, 0)[at] == wanted
        there &= at < len(self.terms)
        nothing = np.zeros(0, np.int64)
        found = []
        for i, ok, w in zip(at, there, weights):
            span = slice(ends[i] - self.n_holders[i], ends[i]) if ok else None
            found.append((self.holders[span], w * self.factors[span]) if ok else (nothing, nothing))
        return found


def _count_terms(docs: DataFrame, id_col: str, text_col: str, segment_terms: int) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("ids", T.ArrayType(texts.schema["id"].dataType)),
        T.StructField("n_docs", T.LongType()), T.StructField("n_terms", T.LongType()),
        *(T.StructField(n, T.BinaryType()) for n in ("lengths", "terms", "n_holders", "holders", "occurrences")),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, ids, hashes, lengths, size = TaskContext.get().partitionId() << 32, [], [], [], 0

        def row() -> pa.RecordBatch:
            n = np.concatenate(lengths)
            values = [[segment], [pa.concat_arrays(ids)], [int((n > 0).sum())], [int(n.sum())]]
            kinds = [pa.int64(), pa.list_(ids[0].type), pa.int64(), pa.int64()]
            arrays = [pa.array(v, k) for v, k in zip(values, kinds)]
            packed = [n.astype("<i8"), *_invert(np.concatenate(hashes), np.repeat(np.arange(len(n)), n))]
            return pa.RecordBatch.from_arrays([*arrays, *(pa.array([a.tobytes()]) for a in packed)], names=schema.names)

        for batch in batches:
            for i, found, counts in term_hashes(batch.column(1)):
                if size and size + len(found) > segment_terms:
                    yield row()
                    segment, ids, hashes, lengths, size = segment + 1, [], [], [], 0
                ids.append(batch.column(0).slice(i, len(counts)))
                hashes.append(found)
                lengths.append(counts)
                size += len(found)
        if ids:
            yield row()

    return map_batches(texts, run, schema)


def _invert(hashes: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    """Sorted terms, their numbers of holders, and per term each holder with its occurrences."""
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    new_term = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    new_pair = new_term | np.append(True, owners[1:] != owners[:-1])[: len(hashes)]
    pairs, terms = np.flatnonzero(new_pair), np.flatnonzero(new_term)
    n_holders = np.diff(np.append(np.searchsorted(pairs, terms), len(pairs)))
    occurrences = np.diff(np.append(pairs, len(hashes)))
    return [hashes[terms].astype("<u8"), *(a.astype("<u4") for a in (n_holders, owners[pairs], occurrences))]


def _totals(index: DataFrame) -> tuple[int, int]:
    """Documents with a term, and all terms of all documents."""
    row = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    return row[0] or 0, row[1] or 0


def _per_segment(index: DataFrame, count, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                terms, df = count(batch.slice(k, 1))
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(df)], names=["term", "df"])

    return index.mapInArrow(run, schema)


def _frequent_terms(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Terms that at least one in fifty of a segment's documents holds."""
    n_holders = _array(row, "n_holders")
    often = n_holders * 50 >= len(row.column("ids")[0])
    return _array(row, "terms")[often].view(np.int64), n_holders[often]


def _document_frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents of the whole index hold each of the sorted terms ``wanted``."""

    def count(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, here, there = np.intersect1d(wanted, _array(row, "terms"), assume_unique=True, return_indices=True)
        return here, _array(row, "n_holders")[there]

    sums = _per_segment(index.select("terms", "n_holders"), count, "term long, df long").groupBy("term").agg(F.sum("df"))
    found = np.zeros(len(wanted), np.int64)
    for term, df in sums.collect():
        found[term] = df
    return found


def term_weights(df: np.ndarray, n_docs: int) -> np.ndarray:
    """Thousandfold logarithm of how rare each term is, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)


def length_marks(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """A document's length against the average one, as a percentage drawn half way to 100."""
    if 50 * int(lengths.max(initial=0)) * n_docs < 1 << 63:
        return 50 + 50 * lengths * n_docs // max(1, n_terms)
    return np.array([50 + 50 * int(n) * n_docs // n_terms for n in lengths], np.int64)


def occurrence_factors(occurrences: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Millionths of a term's weight that its occurrences in a document earn; more help ever less."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * marks)


def _joint_maxima(postings: Postings, paired: np.ndarray, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """Per pair of terms, the greatest sum of impacts in a document with both; 0 without one."""
    lists = postings.impacts(paired, weights)
    maxima = np.zeros((len(paired), len(paired)), "<i8")
    for a, (holders, impacts) in enumerate(lists):
        of = np.zeros(n_docs, np.int64)
        of[holders] = impacts
        for b, (others, more) in enumerate(lists[:a]):
            both = of[others]
            maxima[a, b] = maxima[b, a] = (both + more)[both > 0].max(initial=0)
    return maxima


class Queries(NamedTuple):
    """A block of queries: their ids, all their terms with weights, and which of them each query has."""

    ids: pa.Array
    terms: np.ndarray
    weights: np.ndarray
    lists: list[np.ndarray]


def search(
    spark: SparkSession, folder: str, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of the index in ``folder`` for each row of ``queries``.

    Columns: the query's id, ``rank`` from 1, ``doc_id`` and ``score``. Only
    scores above 0 count; equal scores go by ascending id, null first. A query
    without text, or with terms that no document has, has no rows. Queries are
    taken in blocks; a block's terms go to every task, so its size is bounded.
    """
    index = spark.read.parquet(folder)
    n_docs, _ = _totals(index)
    kind = queries.schema[id_col].dataType
    blocks = [
        _search_block(index, block, n_docs, k, kind)
        for block in _query_blocks(queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    ]
    if not blocks:
        kinds = [(id_col, kind), ("rank", T.IntegerType()), ("doc_id", index.schema["ids"].dataType.elementType), ("score", T.LongType())]
        return spark.createDataFrame([], T.StructType([T.StructField(*c) for c in kinds]))
    return reduce(DataFrame.unionByName, blocks).withColumnRenamed("query_id", id_col)


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and distinct terms of some queries at a time; the driver holds one block."""
    ids, terms = [], []
    for row in queries.toLocalIterator():
        found = [h for _, h, _ in term_hashes(pa.array([row.text], pa.string()))]
        ids.append(row.id)
        terms.append(np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64))
        if len(ids) >= BLOCK_QUERIES or sum(map(len, terms)) >= BLOCK_TERMS:
            yield ids, terms
            ids, terms = [], []
    if ids:
        yield ids, terms


def _search_block(index: DataFrame, block: tuple[list, list[np.ndarray]], n_docs: int, k: int, kind: T.DataType) -> DataFrame:
    """Search a first part of the segments; the scores found there are floors for all others.

    The first part has about the square root of all segments, so that few rows
    leave the tasks however many segments there are.
    """
    ids, lists = block
    terms = np.unique(np.concatenate(lists))
    weights = term_weights(_document_frequencies(index, terms), n_docs)
    queries = Queries(pa.array(ids), terms, weights, [np.searchsorted(terms, one) for one in lists])
    stride = max(1, math.isqrt(index.count()))
    first = F.pmod(F.xxhash64("segment"), F.lit(stride)) == 0
    start = materialise(_best(_hits(index.where(first), queries, np.zeros(len(ids), np.int64), k, kind), k), "first-hits")
    floors = np.zeros(len(ids), np.int64)
    for row in start.where(F.col("rank") == k).select("query", "score").collect():
        floors[row.query] = row.score
    rest = _hits(index.where(~first), queries, floors, k, kind)
    return _best(start.drop("rank").unionByName(rest), k).select("query_id", "rank", "doc_id", "score")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _hits(index: DataFrame, queries: Queries, floors: np.ndarray, k: int, kind: T.DataType) -> DataFrame:
    """Each segment's best ``k`` documents for each query, if they reach the query's floor."""
    schema = T.StructType([
        T.StructField("query", T.IntegerType()), T.StructField("query_id", kind),
        T.StructField("doc_id", index.schema["ids"].dataType.elementType), T.StructField("score", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = batch.slice(r, 1)
                ids = row.column("ids")[0].values
                found = search_segment(row, ids, queries, floors, k)
                numbers = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
                docs, scores = (np.concatenate([f[i] for f in found]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), queries.ids.take(pa.array(numbers)), ids.take(pa.array(docs)), pa.array(scores)],
                    names=schema.names,
                )

    columns = ["ids", "terms", "n_holders", "holders", *_ADDED]
    return index.select(*columns).mapInArrow(run, schema)


def search_segment(
    row: pa.RecordBatch, ids: pa.Array, queries: Queries, floors: np.ndarray, k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, numbers and scores of the segment's best documents."""
    postings = Postings(*(_array(row, name) for name in ("terms", "n_holders", "holders", "factors")))
    impacts = postings.impacts(queries.terms, queries.weights)
    peaks = np.array([more.max(initial=0) for _, more in impacts], np.int64)
    paired = _array(row, "paired")
    joint = _array(row, "joint_maxima").reshape(len(paired), len(paired))
    place = np.searchsorted(paired, queries.terms)
    place[np.append(paired, 0)[place] != queries.terms] = -1
    by_id = np.empty(len(ids), np.int64)
    by_id[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
    found = []
    for terms, floor in zip(queries.lists, floors):
        terms = terms[peaks[terms] > 0]
        terms = terms[np.argsort(-peaks[terms], kind="stable")]
        bounds = _bounds(peaks[terms], place[terms], joint)
        docs, scores = _score([impacts[t] for t in terms], bounds, len(ids), max(1, int(floor)), k)
        best = np.lexsort((by_id[docs], -scores))[:k]
        found.append((docs[best], scores[best]))
    return found


def _bounds(peaks: np.ndarray, place: np.ndarray, joint: np.ndarray) -> list[int]:
    """For each i, the most that terms i, i + 1, ... can add to one document's score.

    Neighbours count together if their joint maximum is known: a document has
    both, with that sum at most, or only one of them.
    """
    bounds = [0, 0]
    for i in range(len(peaks) - 1, -1, -1):
        bound = int(peaks[i]) + bounds[-1]
        if i + 1 < len(peaks) and place[i] >= 0 and place[i + 1] >= 0:
            pair = max(int(joint[place[i], place[i + 1]]), int(peaks[i]), int(peaks[i + 1]))
            bound = min(bound, pair + bounds[-2])
        bounds.append(bound)
    return bounds[:0:-1]


def _score(
    lists: list[tuple[np.ndarray, np.ndarray]], bounds: list[int], n_docs: int, floor: int, k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the best ``k`` with at least ``floor``, and their whole scores."""
    scores = np.zeros(n_docs, np.int64)
    done = 0
    while done < len(lists) and bounds[done] >= floor:
        docs, more = lists[done]
        scores[docs] += more
        done += 1
        if n_docs > k and bounds[done] < scores.max():  # k documents may already be out of the others' reach
            floor = max(floor, int(np.partition(scores, n_docs - k)[n_docs - k]))
    found = np.flatnonzero(scores + bounds[done] >= floor)
    found = found[scores[found] > 0]
    for i in range(done, len(lists)):
        docs, more = lists[i]
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        scores[found] += np.where(docs[at] == found, more[at], 0)
        found = found[scores[found] + bounds[i + 1] >= floor]
    return found, scores[found]
