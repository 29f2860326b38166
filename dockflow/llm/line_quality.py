"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own measures and those of the lines next to it say
how likely either is, and a weight for each pair of labels ties neighbours
together. Forward-backward sums give every line's probability of being good; a
document's score is their mean, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import word_batches
from dockflow.session import materialise

#: Measures of a line: shares of kinds of characters and words, and its length.
_UPPER, _DIGIT, _SIGN, _STOP, _OTHER = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SIGN[[ord(c) for c in "#*$%&|<>!=+@^~{}[]\\_/"]] = True
_STOP[[ord(c) for c in ".,;:?"]] = True
_OTHER[128:] = True
N_MEASURES = 10


class Lines:
    """Measures and lengths of the lines of consecutive texts."""

    def __init__(self, measures: np.ndarray, lengths: np.ndarray, bounds: np.ndarray):
        self.measures, self.lengths, self.bounds = measures, lengths, bounds

    def features(self) -> np.ndarray:
        """Each line's measures, those of its neighbours in the text (0 beyond its ends) and a constant."""
        before, after = np.roll(self.measures, 1, 0), np.roll(self.measures, -1, 0)
        before[self.bounds[:-1]] = 0
        after[self.bounds[1:] - 1] = 0
        return np.hstack([self.measures, before, after, np.ones((len(self.measures), 1))])


def line_measures(texts: pa.Array) -> Iterator[Lines]:
    """Measure all lines that have words; a text without any counts as one blank line."""
    for part in word_batches(texts):
        n_texts = len(part.cuts) - 1
        breaks = np.concatenate([np.flatnonzero(part.data == 10), part.cuts[1:] - 1])
        line = np.searchsorted(np.unique(breaks), part.starts)  # which line a word is in
        owner = np.searchsorted(part.cuts, part.starts, "right") - 1
        new_line = np.ones(len(line), bool)
        new_line[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new_line)
        counts = np.diff(np.append(first, len(line)))
        starts, ends = part.starts[first], part.ends[np.append(first[1:], len(line)) - 1] if len(first) else first
        size = np.maximum(ends - starts, 1)

        def share(kind: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(kind[part.data])])
            return (total[ends] - total[starts]) / size

        same = np.zeros(len(line) + 1)
        same[1:-1] = (part.hashes[1:] == part.hashes[:-1]) & ~new_line[1:]
        repeats = np.add.reduceat(same[:-1], first) / counts if len(first) else np.zeros(0)
        single = part.ends - part.starts == 1
        singles = np.add.reduceat(single.astype(float), first) / counts if len(first) else np.zeros(0)
        measures = np.column_stack([
            np.log1p(size) / 5, counts / size * 4, share(_UPPER) * 4, share(_DIGIT) * 4, np.minimum(1, share(_SIGN) * 10),
            share(_STOP) * 10, share(_OTHER), repeats * 2, singles * 2, np.zeros(len(first)),
        ])
        blank = np.ones(n_texts, bool)
        blank[owner[first]] = False
        owners = np.concatenate([owner[first], np.flatnonzero(blank)])
        order = np.argsort(owners, kind="stable")
        empty = np.zeros((blank.sum(), N_MEASURES))
        empty[:, -1] = 1
        yield Lines(
            np.vstack([measures, empty])[order], np.concatenate([size, np.ones(blank.sum())])[order],
            np.searchsorted(owners[order], np.arange(n_texts + 1)),
        )


class LineField:
    """The random field: feature weights for good against bad, and 2 x 2 weights for neighbours."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line, and the sums over texts of the neighbours' joint probabilities."""
        local = np.exp(np.clip(np.column_stack([np.zeros(len(features)), features @ self.weights]), -30, 30))
        local /= local.sum(axis=1, keepdims=True)
        step = np.exp(self.pairs - self.pairs.max())
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = bounds[:-1][order], lengths[order]
        # Texts with a line at place t come first in this order.
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        forward, backward = local.copy(), np.ones_like(local)
        for t in range(1, len(active)):
            at = first[: active[t]] + t
            reached = (forward[at - 1] @ step) * local[at]
            forward[at] = reached / reached.sum(axis=1, keepdims=True)
        joint = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            coming = local[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * coming[:, None, :]
            joint += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            reached = coming @ step.T
            backward[at - 1] = reached / reached.sum(axis=1, keepdims=True)
        chance = forward * backward
        return chance[:, 1] / chance.sum(axis=1), joint

    def scores(self, lines: Lines) -> np.ndarray:
        good, _ = self.marginals(lines.features(), lines.bounds)
        total = np.add.reduceat(good * lines.lengths, lines.bounds[:-1])
        return np.clip(total / np.add.reduceat(lines.lengths, lines.bounds[:-1]), 0, 1)


def fit(lines: Lines, labels: np.ndarray, rounds: int = 300, rate: float = 0.05, decay: float = 1e-4) -> LineField:
    """Maximise the likelihood of the lines' labels (1 good, 0 bad) by gradient steps."""
    features, bounds = lines.features(), lines.bounds
    inner = np.ones(len(features), bool)
    inner[bounds[:-1]] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    size = features.shape[1]
    mean, square = np.zeros(size + 4), np.zeros(size + 4)
    for turn in range(1, rounds + 1):
        good, joint = field.marginals(features, bounds)
        slope = np.concatenate([features.T @ (labels - good), (seen - joint).ravel()]) / len(features)
        slope -= decay * np.concatenate([field.weights, field.pairs.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        field = LineField(field.weights + move[:size], field.pairs + move[size:].reshape(2, 2))
    return field


def _lines_each(sizes: list[tuple[int, int]], max_lines: int) -> int:
    """Most lines that every text may give for ``max_lines`` in all; ``sizes`` has lines and how many texts have them."""
    left, texts = max_lines, sum(n for _, n in sizes)
    for lines, n in sorted(sizes):
        if lines * texts > left:
            return max(1, left // texts)
        left, texts = left - lines * n, texts - n
    return max_lines


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_docs: int = 3000, max_lines: int = 200_000,
) -> LineField:
    """Fit the field on labelled documents; every line takes its document's label.

    At most ``max_docs`` documents are used: those that come first by a hash of
    their id, so the sample is the same in every run. Only line measures reach
    the driver, of ``max_lines`` lines at most: if the sample has more, its longest
    texts give only their first lines, all as many, and the others stay whole.
    Scoring has no such bounds. Null labels and ids are left out, and the least of
    several labels counts. Without labels the field scores everything 0.5.
    """
    known = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("int").alias("_label"))
    )
    sample = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(max_docs))
    text = F.col(text_col).cast("string")
    texts = docs.join(sample, F.col(id_col) == F.col("_id")).select(
        F.xxhash64("_id").alias("_place"), F.xxhash64(text).alias("_key"), "_label", text.alias("_text")
    )
    schema = "place long, key long, label int, measures array<array<double>>, lengths array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            *others, text = batch.columns
            for lines in line_measures(text):
                ends = np.minimum(lines.bounds[1:], lines.bounds[:-1] + max_lines)
                rows = [(lines.measures[a:b].tolist(), lines.lengths[a:b].tolist()) for a, b in zip(lines.bounds[:-1], ends)]
                made = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.list_(pa.list_(pa.float64())), pa.list_(pa.float64())))]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(rows)) for c in others), *made], names=["place", "key", "label", "measures", "lengths"]
                )
                at += len(rows)

    measured = materialise(map_batches(texts, measure, schema), "line-measures")
    sizes = measured.groupBy(F.size("lengths").alias("lines")).agg(F.count("*").alias("texts")).collect()
    most = _lines_each([(r.lines, r.texts) for r in sizes], max_lines)
    first = [F.slice(c, 1, most).alias(c) for c in ("measures", "lengths")]
    # The limit only matters if there are more texts than lines to take, because ids repeat.
    rows = measured.select("place", "key", "label", *first).orderBy("place", "key").limit(max_lines).collect()
    if not rows:
        return LineField(np.zeros(3 * N_MEASURES + 1), np.zeros((2, 2)))
    bounds = np.cumsum([0, *(len(r.lengths) for r in rows)])
    lines = Lines(np.array([m for r in rows for m in r.measures]), np.array([x for r in rows for x in r.lengths]), bounds)
    return fit(lines, np.repeat([r.label for r in rows], np.diff(bounds)))


def score_documents(docs: DataFrame, field: LineField, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each text's quality from 0 to 1 as ``score_col``; only the text is looked at.

    Null, empty and blank texts are scored as one blank line. Rows and other
    columns stay; an earlier column ``score_col`` is replaced.
    """
    kept = docs.drop(score_col)
    spare = max(docs.columns, key=len) + "_"  # longer than every other name
    texts = kept.withColumn(spare, F.col(text_col).cast("string"))
    schema = T.StructType([*kept.schema.fields, T.StructField(score_col, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, text = batch.columns
            scores = [field.scores(lines) for lines in line_measures(text)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=schema.names)

    return map_batches(texts, run, schema)
