"""Documents whose text statistics lie far from those of their language and source.

Statistics become a vector of transformed rates. For each language and source the
minimum covariance determinant estimator finds the half of the documents with the
tightest scatter: from the current centre and scatter, keep the nearest half,
estimate again, and repeat until the determinant stops falling. A document is
rejected if its Mahalanobis distance from that robust centre is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import mix, word_batches
from dockflow.llm.line_dedup import line_batches
from dockflow.session import materialise

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPECIAL = np.zeros(256, bool)
_SPECIAL[[ord(c) for c in "#*$%&|<>"]] = True


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of each whole text; null and empty texts have zeros.

    ``n_words`` words between spaces and ASCII control white space, their
    characters ``word_chars``, signs of ``#*$%&|<>`` in ``n_symbols``, lines with
    a word that equal an earlier line in ``n_dup_lines``, and in
    ``n_repeat_words`` the words inside runs of three words that the text has
    more than once. The text column goes; earlier columns of these names too.
    """
    kept = docs.drop(*STATISTICS, text_col)
    columns = kept.columns
    texts = docs.select(*columns, F.col(text_col).cast("string"))
    schema = T.StructType([*kept.schema.fields, *(T.StructField(s, T.LongType()) for s in STATISTICS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, text = batch.columns
            at = 0
            for counts in count_texts(text):
                n = counts.shape[1]
                yield pa.RecordBatch.from_arrays([*(c.slice(at, n) for c in others), *map(pa.array, counts)], names=schema.names)
                at += n

    return map_batches(texts, run, schema)


def count_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """The five statistics of consecutive texts, one row of the array each."""
    for part, (lines, line_words, bounds) in zip(word_batches(texts), line_batches(texts), strict=True):
        n = len(part.cuts) - 1
        word_at = part.cuts
        characters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
        in_words = np.concatenate([[0], np.cumsum(characters[part.ends] - characters[part.starts])])
        special = np.concatenate([[0], np.cumsum(_SPECIAL[part.data])])
        owner = np.repeat(np.arange(n), np.diff(bounds))
        repeated = _later_repeats(lines, owner) & (line_words > 0)
        yield np.stack([
            np.diff(part.bounds),
            in_words[part.bounds[1:]] - in_words[part.bounds[:-1]],
            special[word_at[1:]] - special[word_at[:-1]],
            np.bincount(owner[repeated], minlength=n),
            _words_in_repeats(part.hashes, part.bounds),
        ]).astype(np.int64)


def _later_repeats(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which values stand earlier in the same text already."""
    keys = mix(values + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _words_in_repeats(hashes: np.ndarray, bounds: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of each text in a run of ``size`` words that the text has again."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    if len(hashes) < size:
        return np.zeros(n, np.int64)
    runs = mix(owner[: len(owner) - size + 1].astype(np.uint64))
    for k in range(size):
        runs = mix(runs + hashes[k : len(hashes) - size + 1 + k])
    whole = np.flatnonzero(owner[: len(runs)] == owner[size - 1 :])
    order = whole[np.argsort(runs[whole], kind="stable")]
    same = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[order[twice] + k] = True
    return np.bincount(owner[covered], minlength=n)


#: Least standard deviations of the vector's parts. Most texts have no signs or
#: repeats at all, and a scatter of zero would reject the first one that has.
FLOORS = (0.05, 0.1, 0.1, 0.15)
#: The tightest half of a normal sample in four dimensions has 1 / 2.1 of its scatter.
HALF_SCATTER = 2.1
#: Smoothing: every text counts as this many average words more, so that rates of
#: short and long texts scatter alike.
EXTRA_WORDS = 100
_SIZE = len(FLOORS)


def statistics_vector() -> list[Column]:
    """Smoothed word length, root of the rate of signs, rates of repeated words and lines."""
    n = F.col("n_words") + EXTRA_WORDS
    return [
        (F.col("word_chars") + 5 * EXTRA_WORDS) / n,
        F.sqrt(F.col("n_symbols") / n),
        F.col("n_repeat_words") / n,
        F.col("n_dup_lines") / (F.col("n_dup_lines") + 10),
    ]


def judge_texts(
    docs: DataFrame,
    text_col: str = "text",
    by: tuple[str, ...] = ("lang", "source"),
    cutoff: float = 5.5,
    min_words: int = 50,
    repeat_percent: int = 50,
    min_group: int = 100,
) -> DataFrame:
    """Replace the text by its statistics, ``base_failed``, ``distance`` and ``kept``.

    The base rule fails texts under ``min_words`` words and texts with more than
    ``repeat_percent`` % of their words in repeated runs. All others are measured
    against the robust centre and scatter of their group (equal values in ``by``,
    null being a value) and kept up to the distance ``cutoff``. Groups of fewer than
    ``min_group`` such texts are judged together with the other small ones of the
    same first value, and if these are few too, with all small ones. Other
    columns and all rows stay, and null texts fail.
    """
    added = ("base_failed", "distance", "kept", *STATISTICS)
    given = [c for c in docs.columns if c not in (text_col, *added)]
    # Columns of the caller are packed, so that no name of theirs meets one used here.
    packed = docs.select(
        F.struct(*given).alias("given") if given else F.lit(None).alias("given"), F.col(text_col).alias("text"),
        *(F.col(c).alias(f"_by{i}") for i, c in enumerate(by)),
    )
    counted = text_statistics(packed, "text")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumn("_vector", F.array(*statistics_vector()))
    exact = F.to_json(F.struct(*[f"_by{i}" for i in range(len(by))]))
    counted = materialise(counted.withColumn("_exact", exact).withColumn("_wide", F.to_json(F.struct("_by0"))), "statistics")
    groups = _groups(counted.where("not base_failed"), min_group)
    vectors = counted.where("not base_failed").select("_exact", "_vector").join(groups, "_exact").select("_group", "_vector")
    estimates = groups.join(robust_estimates(vectors), "_group").drop("_group")
    return counted.join(estimates, "_exact", "left").select(
        *(F.col("given")[c].alias(c) for c in given), *STATISTICS, "base_failed", F.when(~F.col("base_failed"), F.sqrt(_squared_distance())).alias("distance")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def _groups(counted: DataFrame, least: int) -> DataFrame:
    """Which group's estimate serves each combination of values."""
    exact = counted.groupBy("_exact", "_wide").agg(F.count("*").alias("n"))
    wide = exact.where(F.col("n") < least).groupBy("_wide").agg(F.sum("n").alias("together"))
    return exact.join(wide, "_wide", "left").select(
        "_exact",
        F.when(F.col("n") >= least, F.col("_exact")).when(F.col("together") >= least, F.col("_wide")).otherwise("").alias("_group"),
    )


def _squared_distance() -> Column:
    part = [F.col("_vector")[i] - F.col("centre")[i] for i in range(_SIZE)]
    terms = [part[i] * part[j] * F.col("inverse")[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE)]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(0.0))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and inverse scatter of each ``_group`` of ``_vector`` by minimum covariance determinant.

    Each pass over the rows sums counts, vectors and products by group and
    distance class; the nearest half is then a matter of adding up a few hundred
    classes per group, so the rows of a group never meet in one task.
    """
    vectors = materialise(vectors, "vectors")
    quartiles = [F.percentile_approx(F.col("_vector")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_SIZE)]
    start = vectors.groupBy("_group").agg(*quartiles)
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, 2.0) + FLOORS[i] ** 2 for i in range(_SIZE)]
    estimates = materialise(start.select(
        "_group", F.array(*[F.col(f"q{i}")[1] for i in range(_SIZE)]).alias("centre"),
        F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i in range(_SIZE) for j in range(_SIZE)]).alias("inverse"),
        F.lit(float("inf")).alias("determinant"),
    ), "estimates")
    near = F.floor(8 * F.log2(_squared_distance() + 1e-3)).alias("near")
    sums = [F.sum(F.col("_vector")[i]).alias(f"s{i}") for i in range(_SIZE)]
    products = [F.sum(F.col("_vector")[i] * F.col("_vector")[j]).alias(f"p{i}{j}") for i in range(_SIZE) for j in range(i, _SIZE)]
    while True:
        classes = vectors.join(estimates, "_group").groupBy("_group", "determinant", near).agg(F.count("*").alias("n"), *sums, *products)
        moved = classes.groupBy("_group", "determinant").applyInPandas(
            _concentrate, "_group string, new_centre array<double>, new_inverse array<double>, new_determinant double, fell boolean"
        )
        # A group whose determinant no longer falls keeps its estimate, so the passes come to an end.
        chosen = [F.when(F.col("fell"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in estimates.columns[1:]]
        moved = materialise(estimates.join(moved, "_group").select("_group", *chosen, "fell"), "estimates")
        estimates = moved.drop("fell")
        if moved.where("fell").isEmpty():
            return estimates.drop("determinant")


def _concentrate(key: tuple, classes: pd.DataFrame) -> pd.DataFrame:
    """New centre and scatter from the nearest half of a group's rows."""
    classes = classes.sort_values("near")
    n = classes["n"].cumsum()
    half = classes[n.shift(fill_value=0) < (n.iloc[-1] + 1) // 2]
    total = half["n"].sum()
    centre = half[[f"s{i}" for i in range(_SIZE)]].sum().to_numpy() / total
    scatter = np.zeros((_SIZE, _SIZE))
    for i in range(_SIZE):
        for j in range(i, _SIZE):
            scatter[i, j] = scatter[j, i] = half[f"p{i}{j}"].sum() / total - centre[i] * centre[j]
    scatter = HALF_SCATTER * scatter + np.diag(np.square(FLOORS))
    determinant = float(np.linalg.det(scatter))
    return pd.DataFrame({
        "_group": [key[0]], "new_centre": [centre.tolist()], "new_inverse": [np.linalg.inv(scatter).ravel().tolist()],
        "new_determinant": [determinant], "fell": [determinant < 0.99 * key[1]],
    })
