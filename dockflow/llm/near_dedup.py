"""Near-duplicate documents by fast similarity sketching and exact verification.

1. Every text becomes its set of distinct word shingles. Texts with equal sets
   form one class, so copies cost one row from here on.
2. Each class is sketched: in successive rounds every shingle is thrown into a
   hashed bin and the least value stays; the last rounds visit the bins one by
   one, so that every coordinate fills. Runs of ``ROWS`` coordinates make the
   band keys under which similar classes meet.
3. In each band bucket all classes are compared, on their full sets, with one
   pivot only: the class that meets most others. That links a family of copies
   without ever pairing its members with each other.
4. A link between two classes of a bucket can lie beyond the pivot only if both
   differ from it in common shingles. Classes not linked with their pivot are
   therefore looked up by their rarest differences from it (a prefix long
   enough to be exact) and those few pairs are compared on full sets too.
5. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import distinct_by_owner, mix, shingles, word_batches
from dockflow.operators.components import connected_components
from dockflow.session import materialise

ROWS = 4
#: At a similarity of 0.8 a pair shares no band with probability (1 - 0.8**4)**28 = 4e-7.
BANDS = 28
#: Rows of (id, key) that may be sent to every executor: at most 16 MB.
BROADCAST_ROWS = 1_000_000


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` / 100.

    Words are split at spaces and ASCII control white space and compared with
    A-Z lower-cased; similarity is the Jaccard similarity of the sets of
    distinct runs of ``words`` words. A text with fewer words is one shingle.

    Returns one row per input row: ``id_col``, ``n_shingles``,
    ``component_id`` (the least id of all documents that links reach) and
    ``kept`` (whether it is the document's own id). Null, empty and blank
    texts have no shingles and are linked with nothing. Rows with equal ids
    are compared by their own texts. A row with a null id gets its group's
    least id, or null if the group has no other. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = materialise(_sketches(texts, words), "sketches")
    classes = (
        rows.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    compared = _compare_with_pivots(texts, rows, words, percent)
    if compared is None:
        groups = classes.where("copies > 1").select("node", F.col("first_id").alias("component_id"))
    else:
        labels = connected_components(_links(*compared, percent))
        of_class = (
            classes.join(labels, F.col("node") == F.col("vertex"), "left")
            .where("copies > 1 or vertex is not null")
            .select("node", "first_id", F.coalesce("component", "node").alias("component"))
        )
        of_class = materialise(of_class, "classes")
        least = of_class.groupBy("component").agg(F.min("first_id").alias("component_id"))
        groups = of_class.join(least, "component").select("node", "component_id")
    return (
        rows.select("id", "n_shingles", "node")
        .join(groups.withColumn("grouped", F.lit(True)), "node", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """Per row: set size, the set's fingerprint as ``node``, and the band keys."""
    schema = T.StructType([
        texts.schema["id"],
        T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_batches(batch.column(1), lower=True):
                items, bounds = distinct_by_owner(*shingles(part, words), len(part.bounds) - 1)
                sizes = np.diff(bounds)
                empty = sizes == 0
                keys = band_keys(sketch(items, bounds, ROWS * BANDS))
                keys = pa.ListArray.from_arrays(
                    np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, keys.ravel().view(np.int64)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(fingerprints(items, bounds).view(np.int64), mask=empty),
                        keys,
                    ],
                    names=schema.names,
                )

    return map_batches(texts, run, schema)


def fingerprints(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash of each set, whatever the order of its items."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items + np.uint64(1)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def sketch(items: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of every set: ``size`` coordinates each.

    Two sets agree in a coordinate with the probability of their Jaccard
    similarity. In round i < size each item draws a bin; in round size + i all
    items visit bin i. A value is led by its round, so earlier rounds win, and
    a set leaves as soon as its bins are full: large sets after a round or two.
    """
    n = len(bounds) - 1
    filled = np.full(n * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    for turn in range(2 * size):
        if not len(items):
            break
        drawn = mix(items ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        bins = ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        if turn >= size:
            bins[:] = turn - size
        value = (np.uint64(turn) << np.uint64(48)) | (mix(drawn) >> np.uint64(16))
        np.minimum.at(filled, owner * size + bins, value)
        open_sets = (filled.reshape(n, size) == np.iinfo(np.uint64).max).any(axis=1)
        still = open_sets[owner]
        items, owner = items[still], owner[still]
    return filled.reshape(n, size)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """Hash each run of ``ROWS`` coordinates, together with its place, to one key."""
    runs = sketches.reshape(len(sketches), -1, ROWS)
    keys = np.broadcast_to(np.arange(runs.shape[1], dtype=np.uint64), runs.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + runs[:, :, k])
    return keys


def _compare_with_pivots(
    texts: DataFrame, rows: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame] | None:
    """Compare every class with the pivots of its buckets.

    Returns the comparisons (``node``, ``pivot``, set sizes, what each has
    more than the other, ``linked``) and the sets; None if no two classes meet.
    """
    one_each = rows.where("n_shingles > 0").groupBy("node").agg(F.first("bands").alias("bands"))
    members = one_each.select("node", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = materialise(members.join(crowds, "band"), "buckets")
    if members.isEmpty():
        return None
    reach = members.groupBy("node").agg(F.sum("crowd").alias("reach"))
    pivots = (
        members.join(reach, "node")
        .groupBy("band").agg(F.max(F.struct("reach", "node")).alias("top"))
        .select("band", F.col("top.node").alias("pivot"))
    )
    pairs = materialise(members.join(pivots, "band").where("node != pivot").select("node", "pivot").distinct(), "pairs")
    sets = materialise(_full_sets(texts, rows, reach.select("node"), words), "sets")
    of_pivot = sets.select(F.col("node").alias("pivot"), F.col("items").alias("pivot_items"))
    compared = (
        pairs.join(of_pivot, "pivot").join(sets, "node")
        .select(
            "node", "pivot", F.size("items").alias("n"), F.size("pivot_items").alias("pivot_n"),
            F.array_except("items", "pivot_items").alias("added"),
            F.array_except("pivot_items", "items").alias("removed"),
        )
        .withColumn("linked", _similar(F.col("n"), F.col("pivot_n"), F.col("n") - F.size("added"), percent))
    )
    return materialise(compared, "compared"), sets


def _similar(n, m, common, percent: int):
    return common.cast("long") * 100 >= (n + m - common).cast("long") * percent


def _full_sets(texts: DataFrame, rows: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the given classes, from one document of each."""
    wanted = rows.join(nodes, "node").groupBy("node").agg(F.min("id").alias("wanted_id"))
    wanted = materialise(wanted, "wanted")
    ids = wanted.select("wanted_id").distinct()
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    schema = T.StructType([
        T.StructField("node", T.LongType()), T.StructField("items", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_batches(batch.column(1), lower=True):
                items, bounds = distinct_by_owner(*shingles(part, words), len(part.bounds) - 1)
                sets = pa.ListArray.from_arrays(bounds.astype(np.int32), items.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fingerprints(items, bounds).view(np.int64)), sets], names=schema.names
                )

    one_each = texts.join(ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
    # Rows with repeated ids can bring a set twice, or one that nobody asked for.
    return map_batches(one_each, run, schema).join(wanted, "node", "left_semi").dropDuplicates(["node"])


def _links(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between classes: those with pivots, and those beyond them."""
    direct = compared.where("linked").select("node", "pivot")
    if compared.where("not linked").isEmpty():
        return direct
    labels = connected_components(direct).withColumnRenamed("vertex", "node")
    share = (100 - percent) / percent
    bound = (100 - percent) / (100 + percent)
    differing = F.size("added") + F.size("removed")
    # Least number of differences that a partner must share, see the module's text.
    shared = F.when(
        F.col("linked"), F.floor((differing + (F.col("pivot_n") - F.col("n")) * bound) / 2 - 1e-9) + 1
    ).otherwise(F.ceil(differing - F.col("n") * share - 1e-9))
    outside = compared.where("not linked").select("pivot").distinct()
    tokens = (
        compared.join(outside, "pivot", "left_semi")
        .withColumn("prefix", differing - F.greatest(shared, F.lit(1)) + 1)
        .where("prefix > 0")
        .select("node", "pivot", "linked", "n", differing.alias("differing"), "prefix", F.explode(F.concat("added", "removed")).alias("token"))
    )
    tokens = materialise(tokens, "differences")
    counts = tokens.groupBy("pivot", "token").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("pivot", "node").orderBy("holders", "token")
    tokens = (
        tokens.join(counts, ["pivot", "token"])
        .withColumn("place", F.row_number().over(rarest))
        .where("place <= prefix and holders > 1")
        .join(labels, "node", "left")
        .select(
            "pivot", "token", "node", "linked", F.coalesce("component", "node").alias("component"),
            "n", "differing", (F.col("place") - F.col("differing")).alias("behind"),
        )
    )
    tokens = materialise(tokens, "prefixes")
    # Only tokens that join different groups, at least one side beyond the pivot's reach, matter.
    mixed = (
        tokens.groupBy("pivot", "token")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("linked").alias("all_linked"))
        .where("low != high and not all_linked").select("pivot", "token")
    )
    tokens = tokens.join(mixed, ["pivot", "token"], "left_semi")
    x = tokens.where("not linked").drop("linked")
    y = tokens.select("pivot", "token", "linked", *[F.col(c).alias(f"other_{c}") for c in x.columns[2:]])
    # This pair must share so many differences, and behind their first common one both need room for the rest.
    needed = (F.col("differing") + F.col("other_differing") - (F.col("n") + F.col("other_n")) * bound) / 2
    room = 1 - F.greatest("behind", "other_behind")
    pairs = (
        x.join(y, ["pivot", "token"])
        .where("component != other_component and (linked or node < other_node)").where(room >= needed - 1e-9)
        .withColumnRenamed("other_node", "other")
        .select("node", "other").distinct()
    )
    theirs = sets.select(F.col("node").alias("other"), F.col("items").alias("other_items"))
    common = F.size(F.array_intersect("items", "other_items"))
    beyond = (
        pairs.join(theirs, "other").join(sets, "node")
        .where(_similar(F.size("items"), F.size("other_items"), common, percent))
        .select("node", F.col("other").alias("pivot"))
    )
    return direct.unionByName(beyond)
