"""Test items inside training documents, found by MinHash containment search.

Jaccard similarity says little about a short item in a long document, so only
the items are sketched and the documents keep all their shingles. Items are
partitioned by size; the documents are searched for the least hashes of each.
An item of n shingles that is contained by ``percent`` / 100 lacks at most
(100 - percent) / 100 * n of them, so one more least hash than that always hits:
the size class fixes the number of hashes, and no item is missed. Documents with
a hit are then compared with the item's full set.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.sizes import small_or_shuffled


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Pairs of a document and an item of which it has ``percent`` / 100 or more.

    Texts are lower-cased and cut into words at spaces and ASCII control white
    space; an item counts by its distinct runs of ``words`` words. An item with
    fewer words counts as one run and is found where all its words follow each
    other, so an item of one word is in every document that has the word. Returns
    ``id_col``, ``item_col``, ``n_found`` and ``n_shingles`` (of the item), once
    for each pair of ids with the most that any of their texts have in common.
    Texts without a word match nothing. Null ids are kept as null. Other columns
    are ignored.
    """
    keyed = docs.select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key")
    )
    of_items = small_or_shuffled(_item_shingles(items, item_col, item_text_col, words), "items")
    # Documents are cut into runs of every length that the items' runs have.
    lengths = sorted(r.length for r in of_items.where("length > 0").select("length").distinct().collect()) or [words]
    class_size = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    sketched = F.col("place") <= F.floor(class_size * (100 - percent) / 100)
    sketch = small_or_shuffled(of_items.where(sketched).select("shingle").distinct(), "sketches")
    hits = (
        _with_shingles(keyed, lengths).select("key", F.explode_outer("shingles").alias("shingle"))
        .join(sketch, "shingle").select("key").distinct()
    )
    hit = _with_shingles(keyed.join(small_or_shuffled(hits, "hits"), "key", "left_semi"), lengths)
    found = (
        hit.select("doc", "key", F.explode_outer("shingles").alias("shingle"))
        .join(of_items, "shingle").drop("place", "length").distinct()
        .groupBy("doc", "key", "item", "item_key", "n_shingles").agg(F.count("*").alias("n_found"))
        .where(F.col("n_found") * 100 >= F.col("n_shingles") * percent)
    )
    return (
        found.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max(F.struct("n_found", "n_shingles")).alias("best"))
        .select(id_col, item_col, "best.n_found", "best.n_shingles")
    )


def remove_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that contain a test item."""
    spare = max(docs.columns, key=len) + "_"  # longer than every other name
    ids = small_or_shuffled(found.select(F.col(id_col).alias(spare)).distinct(), "contaminated")
    return docs.join(ids, F.col(id_col).eqNullSafe(F.col(spare)), "left_anti")


def _words() -> Column:
    """The words of ``text`` in lower case."""
    cut = F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), "[ \\t-\\r]+")
    return F.filter(cut, lambda w: w != "")


def _runs(length: int) -> Column:
    """Hashes of all runs of ``length`` of the ``words``; none if there are fewer."""
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(F.slice("words", i + 1, F.lit(length))))


def _with_shingles(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``text`` by ``shingles``, hashes of all its runs of so many words.

    Rows are taken out of the array with ``explode_outer``: for ``explode`` the
    optimizer would first test that the array isn't empty, in a filter that cuts
    the text into words again for every single shingle.
    """
    runs = [_runs(n) for n in lengths]
    shingles = runs[0] if len(runs) == 1 else F.concat(*runs)
    return texts.withColumn("words", _words()).withColumn("shingles", shingles).drop("words", "text")


def _item_shingles(items: DataFrame, item_col: str, text_col: str, words: int) -> DataFrame:
    """A row for each distinct shingle of an item text, with its length in words and its place among them by hash."""
    texts = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct()
    sets = texts.withColumn("item_key", F.xxhash64("item", "text")).withColumn("words", _words())
    sets = sets.withColumn("length", F.least(F.size("words"), F.lit(words)))
    shingles = F.when(F.col("length") == words, _runs(words)).when(F.col("length") > 0, F.array(F.xxhash64("words")))
    sets = sets.withColumn("shingles", F.array_sort(F.array_distinct(F.coalesce(shingles, F.array().cast("array<bigint>")))))
    return sets.select(
        "item", "item_key", "length", F.size("shingles").alias("n_shingles"), F.posexplode_outer("shingles").alias("place", "shingle")
    )
