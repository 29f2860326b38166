"""Stable placement of documents in a weighted tree of regions, racks and shards.

A document descends the tree from the root. At each node every child draws
``-ln(u) / weight`` with a number u hashed from the document's id and the
child's name, and the least draw wins, so children get documents in proportion
to their weights. A child's draw depends on nothing else: changing a weight
moves documents only into or out of the subtrees that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[tuple[str, str, int], float]
#: Rows that share a numbering block on average; blocks keep every sort small.
BLOCK_ROWS = 200_000


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Equal weights for ``shards`` shards in each of ``racks`` racks in each of ``regions`` regions."""
    return {
        (f"region-{r}", f"rack-{r}-{k}", (r * racks + k) * shards + s): 1.0
        for r in range(regions) for k in range(racks) for s in range(shards)
    }


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """Add one shard in a region of its own: it takes documents only into itself."""
    shard = max(s for *_, s in tree) + 1
    region = f"region-of-{shard}"
    return tree | {(region, f"rack-of-{shard}", shard): weight}


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` belongs to. Null keys all go to one shard."""
    children: dict[str, dict[str, float]] = {}
    for (region, rack, shard), weight in tree.items():
        if weight > 0:
            for parent, child in (("", region), (region, rack), (rack, str(shard))):
                known = children.setdefault(parent, {})
                known[child] = known.get(child, 0.0) + weight
    below = F.create_map(*[
        x for parent, known in children.items()
        for x in (F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in known.items()]))
    ])

    def winner(parent: Column) -> Column:
        def draw(child: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12).cast("double") + 0.5) / 2.0**52
            return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

        return F.array_min(F.transform(below[parent], draw))["name"]

    return winner(winner(winner(F.lit("")))).cast("int")


def assign_shards(
    docs: DataFrame, tree: Tree, grown: Tree | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document and number the documents of each shard.

    Returns ``id_col``, ``size`` (the text's UTF-8 bytes plus 8), ``text_crc32``,
    ``shard``, ``slot`` (from 0 without gaps within a shard) and
    ``grown_shard`` (the shard in the tree ``grown``, else null). Null texts
    count as empty. Rows with equal ids go to one shard; repeated rows get a
    slot each. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col)
    placed = docs.select(
        id_col,
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    blocks = docs.count() // BLOCK_ROWS + 1
    placed = placed.withColumn("_block", F.pmod(F.xxhash64(id_col, "text_crc32", "size"), F.lit(blocks)))
    counts = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy(id_col, "text_crc32", "size")
    return (
        placed.withColumn("_place", F.row_number().over(within))
        .join(starts, ["shard", "_block"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"), "grown_shard")
    )
