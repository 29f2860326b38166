import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockflow.llm import sharding
from dockflow.llm.sharding import assign_shards, even_tree, shard_of, with_new_region


def places(spark, tree, n=6000):
    return [r.s for r in spark.range(n).select(shard_of(F.col("id"), tree).alias("s")).collect()]


def test_new_region_takes_rows_only_into_itself(spark):
    tree = even_tree(2, 3, 4)
    old, new = places(spark, tree), places(spark, with_new_region(tree))
    assert set(old) == set(range(24))
    assert {b for a, b in zip(old, new) if a != b} == {24}
    assert 0.6 < 25 * sum(b == 24 for b in new) / len(new) < 1.4


def test_weights_set_shares_and_confine_movement(spark):
    tree = even_tree(3, 2, 2)
    heavier = tree | {("region-1", "rack-1-0", 4): 3.0}
    old, new = places(spark, tree), places(spark, heavier)
    region = lambda shard: shard // 4
    assert all(region(b) == 1 for a, b in zip(old, new) if a != b)
    assert all(b in (4, 5) or region(a) != 1 for a, b in zip(old, new) if a != b)
    shares = Counter(new)
    assert 2.2 < shares[4] / shares[5] < 4


@pytest.mark.parametrize("block_rows", [3, 200_000])
def test_slots_sizes_and_odd_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rows = [(i % 40, f"text é {i % 45}", 1) for i in range(90)] + [(None, None, 2), (None, "", 3), (3, None, 4), (3, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = assign_shards(docs, even_tree(1, 2, 3)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard is None for r in got)
    assert assign_shards(docs.limit(0), even_tree(1, 1, 2)).collect() == []
