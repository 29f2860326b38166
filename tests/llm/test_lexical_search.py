import math
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    ranked = []
    for q, text in queries:
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scored.append((-score, (i is not None, i), i))
        scored.sort(key=lambda s: s[:2])
        ranked += [(q, r, i, -s) for r, (s, _, i) in enumerate(scored[:k], 1)]
    return sorted(ranked, key=repr)


def texts(rng, n):
    common = [f"c{i}" for i in range(12)]
    for _ in range(n):
        words = [rng.choice(common) if rng.random() < 0.6 else f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.randrange(60))]
        yield rng.choice([" ", ", ", "\n"]).join(words)


@pytest.mark.parametrize("segment_terms", [300, 100_000])
def test_ranks_equal_scoring_every_document(spark, tmp_path, segment_terms):
    rng = random.Random(segment_terms)
    docs = list(enumerate(texts(rng, 600)))
    docs += [(1000 + i, t) for i, t in enumerate([None, "", "É é C1 c1", "c1", "c1", "C1!", "\x7f", "x" * 70_000, "c2 " * 40_000])]
    rng.shuffle(docs)
    queries = list(enumerate(texts(rng, 40))) + [(50, None), (51, ""), (52, "é"), (53, "absent"), (53, "c1 c2 c3"), (None, "x" * 70_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    lexical_search.build_index(table, f"{tmp_path}/index", segment_terms=segment_terms)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k in (1, 10):
        got = lexical_search.search(spark, f"{tmp_path}/index", asked, k)
        assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, queries, k)


def test_repeated_and_null_ids_and_empty_tables(spark, tmp_path):
    docs = [(3, "a b", "x"), (3, "a b", "y"), (None, "a b", "z"), (4, "a c", None)]
    columns = "doc_id long, text string, terms string"
    lexical_search.build_index(spark.createDataFrame(docs, columns), f"{tmp_path}/some")
    lexical_search.build_index(spark.createDataFrame([], columns), f"{tmp_path}/none")
    query = spark.createDataFrame([(1, "b a a", 7)], "item_id long, text string, score int")
    got = lexical_search.search(spark, f"{tmp_path}/some", query, 3).collect()
    assert [tuple(r) for r in got] == brute_force([d[:2] for d in docs], [(1, "b a a")], 3)
    assert lexical_search.search(spark, f"{tmp_path}/none", query).count() == 0
    nothing = lexical_search.search(spark, f"{tmp_path}/some", query.limit(0))
    assert nothing.columns == ["item_id", "rank", "doc_id", "score"] and nothing.count() == 0


def test_pair_bounds_skip_more_than_single_maxima(spark, tmp_path):
    """Two frequent terms that never meet in a document count once in the bound."""
    docs = [(i, f"{'left' if i % 2 else 'right'} n{i}") for i in range(200)]
    lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), f"{tmp_path}/index")
    row = spark.read.parquet(f"{tmp_path}/index").toArrow().to_batches()[0]
    paired = lexical_search._array(row, "paired")
    joint = lexical_search._array(row, "joint_maxima").reshape(len(paired), -1)
    hashes = [next(lexical_search.term_hashes(pa.array([t])))[1][0] for t in ("left", "right")]
    a, b = (list(paired).index(h) for h in hashes)
    assert joint[a, b] == 0
    assert lexical_search._bounds([70, 60], [a, b], joint) == [70, 60, 0]
    assert lexical_search._bounds([70, 60], [a, -1], joint) == [130, 60, 0]


def test_segments_are_read_one_at_a_time(spark, tmp_path):
    """A file's segments together may be larger than memory, so each has a row group of its own."""
    docs = spark.createDataFrame([(i, f"a b n{i}") for i in range(200)], "doc_id long, text string").coalesce(1)
    lexical_search.build_index(docs, f"{tmp_path}/index", segment_terms=1)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    rows = [m.row_group(g).num_rows for m in files for g in range(m.num_row_groups)]
    assert len(rows) == spark.read.parquet(f"{tmp_path}/index").count() and set(rows) == {1}
