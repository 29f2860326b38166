import random
import re

import numpy as np
import pytest

from dockflow.llm.near_dedup import near_duplicates, sketch


def brute_force(rows, words, percent):
    def shingle_set(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(found) < words:
            return {tuple(found)} - {()}
        return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}

    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(least.get(g, i), i)
    return {(i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group)}


def near_copies(rng, n_base, copies, vocabulary=4000):
    rows = []
    for _ in range(n_base):
        base = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(20, 120))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 8))):
                text[rng.randrange(len(text))] = rng.choice([f"n{rng.randrange(60)}", "x", "W7"])
            rows.append(" ".join(text))
    return rows


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_all_pairs_comparison(spark, words):
    rng = random.Random(words)
    texts = near_copies(rng, 6, 50) + near_copies(rng, 30, 2)
    texts += [None, "", " \n\t", "one", "ONE", "two words", "two\twords", "é É", "é é", "a b c d", "a b c d"]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=words).collect()
    assert {tuple(r) for r in got} == brute_force(rows, words, 80)
    assert len(got) == len(rows)


def test_repeated_and_null_ids_and_clashing_columns(spark):
    rows = [(5, "a b c", 1, "x"), (5, "a b c", 2, "y"), (None, "a b c", 3, "z"), (None, "other text", 4, None), (7, "a b c", 5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int, component_id string")
    got = sorted((tuple(r) for r in near_duplicates(docs, words=2).collect()), key=repr)
    assert got == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 1, None, True), (7, 2, 5, False)], key=repr)


@pytest.mark.parametrize("n", range(1, 7))
def test_lone_short_text_is_its_own_group(spark, n):
    docs = spark.createDataFrame([(4, " ".join("abcdef"[:n]))], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(docs, words=5).collect()] == [(4, max(1, n - 4), 4, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketch_fills_and_estimates_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [items[:2000], items[500:2500], items[:1], items[:3]]
    bounds = np.cumsum([0, *map(len, sets)])
    full = sketch(np.concatenate(sets), bounds, 512)
    assert (full != np.iinfo(np.uint64).max).all()
    assert abs((full[0] == full[1]).mean() - 0.6) < 0.08
    assert abs((full[2] == full[3]).mean() - 1 / 3) < 0.12
