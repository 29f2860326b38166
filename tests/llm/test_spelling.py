import random
import re
from collections import Counter

import pytest

from dockflow.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, ratio):
    found = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        form = min(close, key=lambda w: (-counts[w], w), default=None)
        found[word] = (form if form and counts[form] >= ratio * n else None, n, len(close))
    rows = set()
    for word, (form, n, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, n, n_near, counts.get(form)))
    return rows


def vocabulary(rng, n):
    """Words of 7 letters and more, most of them one or two errors from another."""
    alphabet = "abcé÷ÿÀ"
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(7, 13))) for _ in range(n // 8)}
    while len(words) < n:
        w = rng.choice(sorted(words))
        i = rng.randrange(len(w) + 1)
        w = w[:i] + rng.choice(["", *alphabet]) + w[i + rng.randrange(2) :]
        words |= {w} if len(w) >= 7 else set()
    return sorted(words)


@pytest.mark.parametrize("tile", [7, 4096])
def test_forms_equal_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "ROWS_AT_ONCE", 50 * tile)
    rng = random.Random(tile)
    counts = {w: int(rng.paretovariate(0.3)) for w in vocabulary(rng, 700)}
    counts |= {"x" * 500: 1, "x" * 499: 40, "x" * 498: 5000, "x" * 250 + "y" + "x" * 249: 3}
    got = spelling.variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(counts)
    assert set(rows) == brute_force(counts, 10)


def test_words_of_whole_texts_are_counted(spark):
    texts = [None, "", "Station STATION stationen", "station\nÉtations étations", "×Station÷ 1station2", "short", "z" * 9000 + " " + "ab " * 50_000, "statioœn"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, word string")
    expected = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 7}


def test_empty_and_lone_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.variant_forms(none).count() == 0
    one = spark.createDataFrame([("stations", 3)], "word string, n long")
    assert [tuple(r) for r in spelling.variant_forms(one).collect()] == [("stations", None, "stations", 3, 0, None)]
