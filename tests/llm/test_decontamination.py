import random

from dockflow.llm.decontamination import contained_items, remove_contaminated


def shingle_set(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def item_shingles(text):
    """Runs of five words, or the whole text if it has fewer."""
    n = min(5, len((text or "").split()))
    return n, shingle_set(text, n) if n else set()


def test_pairs_equal_all_pairs_comparison(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 5, 6, 9, 14, 33, 60, 200])))) for i in range(60)]
    items += [(60, None), (61, ""), (None, items[7][1]), (7, items[7][1]), (62, "a b c d e a b c d e a b c d e")]
    docs = []
    for i in range(200):
        text = [word() for _ in range(rng.choice([0, 4, 30, 3000]))]
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(items)[1] or "").upper().split()
            for _ in range(rng.randrange(3)):
                if passage:
                    passage[rng.randrange(len(passage))] = word()
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        docs.append((i, "\t".join(text), i))
    docs += [(None, items[20][1], 0), (300, None, 0), (5, docs[5][1], 0), (5, items[30][1], 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    got = contained_items(frame, spark.createDataFrame(items, "item_id long, text string"))
    want = {}
    for d, text, _ in docs:
        for i, item in items:
            size, q = item_shingles(item)
            if q and 100 * (n := len(q & shingle_set(text, size))) >= 80 * len(q):
                want[d, i] = max(want.get((d, i), (0, 0)), (n, len(q)))
    rows = got.collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == want and len(rows) == len(want) > 60
    hit = {d for d, _ in want}
    clean = remove_contaminated(frame, got).collect()
    assert sorted(map(repr, clean)) == sorted(repr(r) for r in frame.collect() if r.doc_id not in hit)


def test_short_items_are_found_as_whole_word_sequences(spark):
    items = [(1, "Who wrote Faust?"), (2, "tab"), (3, "one two three four"), (4, " "), (5, "a b c d e f")]
    docs = [(1, "q: who  wrote\tfaust? goethe"), (2, "who wrote the faust?"), (3, "Tab"), (4, "one two three five four"), (5, "zero one two three four"), (6, "table")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = contained_items(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, 1), (3, 2, 1, 1), (5, 3, 1, 1)]
    assert {r.doc_id for r in remove_contaminated(frame, got).collect()} == {2, 4, 6}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_items(docs.limit(0), items).collect() == []
    assert contained_items(docs, items.limit(0)).collect() == []
