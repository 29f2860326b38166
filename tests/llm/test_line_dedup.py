import random

from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.line_dedup import patience_diff, remove_repeated_passages, repeated_lines


def brute_force(rows, min_words):
    """Every run of lines with enough words that an earlier text has too is taken out."""
    done = {}
    order = sorted({(i, t or "") for i, t in rows}, key=lambda r: r[0])
    for n, (i, text) in enumerate(order):
        lines, gone = text.split("\n"), set()
        for _, other in order[:n]:
            held = other.split("\n")
            for a in range(len(lines)):
                for b in range(len(held)):
                    k = 0
                    while a + k < len(lines) and b + k < len(held) and lines[a + k] == held[b + k]:
                        k += 1
                    if sum(len(x.split()) for x in lines[a : a + k]) >= min_words:
                        gone |= set(range(a, a + k))
        done[i, text] = sorted(gone)
    return done


def corpus(seed, n):
    rng = random.Random(seed)
    common = [" ".join(f"c{k}x{j}" for j in range(rng.randrange(1, 9))) for k in range(12)]
    passages = [[" ".join(f"p{k}l{l}w{j}" for j in range(4)) for l in range(4)] for k in range(5)]
    for i in range(n):
        lines = []
        for _ in range(rng.randrange(0, 7)):
            lines += rng.choice([[f"own {i} {rng.random()}"], [rng.choice(common)], rng.choice(passages), [""]])
        yield i * 2, "\n".join(lines)


def test_repeated_passages_go_from_later_documents(spark):
    rows = list(corpus(1, 150))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=12).collect()
    want = brute_force(rows, 12)
    assert len(got) == len(rows)
    by_id = dict(rows)
    missed = 0
    for r in got:
        full = by_id[r.doc_id].split("\n")
        wanted = want[r.doc_id, by_id[r.doc_id]]
        assert set(r.removed_lines) <= set(wanted)
        assert r.text == "\n".join(x for i, x in enumerate(full) if i not in r.removed_lines)
        # What is left over must be too short to be a passage by itself.
        missed += len([i for i in wanted if i not in r.removed_lines and len(full[i].split()) >= 12])
        left = [i for i in wanted if i not in r.removed_lines]
        assert sum(len(full[i].split()) for i in left) < 12 * max(1, len(wanted))
    assert missed == 0 and sum(len(v) > 0 for v in want.values()) > 40


def test_odd_rows_and_clashing_names(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [
        (4, long, "a", 1), (9, f"own words\n{long}", "b", 2), (9, f"own words\n{long}", "b", 2), (None, None, "c", 3),
        (7, "", None, 4), (4, "same id\n" + long, "d", 5), (8, f"{long}\n{long}", "e", 6),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string, key int")
    got = remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "key", "removed_lines"]
    texts = {r.key: r.text for r in got.collect()}
    assert texts[2] == "own words" and texts[3] is None and texts[4] == "" and texts[6] == ""
    assert sorted(texts[k].count("w59") for k in (1, 5)) == [0, 1]
    assert got.count() == 7
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_moved_and_anchorless_passages_are_found():
    a, b, x = [1, 2, 3], [4, 5, 6], [7, 7, 7, 7]
    assert repeated_lines(a + b, b + [9] + a, [5] * 7, 15) == [0, 1, 2, 4, 5, 6]
    assert repeated_lines([8] + x + [8, 0] + x, [7, 7, 7, 7, 5, 7, 7, 7, 7], [5] * 9, 20) == [0, 1, 2, 3, 5, 6, 7, 8]
    assert repeated_lines([1, 2], [1, 3, 2], [9, 9, 9], 10) == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=25), st.lists(st.integers(0, 9), max_size=25))
def test_alignment_ascends_over_equal_lines(a, b):
    matches = patience_diff(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(matches, matches[1:]))
    if a == b:
        assert len(matches) == len(a)
