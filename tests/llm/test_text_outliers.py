import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from dockflow.llm.text_outliers import count_texts, judge_texts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.text(alphabet="ab é\n\t#|\x1c ", max_size=40), max_size=7))
def test_counts_equal_plain_counts(texts):
    got = [row.tolist() for part in count_texts(pa.array(texts, pa.string())) for row in part.T]
    assert got == [plain_counts(t) for t in texts]


def prose(rng, n, bad=False):
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randrange(1, 9))) for _ in range(n)]
    return " ".join(w + rng.choice(["***", "$$$"]) for w in words) if bad else " ".join(words)


def test_outliers_go_and_clean_texts_stay(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randrange(60, 400), i % 6 == 0), rng.choice(["en", "de", None]), "s" if i % 5 else "t", 0) for i in range(900)]
    rows += [(1000, None, "en", "s", 0), (1001, "few words", None, None, 0), (1002, "one two three " * 40, "xx", "rare", 0), (1003, prose(rng, 90), "xx", "rare", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in judge_texts(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept == (i % 6 != 0) for i in range(900))
    assert [got[i].base_failed for i in (1000, 1001, 1002, 1003)] == [True, True, True, False]
    assert got[1003].kept and got[0].n_words >= 60
    assert judge_texts(docs.limit(0)).collect() == []


def test_columns_of_any_name_stay(spark):
    rows = [(1, "few words", "en", "s", "a", 2, True), (2, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _group string, given int, kept boolean")
    got = judge_texts(docs)
    assert got.columns[:5] == ["doc_id", "lang", "source", "_group", "given"] and got.columns.count("kept") == 1
    assert sorted((r.doc_id, r._group, r.given, r.kept) for r in got.collect()) == [(1, "a", 2, False), (2, None, None, False)]
