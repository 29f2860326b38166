import itertools
import random

import numpy as np
import pyarrow as pa

from dockflow.llm.line_quality import LineField, N_MEASURES, _lines_each, fit, line_measures, score_documents, train


def prose(rng, bad):
    lines = []
    for _ in range(rng.randrange(1, 6)):
        words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(8, 25))]
        if bad:
            words = [w.upper() + "!!" for w in words] if bad == 1 else [w for w in words for _ in range(6)]
        lines.append(" ".join(words))
    return "\n".join(["Shared first line here.", *lines])


def test_marginals_equal_sums_over_all_labelings():
    rng = np.random.default_rng(2)
    field = LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    bounds = np.array([0, 4, 5, 8])
    x = rng.normal(size=(8, 3))
    good, joint = field.marginals(x, bounds)
    want, pairs = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(bounds[:-1], bounds[1:]):
        weights = {}
        for y in itertools.product((0, 1), repeat=b - a):
            total = sum(x[a + i] @ field.weights for i in range(b - a) if y[i])
            weights[y] = np.exp(total + sum(field.pairs[p, q] for p, q in zip(y, y[1:])))
        for y, w in weights.items():
            share = w / sum(weights.values())
            want[a:b] += np.array(y) * share
            for p, q in zip(y, y[1:]):
                pairs[p, q] += share
    assert np.allclose(good, want) and np.allclose(joint, pairs)


def test_unseen_documents_are_told_apart(spark):
    rng = random.Random(8)
    bad = [i % 5 if i % 5 < 3 and i % 5 else 0 for i in range(400)]
    rows = [(i, prose(rng, b), i) for i, b in enumerate(bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = [(i, int(not b), 0) for i, b in enumerate(bad) if i < 200] + [(None, 1, 0), (3, None, 0), (999, 1, 0)]
    field = train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {r.doc_id: r.score for r in score_documents(docs, field).collect()}
    assert len(got) == 400
    assert np.mean([(got[i] >= 0.3) == (not bad[i]) for i in range(200, 400)]) > 0.97


def test_long_documents_do_not_end_the_sample(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, i % 2) + ("\n" + prose(rng, i % 2)) * (300 if i < 2 else 0)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    for known in (labels, labels.where("doc_id < 2")):  # all labels, and those of documents over the bound alone
        field = train(docs, known, max_lines=400)
        got = {r.doc_id: r.score for r in score_documents(docs, field).collect()}
        assert np.mean([(got[i] >= 0.5) == (i % 2 == 0) for i in range(60)]) > 0.9
        again = train(docs.repartition(7), known, max_lines=400)
        assert (again.weights == field.weights).all()


def test_lines_are_shared_out_up_to_the_bound():
    assert _lines_each([(3, 2), (50, 1), (900, 2)], 2000) == 2000
    assert _lines_each([(3, 2), (50, 1), (900, 2)], 1000) == 472
    assert _lines_each([(900, 2), (50, 1), (3, 2)], 100) == 31
    assert _lines_each([(7, 30)], 20) == 1 and _lines_each([], 20) == 20


def test_odd_texts_get_a_score(spark):
    rows = [(1, None), (2, ""), (3, " \n\n\t"), (4, "x" * 300_000), (5, "a\n" * 5000), (None, "é\nb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = score_documents(docs, field).collect()
    assert len(got) == 6 and all(r.score == 0.5 for r in got)
    assert score_documents(docs.limit(0), field).collect() == []


def test_measures_keep_text_bounds():
    lines = next(line_measures(pa.array(["a b\n\nc", None, "WORD WORD word\n", ""])))
    assert lines.bounds.tolist() == [0, 2, 3, 4, 5]
    assert lines.measures.shape == (5, N_MEASURES) and lines.measures[:, -1].tolist() == [0, 0, 1, 0, 1]
    assert fit(lines, np.array([1, 1, 0, 0, 0]), rounds=3).weights.shape == (3 * N_MEASURES + 1,)
