from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.chat_format import END, TEXT, TURN, format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
# All turns in this module are made up for the tests.


def round_trip(spark, rows):
    done = format_conversations(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA))
    return {r.conv_id: (r.formatted, r.back) for r in done.withColumn("back", read_back()).collect()}


def expected(rows):
    found = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def test_turns_and_learned_text_come_back(spark):
    rows = [
        (1, 2, "assistant", "B"), (1, 0, "system", "be kind"), (1, 1, "user", "<|end|> <\\|text|> <\\\\| <"),
        (1, 3, "assistant", "<|more|>C é🙂"), (1, 4, "user", None), (1, 4, "user", None), (1, None, None, "early"),
        (2, 0, "assistant", "</s>[INST] ok [/INST]"), (None, 0, "a|>b", "|x<"), (3, 0, "user", "\n"),
    ]
    got = round_trip(spark, rows)
    assert got.keys() == {1, 2, 3, None}
    for conv, turns in expected(rows).items():
        text, back = got[conv]
        assert [tuple(t) for t in back.turns] == turns
        assert back.loss_text == "".join(t for role, t in turns if role == "assistant")
        merged = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert text.count(TURN) == text.count(TEXT) == text.count(END) == merged


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|"]), st.text(alphabet="<|\\turnmoe>é ", max_size=12)), min_size=40, max_size=60))
def test_any_text_comes_back(spark, turns):
    rows = [(i // 4, i, role, text) for i, (role, text) in enumerate(turns)]
    got = round_trip(spark, rows)
    for conv, want in expected(rows).items():
        assert [tuple(t) for t in got[conv][1].turns] == want


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversations_and_texts(spark):
    long = "<|more|> é " * 100_000
    rows = [(1, i, "assistant" if i % 3 else "user", f"{i}<|") for i in range(3000)] + [(2, 0, "user", long), (2, 1, "assistant", long)]
    got = round_trip(spark, rows)
    for conv, turns in expected(rows).items():
        assert [tuple(t) for t in got[conv][1].turns] == turns
        assert got[conv][1].loss_text == "".join(text for role, text in turns if role == "assistant")


def test_reading_back_needs_no_python(spark):
    done = format_conversations(spark.createDataFrame([(1, 0, "user", "a", None)], SCHEMA)).select(read_back())
    assert "Python" not in done._jdf.queryExecution().executedPlan().toString()
