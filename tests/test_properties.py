"""Property tests on rows generated by hypothesis (made up for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockflow.operators.dedup import keep_greatest

ROW = st.tuples(
    st.sampled_from(["a", "b", " a", None]),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.sampled_from(["x", "y", "É", ""])),
)


def brute_force(rows):
    def order(r):
        # Greatest first: nulls lowest, then value order, column by column.
        return tuple((v is not None, v if v is not None else 0) for v in r[1:])

    best = {}
    for r in rows:
        if r[0] not in best or order(r) > order(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_survivor_is_the_greatest_row_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t int, v int, s string").repartition(parts)
    got = sorted((tuple(r) for r in keep_greatest(df, ["k"], ["t"]).collect()), key=repr)
    assert got == brute_force(rows)
