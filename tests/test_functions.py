"""Column functions and sequence operators on small rows built here.

The rows below are made up for the tests; they cover the odd cases the
landed data may or may not contain.
"""

import datetime as dt
import itertools
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockflow.functions.flags import parse_yes_flag
from dockflow.functions.keys import normalize_key, sentinel_to_double
from dockflow.functions.timecols import parse_event_time, poll_time, utc_date, utc_hour, utc_hour_of_day
from dockflow.operators.dedup import keep_greatest
from dockflow.operators.quality import counts_non_negative, parts_match_total
from dockflow.operators.sequences import exponential_smoothing, with_previous, with_run_id


def test_flag_values(spark):
    spellings = ["".join(p) for p in itertools.product("oO", "uU", "iI")]
    spaces = ["", "\n", "\u00a0\u2003", "\r \x0b"]
    rows = [(before + word + after, True) for word in spellings for before in spaces for after in spaces]
    rows += [(near, False) for near in ("o ui", "ouii", "ou", "oui.", "0ui", "\u200boui", "ouioui", "\n", None)]
    df = spark.createDataFrame(rows, "v string, want boolean")
    got = df.select("want", parse_yes_flag(F.col("v")).alias("got")).collect()
    assert all(r.got is r.want for r in got)


def test_report_times(spark):
    utc = dt.timezone.utc
    rows = [
        ("2025-05-27T12:00:00Z", dt.datetime(2025, 5, 27, 12, tzinfo=utc)),
        ("2025-05-27T12:00:00+00:00", dt.datetime(2025, 5, 27, 12, tzinfo=utc)),
        ("2025-05-27T12:00:00+02:00", dt.datetime(2025, 5, 27, 10, tzinfo=utc)),
        ("2025-05-27T12:00:00", None), ("2025-05-27T12:00:00+0200", None), ("2025-05-27T12:00:00+02", None),
        ("2025-05-27T12:00:00.5Z", None), ("2025-05-27 12:00:00Z", None), ("2025-02-30T12:00:00Z", None),
        ("", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r.u for r in df.select(F.unix_seconds(parse_event_time(F.col("t"))).alias("u")).collect()]
    assert got == [None if w is None else int(w.timestamp()) for _, w in rows]


def test_poll_times_and_calendar_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-29T00:30:00.123456",), ("2026-03-29T23:59:59",), ("bad",)], "s string")
        got = df.select(
            F.unix_micros(poll_time(F.col("s"))).alias("us"),
            F.unix_seconds(utc_hour(poll_time(F.col("s")))).alias("h"),
            utc_date(poll_time(F.col("s"))).cast("string").alias("d"),
            utc_hour_of_day(poll_time(F.col("s"))).alias("hod"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc).timestamp())
    assert got[0].us == (base + 1800) * 1_000_000 + 123456
    assert (got[0].h, got[0].d, got[0].hod) == (base, "2026-03-29", 0)
    assert (got[1].d, got[1].hod) == ("2026-03-29", 23)
    assert got[2].us is None


def test_keys_and_coordinates(spark):
    df = spark.createDataFrame([(" 12 ", "\\N"), ("\t12", " 1.5 "), (None, "48,8"), ("0012 ", ""), ("x", "NaN")],
                               "code string, c string")
    got = df.select(normalize_key(F.col("code")).alias("k"), sentinel_to_double(F.col("c")).alias("d")).collect()
    assert [r.k for r in got] == ["12", "\t12", None, "0012", "x"]
    assert got[0].d is None and got[1].d == 1.5 and got[2].d is None and got[3].d is None
    assert got[4].d != got[4].d


def test_count_rules_never_overflow(spark):
    rows = [(5, 1, 3, 2), (6, 1, 3, 2), (2, 1, None, 2), (0, 1, 2147483647, 1), (0, 0, 0, 0), (1, -1, 1, 0)]
    df = spark.createDataFrame(rows, "num_bikes_available int, num_docks_available int, mechanical int, ebike int")
    got = df.select((counts_non_negative() & parts_match_total()).alias("ok")).collect()
    assert [r.ok for r in got] == [True, False, False, False, True, False]


def test_keep_greatest_orders_every_column(spark):
    rows = [("a", 1, None, "x"), ("a", 1, 5, "y"), ("a", 1, 5, "z"), ("a", None, 9, "z"),
            (None, 2, 1, "q"), (None, 2, 1, "r")]
    df = spark.createDataFrame(rows, "k string, t int, v int, s string")
    got = {r.k: tuple(r) for r in keep_greatest(df.repartition(3), ["k"], ["t"]).collect()}
    assert got["a"] == ("a", 1, 5, "z") and got[None] == (None, 2, 1, "r")


def _sequence_rows(seed: int, stations: int = 4, polls: int = 400):
    # Made-up polls every 20 minutes with gaps; station "hub" is listed by
    # several shards per poll (distinct stamps at the same instant).
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 27, tzinfo=dt.timezone.utc)
    rows = []
    for s in range(stations):
        for p in range(polls):
            if rng.random() < 0.15:
                continue
            t = start + dt.timedelta(minutes=20 * p, seconds=rng.randint(0, 59))
            rows.append((f"s{s}", t.strftime("%Y-%m-%dT%H:%M:%S"), rng.choice([0, 0, 1, 2, 3])))
    for p in range(0, polls, 3):
        t = start + dt.timedelta(minutes=20 * p)
        for shard in range(5):
            rows.append(("hub", t.strftime("%Y-%m-%dT%H:%M:%S") + f".{shard:06d}", rng.choice([0, 1, 5])))
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "stationcode string, timestamp string, b int")
    return df.withColumn("poll_ts", poll_time(F.col("timestamp")))


def test_stitched_sequences_equal_whole_station_windows(spark):
    df = _frame(spark, _sequence_rows(1))
    w = Window.partitionBy("stationcode").orderBy("poll_ts", "timestamp")
    want_prev = df.withColumn("p", F.lag("b").over(w)).select("stationcode", "timestamp", "p")
    got_prev = with_previous(df, ["b"]).select("stationcode", "timestamp", F.col("prev_b").alias("p"))
    assert got_prev.exceptAll(want_prev).count() == 0 and want_prev.exceptAll(got_prev).count() == 0

    state = F.when(F.col("b") == 0, F.lit("empty"))
    runs = with_run_id(df, state).groupBy("stationcode", "run_id").agg(
        F.first("_state").alias("st"), F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"))
    brute = {}
    for code, stamp, b in sorted(_sequence_rows(1), key=lambda r: (r[0], r[1])):
        brute.setdefault(code, []).append(("empty" if b == 0 else None, stamp))
    want_runs = set()
    for code, seq in brute.items():
        i = 0
        while i < len(seq):
            j = i
            while j + 1 < len(seq) and seq[j + 1][0] == seq[i][0]:
                j += 1
            want_runs.add((code, seq[i][0], seq[i][1], j - i + 1))
            i = j + 1
    got_runs = {(r.stationcode, r.st, r.first, r.n) for r in runs.collect()}
    assert got_runs == want_runs


@pytest.mark.parametrize("block", [2, 512])
def test_stitched_smoothing_equals_recurrence(spark, block):
    rows = _sequence_rows(2, stations=2, polls=200)
    got = {(r.stationcode, r.timestamp): r.smoothed
           for r in exponential_smoothing(_frame(spark, rows), "b", 0.3, block=block).collect()}
    for code in {r[0] for r in rows}:
        s = None
        for _, stamp, b in sorted(r for r in rows if r[0] == code):
            s = b if s is None else 0.3 * b + 0.7 * s
            assert abs(got[(code, stamp)] - s) < 1e-9
