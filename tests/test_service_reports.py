import datetime as dt
import math
import os
import random
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import duckdb
import pytest

from clean_rules import UTC, clean_availability, clean_stations, greatest, stamp
from dockflow.functions.timecols import poll_time
from dockflow.plans import service_reports, station_codes
from dockflow.schemas import AVAILABILITY_RAW, STATIONS_RAW
from support import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job", ["station_capacity_utilisation", "missed_rentals_estimate"])
def test_reports_match_sql(spark, data, job):
    assert assert_same(getattr(service_reports, job)(spark, data), duck(data), getattr(service_reports, f"{job.upper()}_SQL")) > 0


def clean_rows(data):
    """Clean availability as dicts, one row per station and poll."""
    groups = defaultdict(list)
    for row in clean_availability(duckdb.sql(f"SELECT * FROM '{data}/availability_raw.parquet'").fetchall()):
        groups[row[0], row[-1]].append(row)
    names = ["stationcode", "event_ts", *AVAILABILITY_RAW.names[1:]]
    return [dict(zip(names, greatest(rows))) for (code, _), rows in groups.items() if code is not None]


def close(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(map(tuple, got), key=repr), sorted(want, key=repr)):
        assert all(math.isclose(a, b) if isinstance(b, float) else a == b for a, b in zip(g, w)), (g, w)


def service_level(rows, step=dt.timedelta(minutes=1)):
    """Count each minute on its own. Polls are whole minutes apart but for a few, which the caller leaves out."""
    stations, found = defaultdict(list), defaultdict(Counter)
    for r in rows:
        stations[r["stationcode"]].append(r)
    for code, history in stations.items():
        history.sort(key=lambda r: (stamp(r["timestamp"]), r["timestamp"]))
        for r, after in zip(history, history[1:]):
            on = r["is_installed"] and r["is_renting"] and r["is_returning"]
            state = "out" if not on else "empty" if not r["num_bikes_available"] else "full" if not r["num_docks_available"] else "usable"
            at, end = stamp(r["timestamp"]), stamp(after["timestamp"])
            end = min(end, at + dt.timedelta(hours=1))
            while at < end:
                day = at.astimezone(ZoneInfo("Europe/Paris")).date()
                after_midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), ZoneInfo("Europe/Paris")).astimezone(UTC)
                stop = min(end, after_midnight, at + step)
                found[r["arrondissement"], day][state] += (stop - at).total_seconds() / 60
                found[r["arrondissement"], day]["codes", code] = 1
                at = stop
    for (district, day), n in found.items():
        known = n["out"] + n["empty"] + n["full"] + n["usable"]
        codes = sum(isinstance(k, tuple) for k in n)
        yield (district, day, codes, known, float(n["out"]), float(n["empty"]), float(n["full"]), n["usable"] / known)


def test_service_level_equals_counting_minutes(spark, data):
    got = service_reports.service_level_by_district_day(spark, data)
    close(got.collect(), list(service_level(clean_rows(data), dt.timedelta(hours=1))))


def test_days_with_a_clock_change_have_23_and_25_hours(spark):
    """One made-up station that reports every 20 minutes around both changes."""
    rows = []
    for first in (dt.datetime(2026, 3, 28), dt.datetime(2026, 10, 24)):
        rows += [("1", "1", 3, 3, 3, 0, True, True, True, None, None, None, "x", 6, (first + dt.timedelta(minutes=20 * i)).isoformat())
                 for i in range(3 * 72)]
    table = spark.createDataFrame(rows, AVAILABILITY_RAW)
    got = service_reports.service_level(table.withColumn("poll_ts", poll_time(table["timestamp"]))).collect()
    hours = {r.day.isoformat(): r.known_minutes / 60 for r in got}
    assert hours["2026-03-29"] == 23 and hours["2026-10-25"] == 25
    assert all(r.usable_share == 1 for r in got)


def moves(rows):
    """Match bike by bike."""
    found = Counter()
    groups = defaultdict(lambda: ([], []))
    for r in rows:
        capacity, bikes, docks = r["capacity"], r["num_bikes_available"], r["num_docks_available"]
        if (capacity or 0) > 0 and r["is_installed"] and r["is_renting"] and r["is_returning"]:
            half = -(-capacity // 2)
            give, need = groups[r["timestamp"], r["arrondissement"]]
            if docks * 10 < capacity and bikes > half:
                give.append((half - bikes, r["stationcode"]))
            elif bikes * 10 < capacity:
                need.append((bikes - half, r["stationcode"]))
    for group, sides in groups.items():
        give, need = ([code for n, code in sorted(side) for _ in range(-n)] for side in sides)
        found.update((*group, a, b) for a, b in zip(give, need))
    return [(*key, n) for key, n in found.items()]


def test_moves_equal_matching_single_bikes(spark, data):
    want = moves(clean_rows(data))
    close(service_reports.rebalancing_moves(spark, data).collect(), want)


def test_many_stations_with_equal_amounts_are_matched(spark):
    rng = random.Random(5)
    rows = [(g, f"{i:03}", rng.choice([-4, -2, -1, 1, 2, 2, 3])) for g in range(5) for i in range(60)]
    got = service_reports.match_moves(spark.createDataFrame(rows, "g int, stationcode string, n_bikes long"), ["g"]).collect()
    want = Counter()
    for g in range(5):
        give, need = ([c for n, c in sorted((-abs(n), c) for h, c, n in rows if h == g and (n > 0) == side) for _ in range(-n)]
                      for side in (True, False))
        want.update((g, a, b) for a, b in zip(give, need))
    close(got, [(*k, n) for k, n in want.items()])


SPACE = "[\\s\u0085]"  # as a regular expression; Python's \\s also takes in four separators that the data lack


def distance(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))


def repaired(raw, stations):
    groups = defaultdict(list)
    for row in clean_stations(stations):
        groups[row[0]].append(row)
    bare = lambda code: re.sub(f"^{SPACE}+|{SPACE}+\\Z", "", code)
    placed = lambda p: None not in p and all(map(math.isfinite, p)) and p != (0, 0)
    known = {c: greatest(rows) for c, rows in groups.items() if c and bare(c) == c}
    places = {c: (r[5], r[4]) for c, r in known.items() if placed((r[5], r[4]))}
    cache = {}
    for code, *rest in raw:
        at = (rest[9], rest[8])
        trimmed = code and code.strip(" ")
        if trimmed in known:
            yield (trimmed, *rest, "given")
        elif code and bare(code) in known:
            yield (bare(code), *rest, "trimmed")
        else:
            if not (code and bare(code)) and placed(at) and at not in cache:
                cache[at] = min(((distance(at, p), c) for c, p in places.items()), default=(99, None))
            if not (code and bare(code)) and placed(at) and cache[at][0] <= 20:
                yield (cache[at][1], *rest, "position")
            else:
                yield (trimmed, *rest, "unknown")


def test_repaired_codes_equal_an_all_pairs_search(spark, data):
    raw, stations = (duckdb.sql(f"SELECT * FROM '{data}/{t}.parquet'").fetchall() for t in ("availability_raw", "stations_raw"))
    got = [tuple(r) for r in station_codes.repair_station_codes(spark, data).collect()]
    assert Counter(map(repr, got)) == Counter(map(repr, repaired(raw, stations)))


def test_each_repair_rule_on_made_up_rows(spark):
    stations = [("A", "a", 1, 2.0, 48.0, None, "2026-01-01T00:00:00"), ("B", "b", 1, 2.0, 48.0001, None, "2026-01-01T00:00:00")]
    cases = {
        " A ": "given", " A\t": "trimmed", "a": "unknown", None: "position", "  ": "position", " x ": "unknown",
    }
    rows = [(code, None, 1, 1, 1, 0, True, True, True, 2.0, 48.00008, None, None, 1, "t") for code in cases]
    rows.append((None, None, 1, 1, 1, 0, True, True, True, 0.0, 0.0, None, None, 1, "t"))
    got = station_codes.repair_codes(spark.createDataFrame(rows, AVAILABILITY_RAW), spark.createDataFrame(stations, STATIONS_RAW))
    want = [("A", "given"), ("A", "trimmed"), ("a", "unknown"), ("B", "position"), ("B", "position"), ("x", "unknown"), (None, "unknown")]
    assert sorted(((r.stationcode, r.code_source) for r in got.collect()), key=repr) == sorted(want, key=repr)
