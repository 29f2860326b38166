import datetime as dt
import json
import os
from collections import defaultdict

import pytest

import sequential_scan as ref
from clean_rules import UTC, clean_availability, clean_stations, enriched, greatest, slot, stamp
from dockflow.plans import cycle, network
from dockflow.schemas import AVAILABILITY_COLUMNS, FEED_PAGES
from dockflow.session import work_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def usable(pages, feed):
    """Rows of each usable poll, by endpoint and batch stamp."""
    found = {}
    for (f, endpoint, at), poll in ref.polls(pages).items():
        if f == feed:
            rows, failures = ref.ingest(poll, feed)
            if not failures:
                found[endpoint, at] = rows
    return found


def newest_in_cycle(polls):
    best = defaultdict(dict)
    for endpoint, at in sorted(polls, key=lambda p: (str(stamp(p[1])), p[1])):
        if slot(at):
            best[slot(at)][endpoint] = polls[endpoint, at]
    return best


def as_utc(row):
    return tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in row)


def same(got, want):
    assert len(got) == len(want)
    assert sorted(map(as_utc, got), key=repr) == sorted(want, key=repr)


def test_network_snapshots_equal_a_sequential_computation(spark, data):
    pages = ref.load_pages(f"{data}/shard_pages.parquet")
    stations = newest_in_cycle(usable(pages, "stations"))
    endpoints = {p["endpoint"] for p in pages if p["feed"] == "availability"}
    want = []
    for at, polls in newest_in_cycle(usable(pages, "availability")).items():
        found, shards, listed = defaultdict(list), defaultdict(set), defaultdict(list)
        for endpoint, rows in polls.items():
            for row in clean_availability(rows):
                if row[0] is not None:
                    found[row[0]].append(row)
                    shards[row[0]].add(endpoint)
        for row in clean_stations([r for rows in stations.get(at, {}).values() for r in rows]):
            listed[row[0]].append(row)
        for code, rows in found.items():
            station = greatest(listed[code]) if code in listed else None
            want.append((at, *enriched(greatest(rows), station), len(shards[code]), len(endpoints) - len(polls)))
    out = work_path(spark, "network")
    got = network.network_snapshot_by_cycle(spark, data, out)
    assert got.columns[-2:] == ["n_shards", "shards_missing"]
    same(got.collect(), want)
    assert network.network_snapshot_by_cycle(spark, data, out).count() == len(want)
    failed = {(r.feed, r.endpoint, r.batch_stamp): r.reason for r in spark.read.parquet(f"{out}/failed_polls").collect()}
    assert failed == {**ref.ingest(pages, "availability")[1], **ref.ingest(pages, "stations")[1]}


@pytest.mark.parametrize("n_runs", [1, 4])
def test_live_table_holds_each_endpoints_newest_poll(spark, data, n_runs):
    pages = ref.load_pages(f"{data}/shard_pages.parquet")
    newest = {}
    for endpoint, at in sorted(usable(pages, "availability"), key=lambda p: (str(stamp(p[1])), p[1])):
        if stamp(at):
            newest[endpoint] = at
    polls = usable(pages, "availability")
    want = [(endpoint, *row) for endpoint, at in newest.items() for row in polls[endpoint, at]]
    if n_runs == 1:
        got = network.live_availability_snapshot(spark, data)
        assert got.columns == ["endpoint", *AVAILABILITY_COLUMNS]
    else:
        table = network.live_table(spark, work_path(spark, "live"))
        landed = network.read_shard_pages(spark, data)
        stamps = sorted({p["batch_stamp"] for p in pages if stamp(p["batch_stamp"])}, key=lambda s: (stamp(s), s))
        runs = [stamps[i * len(stamps) // n_runs : (i + 1) * len(stamps) // n_runs] for i in range(n_runs)]
        for run in [*runs, runs[-1], runs[0]]:  # the newest polls again, then the oldest
            network.take_in_polls(table, landed.where(landed.batch_stamp.isin(run)))
        got = network.live_rows(table)
    same(got.collect(), want)


def test_completeness_counts_slots(spark, data):
    pages = ref.load_pages(f"{data}/shard_pages.parquet")
    first, last = (f(slot(p["batch_stamp"]) for p in pages if slot(p["batch_stamp"])) for f in (min, max))
    slots = [first + i * dt.timedelta(minutes=20) for i in range(int((last - first).total_seconds()) // 1200 + 1)]
    landed, good = defaultdict(set), defaultdict(set)
    for p in pages:
        if p["http_status"] == 200:
            landed[p["feed"], p["endpoint"]].add(slot(p["batch_stamp"]))
    for feed in ("availability", "stations"):
        for endpoint, at in usable(pages, feed):
            good[feed, endpoint].add(slot(at))
    want = []
    for feed, endpoint in {(p["feed"], p["endpoint"]) for p in pages}:
        for day in sorted({s.date() for s in slots}):
            expected = [s for s in slots if s.date() == day]
            n, m = (len([s for s in expected if s in found[feed, endpoint]]) for found in (landed, good))
            want.append((feed, endpoint, day, len(expected), n, m, m / len(expected)))
    same(network.poll_completeness_by_shard(spark, data).collect(), want)


def page(i, feed, shard, at, records, status=200):
    """A feed page made up for the test."""
    when = dt.datetime(2026, 1, 1, 0, i)
    return (i, feed, f"http://{shard}/{feed}", at, 0, 100, status, when, json.dumps({"results": records}))


def bike(code, n):
    return {"stationcode": code, "numbikesavailable": n, "numdocksavailable": 1, "mechanical": n, "ebike": 0}


def station(code, name):
    return {"stationcode": code, "name": name, "coordonnees_geo": {"lon": 2.0, "lat": 48.0}}


def test_cycles_of_shards_with_one_stamp_stay_apart(spark):
    at, later = "2026-01-01T00:00:00", "2026-01-01T00:05:00"
    pages = spark.createDataFrame([
        page(1, "availability", "a", at, [bike("1", 3)]), page(2, "availability", "b", at, [bike("1", 4)]),
        page(3, "stations", "a", at, [station("1", "old")]), page(4, "stations", "a", later, [station("1", "new")]),
        page(5, "stations", "b", at, [station("1", "other")]),
        page(6, "stations", "b", later, [{**station("1", "bad"), "capacity": "x"}]),
    ], FEED_PAGES)
    rows, cycles = cycle.cycle_enriched(pages)
    assert sorted((r.endpoint[7], r.num_bikes_available, r.name) for r in rows.collect()) == [("a", 3, "new"), ("b", 4, "other")]
    assert [r.failure for r in cycles.collect()] == [None, None]


def test_cycles_equal_a_sequential_computation(spark, data):
    for table in ("feed_pages", "shard_pages"):
        pages = ref.load_pages(f"{data}/{table}.parquet")
        stations = defaultdict(dict)
        for (endpoint, at), rows in sorted(usable(pages, "stations").items(), key=lambda p: (str(stamp(p[0][1])), p[0][1])):
            stations[endpoint.replace("/stations", "")][slot(at)] = rows
        want = []
        for (endpoint, at), rows in usable(pages, "availability").items():
            own = stations[endpoint.replace("/availability", "")].get(slot(at))
            if own is None or not slot(at):
                continue
            found, listed = defaultdict(list), defaultdict(list)
            for row in clean_availability(rows):
                found[row[0]].append(row)
            for row in clean_stations(own):
                listed[row[0]].append(row)
            for code, facts in found.items():
                detail = greatest(listed[code]) if code is not None and code in listed else None
                want.append((*enriched(greatest(facts), detail), stamp(at), endpoint, at))
        got, _ = cycle.cycle_enriched(spark.read.schema(FEED_PAGES).parquet(f"{data}/{table}.parquet"))
        same(got.collect(), want)
