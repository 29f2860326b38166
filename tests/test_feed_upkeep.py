import datetime as dt
import json
import os
from collections import defaultdict

import pytest

import sequential_scan as ref
from clean_rules import stamp
from dockflow.functions.feed_text import intact_part
from dockflow.plans import feed_upkeep
from dockflow.schemas import AVAILABILITY_COLUMNS, FEED_PAGES
from dockflow.session import work_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def page(i, offset, body, status=200, at="2026-01-01T00:00:00", feed="availability"):
    """A feed page made up for the test, of a poll with two records a page."""
    return (i, feed, f"http://a/{feed}", at, offset, 2, status, dt.datetime(2026, 1, 1, 0, i), body)


def test_intact_part_ends_at_the_first_error():
    whole = '{"total_count": 3, "results": [{"a": "]}"}, 5, {"b": [1]}]}'
    results = ['{"a": "]}"}', "5", '{"b": [1]}']
    for cut in range(len(whole) + 1):
        complete = [r for r in results if whole.index(r) + len(r) <= cut]
        # A number that ends with the text may have gone on; it is no record in any case.
        assert [r for r in intact_part(whole[:cut])[1] if r != "5"] == [r for r in complete if r != "5"]
    assert intact_part(whole) == (3, results)
    assert intact_part('{"results": [{"a": 1} {"a": 2}]}')[1] == ['{"a": 1}']
    assert intact_part('{"results": [{"a": 1}, {"a": NaN}, {"a": 2}]}')[1] == ['{"a": 1}']
    assert intact_part('{"results": []}') == (None, [])
    assert intact_part('{"results": [], "total_count": 7}') == (7, [])
    for nothing in (None, "", "Bad gateway", "[1]", "{", '{"results": {"a": 1}}', '{1: 2, "results": [{}]}'):
        assert intact_part(nothing) == (None, [])


def whole_number(value):
    """An int from any notation, else None."""
    if isinstance(value, str):
        value = int(value) if value.isascii() and value.removeprefix("-").isdigit() else None
    elif isinstance(value, float):
        value = int(value) if value.is_integer() else None
    return ref.as_int(value)


def test_salvage_equals_a_sequential_computation(spark, data):
    pages = ref.load_pages(f"{data}/shard_pages.parquet")
    failed = ref.ingest(pages, "availability")[1]
    counts = {name for name in ref.INTEGER_FIELDS["availability"]}
    want, n_recovered = [], defaultdict(int)
    for key, poll in ref.polls(pages).items():
        chosen = {}
        for p in sorted(poll, key=lambda p: (p["landed_at"], p["page_id"])):
            if p["http_status"] == 200 and p["feed_offset"] % p["page_limit"] == 0:
                chosen[p["feed_offset"]] = p
        for p in chosen.values() if key in failed else []:
            for i, text in enumerate(intact_part(p["body"])[1]):
                record = json.loads(text)
                if isinstance(record, dict):
                    mended = {k: whole_number(v) if k in counts else v for k, v in record.items()}
                    want.append((p["page_id"], i, key[1], *ref.map_record("availability", mended, key[2])))
                    n_recovered[key] += 1
    out = work_path(spark, "salvage")
    got = feed_upkeep.salvage_failed_polls(spark, data, out)
    assert got.columns == ["page_id", "record_index", "endpoint", *AVAILABILITY_COLUMNS]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr) and want
    report = spark.read.parquet(f"{out}/polls").collect()
    assert {("availability", r.endpoint, r.batch_stamp): (r.reason, r.n_recovered) for r in report} == {
        key: (reason, n_recovered[key]) for key, reason in failed.items()
    }


def test_salvage_reads_counts_in_any_notation(spark):
    written = {"12": 12, "12.0": 12, "1.2e1": 12, '"12"': 12, '"-3"': -3, "12.5": None, '"12.0"': None, '" 12"': None, '"12\\n"': None,
               '"١"': None, "true": None, "null": None, "[1]": None, "3000000000": None, "3e9": None, '"99999999999"': None, "-0.0": 0}
    records = [f'{{"stationcode": "{i}", "capacity": {text}}}' for i, text in enumerate(written)]
    cut = '{"total_count": 40, "results": [' + ", ".join(records) + ', {"stationcode"'
    pages = spark.createDataFrame([
        page(1, 0, cut), page(2, 4, '{"results": ["x", {"stationcode": "after a gap"}]}'), page(3, 6, None),
        page(4, 0, '{"results": [{"stationcode": "good"}]}', at="2026-01-01T00:20:00"), page(5, 0, "down", 500, "2026-01-01T00:40:00"),
    ], FEED_PAGES)
    rows, report = feed_upkeep.salvage_polls(pages)
    got = {(r.page_id, r.record_index): (r.stationcode, r.capacity) for r in rows.collect()}
    assert got == {(2, 1): ("after a gap", None), **{(1, i): (str(i), n) for i, n in enumerate(written.values())}}
    assert sorted(map(tuple, report.collect())) == [
        ("http://a/availability", "2026-01-01T00:00:00", "unreadable_page", 18, 22),
        ("http://a/availability", "2026-01-01T00:40:00", "missing_page", 0, None),
    ]


def json_type(value):
    if isinstance(value, bool):
        return "boolean"
    return {int: "integer", float: "number", str: "string", dict: "object", list: "list"}.get(type(value), "null")


def test_field_drift_equals_a_sequential_computation(spark, data):
    counts, totals = defaultdict(int), defaultdict(int)
    for p in ref.load_pages(f"{data}/feed_pages.parquet") + ref.load_pages(f"{data}/shard_pages.parquet"):
        body, ok = ref._json(p["body"])
        if p["http_status"] != 200 or not ok or not stamp(p["batch_stamp"]) or not isinstance(body, dict):
            continue
        day = p["feed"], stamp(p["batch_stamp"]).date()
        for record in body.get("results") or []:
            if isinstance(record, dict):
                totals[day] += 1
                geo = record.get("coordonnees_geo")
                inner = {f"coordonnees_geo.{k}": v for k, v in geo.items()} if isinstance(geo, dict) else {}
                for field, value in {**record, **inner}.items():
                    counts[(*day, field, json_type(value))] += 1
    want = []
    for feed, day in totals:
        before = max((d for f, d in totals if f == feed and d < day), default=None)
        for field, kind in {k[2:] for k in counts if k[:2] in ((feed, day), (feed, before))}:
            n = counts.get((feed, day, field, kind), 0)
            prev = before and counts.get((feed, before, field, kind), 0) / totals[feed, before]
            want.append((feed, day, field, kind, n, n / totals[feed, day], prev))
    got = feed_upkeep.feed_field_drift(spark, data)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr) and want


def test_field_drift_shows_fields_that_come_and_go(spark):
    pages = spark.createDataFrame([
        page(1, 0, '{"results": [{"a": 1, "b.c": null, "b": {"c": null, "d": {"e": [{}]}}}, 7]}'),
        page(2, 0, '{"results": [{"a": 1.0}, {"a": 2}]}', at="2026-01-03T00:00:00"),
        page(3, 0, '{"results": [{"a": 1}', at="2026-01-03T00:00:00"), page(4, 0, '{"results": [{"z": 1}]}', at="soon"),
    ], FEED_PAGES)
    first, later = dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    got = {(r.day, r.field, r.json_type): (r.n_records, r.share, r.prev_share) for r in feed_upkeep.field_drift(pages).collect()}
    once = {("a", "integer"), ("b", "object"), ("b.c", "null"), ("b.d", "object"), ("b.d.e", "list")}
    assert got == {
        **{(first, *f): (1, 1.0, None) for f in once}, **{(later, *f): (0, 0.0, 1.0) for f in once},
        (later, "a", "integer"): (1, 0.5, 1.0), (later, "a", "number"): (1, 0.5, 0.0),
    }
    assert feed_upkeep.field_drift(pages.limit(0)).collect() == []
