"""The live paged source, served offline from page files built by the test."""

import json
import os
import tempfile

import pytest

from dockflow.plans.ingest_live import ingest_availability
from dockflow.sources.paged import PagedFeedDataSource


def write_feed(records: int, limit: int = 100) -> str:
    folder = tempfile.mkdtemp(prefix="feed-")
    # A real feed answers any offset past its end with an empty page.
    pages = max(1, -(-records // limit)) + 8
    for p in range(pages):
        start = p * limit
        chunk = [
            {"stationcode": str(1000 + i), "name": f"Station {i}", "numbikesavailable": i % 7,
             "numdocksavailable": 3, "mechanical": i % 7, "ebike": 0, "is_installed": "OUI",
             "is_renting": " oui ", "is_returning": "NON",
             "coordonnees_geo": {"lon": 2.0 + i / 1000, "lat": 48.0}, "duedate": "2025-05-27T12:00:00Z",
             "nom_arrondissement_communes": "Zone", "capacity": 10}
            for i in range(start, min(records, start + limit))
        ]
        with open(os.path.join(folder, f"page-{start}.json"), "w") as f:
            json.dump({"total_count": records, "results": chunk}, f)
    return folder


def read_pages(spark, folder, **options):
    spark.dataSource.register(PagedFeedDataSource)
    reader = spark.read.format("paged_feed").option("url", "file://" + folder).option(
        "template", "{url}/page-{offset}.json")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


@pytest.mark.parametrize("records,partitions", [(110, 1), (120, 3), (200, 1), (200, 4), (0, 2), (57, 5)])
def test_strided_scan_equals_sequential_scan(spark, records, partitions):
    folder = write_feed(records)
    pages = read_pages(spark, folder, partitions=partitions).collect()
    total = 0
    for p in pages:
        total += len(json.loads(p.body)["results"])
    assert total == records
    assert len({p.feed_offset for p in pages}) == len(pages)


def test_known_total_splits_page_ranges(spark):
    folder = write_feed(450)
    pages = read_pages(spark, folder, partitions=3, total=450).collect()
    assert sorted(p.feed_offset for p in pages) == [0, 100, 200, 300, 400]


def test_missing_page_raises(spark):
    folder = write_feed(150)
    os.remove(os.path.join(folder, "page-100.json"))
    with pytest.raises(Exception):
        read_pages(spark, folder, retries=0).collect()


def test_live_ingest_types_records(spark):
    folder = write_feed(130)
    out = tempfile.mkdtemp(prefix="ingest-")
    rows = ingest_availability(spark, "file://" + folder, out, batch_stamp="2025-05-28T12:00:00",
                               template="{url}/page-{offset}.json", partitions=2).collect()
    assert len(rows) == 130
    r = next(x for x in rows if x.stationcode == "1005")
    assert (r.is_installed, r.is_renting, r.is_returning) == (True, True, False)
    assert r.lat == 48.0 and r.timestamp == "2025-05-28T12:00:00"


def test_command_line_runs_ingest_and_enrich(spark, data_root):
    from dockflow import cli

    landed = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-")
    assert cli.main(["ingest", "--feed", "stations", "--pages", f"{landed}/feed_pages.parquet",
                     "--out", f"{out}/raw_stations"]) == 0
    assert cli.main(["enrich", "--landed", landed, "--out", f"{out}/enriched",
                     "--run-ts", "2026-04-01T00:00:00"]) == 0
    assert cli.main(["load-history", "--enriched", f"{out}/enriched/data", "--history", f"{out}/history"]) == 0
    assert spark.read.parquet(f"{out}/history").count() == spark.read.parquet(f"{out}/enriched/data").count()


def test_scan_ends_only_with_a_short_page(spark):
    full = read_pages(spark, write_feed(250), partitions=2, total=200).collect()
    assert sorted(p.feed_offset for p in full) == [0, 100, 200]
