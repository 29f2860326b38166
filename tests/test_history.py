import glob
import os

import pytest
from pyspark.sql import functions as F

import sequential_scan as ref
from dockflow.plans import cycle
from dockflow.plans.cleaning import dedup_snapshots
from dockflow.schemas import AVAILABILITY_RAW
from dockflow.session import work_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_full_refresh_cycle_loads_every_good_cycle_once(spark, data):
    out = work_path(spark, "refresh")
    first = cycle.full_refresh_cycle(spark, data, out_dir=out).count()
    again = cycle.full_refresh_cycle(spark, data, out_dir=out)
    assert first == again.count() > 0
    report = {r.cycle: r.failure for r in spark.read.parquet(f"{out}/cycles").collect()}
    stamps = {r[0] for r in again.select(
        F.date_format(F.col("aggregation_timestamp"), "yyyy-MM-dd'T'HH:mm:ss")).distinct().collect()}
    good = {c[:19] for c, f in report.items() if f is None}
    assert stamps == good
    pages = ref.load_pages(f"{data}/feed_pages.parquet")
    _, avail_failed = ref.ingest(pages, "availability")
    for (feed, _, stamp), _reason in avail_failed.items():
        assert report[stamp] is not None


def test_snapshots_of_a_period_are_moved_once_for_deduplication_and_join(spark):
    """Made-up snapshots: the newest report of each poll stays, and a join on period and station moves only its other side."""
    rows = spark.createDataFrame(
        [("a", 1, "10:00", "p"), ("a", 2, "10:00", "p"), ("a", 3, "10:20", "p"), (None, 4, "10:20", None), (None, 5, "10:20", None)],
        "stationcode string, num_bikes_available int, timestamp string, period string",
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in AVAILABILITY_RAW if f.name not in rows.columns]
    event = F.timestamp_seconds("num_bikes_available").alias("event_ts")
    newest = dedup_snapshots(rows.select("*", *missing, event), "period")
    details = spark.createDataFrame([("a", "p", 7)], "stationcode string, period string, capacity_then int")
    joined = newest.join(details.hint("merge"), ["period", "stationcode"], "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    got = {(r.stationcode, r.timestamp, r.num_bikes_available, r.capacity_then) for r in joined.collect()}
    assert got == {("a", "10:00", 2, 7), ("a", "10:20", 3, 7), (None, "10:20", 5, None)}
