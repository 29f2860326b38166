import os

import pyarrow.parquet as pq
import pytest

from dockflow.plans import cleaning
from dockflow.schemas import AVAILABILITY_RAW, STATIONS_RAW
from dockflow.session import work_path
from dockflow.streaming import batch_streams as b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_snapshots_stream_keeps_every_row_once_across_restart(spark, data):
    base = work_path(spark, "snap")
    for _ in range(2):
        b.run(b.stream_snapshots_job(spark, data, f"{base}/sink", f"{base}/cp"))
    got = spark.read.schema(AVAILABILITY_RAW).parquet(f"{base}/sink")
    raw = spark.read.parquet(f"{data}/availability_raw.parquet")
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0


def test_clean_dedup_stream_has_batch_keys(spark, data):
    base = work_path(spark, "dedup")
    for _ in range(2):
        b.run(b.stream_clean_dedup_job(spark, data, f"{base}/sink", f"{base}/cp"))
    got = spark.read.parquet(f"{base}/sink")
    batch = cleaning.clean_availability_frame(spark.read.parquet(f"{data}/availability_raw.parquet"))
    keys = ["stationcode", "timestamp"]
    assert got.count() == batch.count()
    assert got.select(*keys).exceptAll(batch.select(*keys)).count() == 0


def test_feed_page_stream_equals_batch_ingest(spark, data):
    import sequential_scan as ref
    from test_feed import bag

    from dockflow.streaming import feed_streams

    want, _ = ref.ingest(ref.load_pages(f"{data}/feed_pages.parquet"), "availability")
    got = feed_streams.stream_feed_pages(spark, data).collect()
    assert bag(got) == bag(want)


def land_polls(spark, folder, number, polls):
    """Land a file of made-up polls: station, time on 1 May and whether it rents."""
    rows = [(code, code, 1, 1, 1, 0, True, rents, True, None, None, None, None, 2, f"2025-05-01T{at}:00")
            for code, at, rents in polls]
    folder.mkdir(exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, AVAILABILITY_RAW).toArrow(), folder / f"availability_raw_{number}.parquet")


def test_restart_with_a_new_file_of_old_rows_adds_none(spark, tmp_path):
    base, landed = work_path(spark, "again"), tmp_path / "landed"
    polls = [("a", "10:00", True), ("b", "10:00", False), ("a", "10:20", True)]
    counts = []
    for number, more in enumerate([polls, polls[:2], [*polls[1:], ("b", "10:20", True)]]):
        land_polls(spark, landed, number, more)
        b.run(b.stream_clean_dedup_job(spark, str(landed), f"{base}/sink", f"{base}/cp"))
        counts.append(spark.read.parquet(f"{base}/sink").count())
    assert counts == [3, 3, 4]


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """Made-up tables that landed as folders of part files."""
    folder = tmp_path_factory.mktemp("parts")
    polls = [(code, f"{h}:{m}", True) for code in "abc" for h in (10, 11) for m in ("00", "20")]
    for number in (1, 2):
        land_polls(spark, folder / "availability_raw.parquet", number, polls[: 6 * number])
    stations = [(code, f"{code}{day}", 10, 2.3, 48.8, None, f"2025-05-0{day}T00:00:00") for day in (1, 2) for code in "ab"]
    spark.createDataFrame(stations, STATIONS_RAW).repartition(3).write.parquet(f"{folder}/stations_raw.parquet")
    return str(folder)


def test_clean_stream_reads_tables_of_many_files(spark, parts):
    rows = b.stream_clean_dedup(spark, parts).collect()
    assert len(rows) == len({(r.stationcode, r.timestamp) for r in rows}) == 12
    assert b.stream_snapshots(spark, parts).count() == 18


def test_enriched_stream_reads_tables_of_many_files(spark, parts):
    rows = b.stream_enrich_append(spark, parts).groupBy("name").count().collect()
    assert {tuple(r) for r in rows} == {("a2", 4), ("b2", 4), (None, 4)}
