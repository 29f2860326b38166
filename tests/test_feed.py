import datetime
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

import sequential_scan as ref
from dockflow.schemas import FEED_PAGES
from dockflow.session import work_path
from dockflow.streaming import feed_streams
from dockflow.streaming.batch_streams import run


def bag(rows):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def odd_pages(spark):
    """Availability polls of one page each, made up for the test, by the name of what is odd in them."""
    good = '{"stationcode": "7", "numbikesavailable": 3, "capacity": null}'
    bodies = {
        "good": '{"results": [%s]}' % good,
        "list": "[]",
        "bare string": '{"results": [%s, "closed"]}' % good,
        "null record": '{"results": [null]}',
        "exponent": '{"results": [{"stationcode": "8", "ebike": 1e1, "capacity": 2.50}]}',
    }
    at = datetime.datetime(2026, 1, 1)
    rows = [(i, "availability", name, "2026-01-01T00:00:00", 0, 100, 200, at, body)
            for i, (name, body) in enumerate(bodies.items())]
    return spark.createDataFrame(rows, FEED_PAGES)


def test_page_stream_decides_odd_polls_like_the_batch_ingest(spark, tmp_path):
    base = work_path(spark, "odd-pages")
    pq.write_table(odd_pages(spark).toArrow(), tmp_path / "feed_pages.parquet")
    run(feed_streams.stream_feed_pages_job(spark, str(tmp_path), f"{base}/out"))
    assert [r.stationcode for r in feed_streams.read_assembled(spark, f"{base}/out").collect()] == ["7"]
    failed = {r.endpoint: r.reason for r in spark.read.parquet(f"{base}/out/failed_polls").collect()}
    assert failed == dict.fromkeys(["bare string", "null record", "exponent"], "wrong_type")


class PollState:
    """Stands in for the state of one poll in a stream."""

    exists, hasTimedOut, get = False, False, None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.timeout = at

    def remove(self):
        self.exists = False


@pytest.mark.parametrize("status, page_ids", [(500, []), (200, [1])])
def test_a_poll_that_stays_incomplete_is_reported_once(status, page_ids):
    state, assemble = PollState(), feed_streams.poll_assembler()
    facts = {"page_id": [1], "feed_offset": [0], "page_limit": [2], "landed_us": [5], "readable": [True], "n_results": [2],
             "wrong_type": [False], "body": ["made up"], "http_status": [status]}
    assert list(assemble(("e", "s"), iter([pd.DataFrame(facts)]), state)) == []
    assert state.get[0] == page_ids and state.timeout > 0
    state.hasTimedOut = True
    reported, = assemble(("e", "s"), iter([pd.DataFrame(facts).iloc[:0]]), state)
    assert reported["reason"].tolist() == ["missing_page"] and not state.exists
