"""A partitioned reader of live paged JSON feeds (``?limit=L&offset=k``).

Spark plans partitions before any page is read, so the end of the feed is
found per partition: with ``total`` known, partitions take disjoint page
ranges; otherwise partition ``i`` of ``n`` reads pages ``i, i+n, i+2n, ...``
until its own first short page. That equals the sequential scan whenever
the feed is stable and answers past its end with empty pages; ``n = 1`` is
always the sequential scan. Pages are fetched on executors, never on the
driver, with a timeout and bounded retries; an HTTP error that persists
raises instead of being swallowed.

Land the pages once (for example with :func:`land_pages`) before parsing:
every action on the raw source fetches the pages again.

Usage::

    spark.dataSource.register(PagedFeedDataSource)
    pages = (spark.read.format("paged_feed")
             .option("url", "https://host/api/records").option("partitions", 4).load())
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "feed_offset int, page_limit int, http_status int, body string"


@dataclass
class PageStride(InputPartition):
    first_page: int
    stride: int
    last_page: int | None


def _fetch(url: str, timeout: float, retries: int, backoff: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    attempt = 0
    while True:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                status = getattr(response, "status", None) or 200
                return status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if attempt >= retries or err.code < 500 and err.code != 429:
                raise RuntimeError(f"feed request failed with HTTP {err.code}: {url}") from err
        except (urllib.error.URLError, TimeoutError) as err:
            if attempt >= retries:
                raise RuntimeError(f"feed request failed: {url}: {err}") from err
        attempt += 1
        time.sleep(backoff * attempt)


def page_url(template: str, url: str, limit: int, offset: int) -> str:
    return template.format(url=url, limit=limit, offset=offset)


def result_count(body: str) -> int:
    """Records in a page body; a missing or empty ``results`` counts as none.
    A body that is not JSON raises."""
    parsed = json.loads(body)
    results = parsed.get("results") if isinstance(parsed, dict) else None
    return len(results) if isinstance(results, list) else 0


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options.get("url", "")
        self.template = options.get("template", "{url}?limit={limit}&offset={offset}")
        self.limit = int(options.get("limit", 100))
        self.n = max(1, int(options.get("partitions", 1)))
        self.total = int(options["total"]) if options.get("total") else None
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 1.0))

    def partitions(self):
        if self.total is not None:
            pages = max(1, -(-self.total // self.limit))
            per = -(-pages // self.n)
            ranges = [PageStride(i * per, 1, (i + 1) * per - 1) for i in range(self.n) if i * per < pages]
            # The feed may have grown: the last range goes on until a short page ends the scan.
            return [*ranges[:-1], PageStride(ranges[-1].first_page, 1, None)]
        return [PageStride(i, self.n, None) for i in range(self.n)]

    def read(self, partition: PageStride):
        page = partition.first_page
        while partition.last_page is None or page <= partition.last_page:
            offset = page * self.limit
            status, body = _fetch(page_url(self.template, self.url, self.limit, offset),
                                  self.timeout, self.retries, self.backoff)
            yield (offset, self.limit, status, body)
            if partition.last_page is None and result_count(body) < self.limit:
                return
            page += partition.stride


class PagedFeedDataSource(DataSource):
    """``spark.read.format("paged_feed")``: one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(dict(self.options))


def land_pages(spark, url: str, path: str, feed: str, batch_stamp: str, **options) -> None:
    """Fetch every page of one poll and write them, with the poll's identity,
    as archived pages (the ``feed_pages`` layout) to ``path`` (appending)."""
    from pyspark.sql import functions as F

    spark.dataSource.register(PagedFeedDataSource)
    reader = spark.read.format("paged_feed").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    pages = reader.load()
    (
        pages.select(
            F.xxhash64(F.lit(feed), F.lit(url), F.lit(batch_stamp), F.col("feed_offset")).alias("page_id"),
            F.lit(feed).alias("feed"), F.lit(url).alias("endpoint"), F.lit(batch_stamp).alias("batch_stamp"),
            "feed_offset", "page_limit", "http_status", F.current_timestamp().alias("landed_at"), "body",
        )
        .write.mode("append").parquet(path)
    )
