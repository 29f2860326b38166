"""Ingest jobs for live feeds: land one poll's pages, then bring the raw table up to date.

``ingest_availability`` and ``ingest_stations`` fetch a poll with the
partitioned paged source, land the pages once, and type them with the same page
choice and stop rule as the archived-page ingest. A usable poll replaces the rows
of its endpoint in one step. A poll that the rules reject is added to
``failed_polls`` and leaves the raw table as it was; fetch errors raise.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from dockflow.plans.network import live_rows, live_table, take_in_polls
from dockflow.schemas import FEED_PAGES
from dockflow.sinks.parquet import append_parquet
from dockflow.sources.paged import land_pages
from dockflow.sources.tables import read_table


def _stamp(batch_stamp: str | None) -> str:
    if batch_stamp:
        return batch_stamp
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()


def ingest_live(spark: SparkSession, feed: str, url: str, out_dir: str,
                batch_stamp: str | None = None, **source_options) -> DataFrame:
    stamp = _stamp(batch_stamp)
    pages_path = f"{out_dir}/pages/{re.sub('[^0-9A-Za-z]+', '-', stamp)}-{uuid.uuid4().hex[:8]}"
    land_pages(spark, url, pages_path, feed, stamp, **source_options)
    table = live_table(spark, f"{out_dir}/raw", feed)
    append_parquet(take_in_polls(table, read_table(spark, pages_path, FEED_PAGES), feed), f"{out_dir}/failed_polls")
    return live_rows(table).drop("endpoint")


def ingest_availability(spark: SparkSession, url: str, out_dir: str, batch_stamp: str | None = None,
                        **source_options) -> DataFrame:
    """One poll of the live availability feed to the 15-column raw table."""
    return ingest_live(spark, "availability", url, out_dir, batch_stamp, **source_options)


def ingest_stations(spark: SparkSession, url: str, out_dir: str, batch_stamp: str | None = None,
                    **source_options) -> DataFrame:
    """One poll of the live station feed to the 7-column raw table."""
    return ingest_live(spark, "stations", url, out_dir, batch_stamp, **source_options)
