"""Assembling archived availability pages into polls as they land.

Pages of one poll (endpoint and batch stamp) arrive over time, retries
included. Each poll keeps its pages in state until the paged scan over them
can finish: then the poll is decided once, its selected pages are emitted (or
its failure reason), and later pages of the poll are ignored. Pages landing
more than 12 hours after the poll's first page are ignored; a poll still
incomplete when the watermark passes that limit is reported as missing a
page. Records are typed downstream with the same Spark code as the batch
ingest, and both outputs are written per micro-batch with partition
overwrite, so a replayed micro-batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dockflow.schemas import AVAILABILITY_COLUMNS, AVAILABILITY_RAW, FEED_PAGES
from dockflow.session import work_path
from dockflow.sinks.parquet import replace_partitions
from dockflow.sinks.tables import path_exists
from dockflow.sources.polls import read_pages, typed_pages
from dockflow.streaming.batch_streams import read_landed_stream, run

PAGES_GLOB = "feed_pages*.parquet"
LATE_PAGE_HOURS = 12

EMITTED = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("batch_stamp", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("feed_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("reason", T.StringType()),
])
_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("landed_us", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("n_results", T.IntegerType()),
    T.StructField("wrong_type", T.BooleanType()),
    T.StructField("body", T.StringType()),
])
POLL_STATE = T.StructType([
    *(T.StructField(f.name, T.ArrayType(f.dataType)) for f in _PAGE),
    T.StructField("first_landed_us", T.LongType()),
    T.StructField("done", T.BooleanType()),
])


def poll_assembler(late_hours: int = LATE_PAGE_HOURS):
    """Build the per-poll state function (self-contained, shipped by value)."""
    late_us = late_hours * 3600 * 1_000_000
    cols = _PAGE.names

    def decide(pages, final):
        # pages: successful fetches as dicts. Returns (selected pages, reason) or None to wait.
        counted = {}
        for p in sorted(pages, key=lambda p: (p["landed_us"], p["page_id"])):
            if p["page_limit"] > 0 and p["feed_offset"] % p["page_limit"] == 0:
                counted[p["feed_offset"]] = p
        offset, selected = 0, []
        while offset in counted:
            page = counted[offset]
            selected.append(page)
            if not page["readable"]:
                return selected, "unreadable_page"
            if page["n_results"] < page["page_limit"]:
                return selected, "wrong_type" if any(p["wrong_type"] for p in selected) else None
            offset += page["page_limit"]
        return (selected, "missing_page") if final else None

    def assemble(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        endpoint, stamp = key
        if state.exists:
            *values, first, done = state.get
            pages = [dict(zip(cols, row)) for row in zip(*values)]
        else:
            pages, first, done = [], None, False
        for pdf in batches:
            if pdf.empty:  # a timeout
                continue
            # Failed fetches only tell when the poll began.
            landed = int(pdf["landed_us"].min())
            first = landed if first is None else min(first, landed)
            pages += pdf.loc[pdf["http_status"] == 200, cols].astype(object).to_dict("records")
        if state.hasTimedOut and done:
            state.remove()
            return
        pages = [p for p in pages if p["landed_us"] <= first + late_us]
        out = None
        if not done:
            outcome = decide(pages, final=state.hasTimedOut)
            if outcome is not None:
                selected, reason = outcome
                done = True
                if reason is None:
                    out = pd.DataFrame({
                        "endpoint": [endpoint] * len(selected), "batch_stamp": [stamp] * len(selected),
                        "page_id": [p["page_id"] for p in selected],
                        "feed_offset": [p["feed_offset"] for p in selected],
                        "page_limit": [p["page_limit"] for p in selected],
                        "body": [p["body"] for p in selected], "reason": [None] * len(selected),
                    })
                else:
                    out = pd.DataFrame({"endpoint": [endpoint], "batch_stamp": [stamp], "page_id": [None],
                                        "feed_offset": [None], "page_limit": [None], "body": [None],
                                        "reason": [reason]})
        if state.hasTimedOut:
            state.remove()
        else:
            keep = [] if done else pages
            state.update(tuple([p[c] for p in keep] for c in cols) + (first, done))
            state.setTimeoutTimestamp((first + late_us) // 1000 + 1)
        if out is not None:
            yield out

    return assemble


def assembled_polls(pages: DataFrame, watermark: str = f"{LATE_PAGE_HOURS} hours") -> DataFrame:
    """Selected pages of each completed availability poll, or its failure.

    Bodies are parsed as they arrive; the state keeps what the parse says of each page.
    """
    facts = read_pages(pages.where(F.col("feed") == "availability").withWatermark("landed_at", watermark))
    return (
        facts.withColumn("landed_us", F.unix_micros("landed_at")).withColumn("n_results", F.coalesce("n_results", F.lit(0)))
        .select("endpoint", "batch_stamp", "landed_at", "http_status", *_PAGE.names)
        .groupBy("endpoint", "batch_stamp")
        .applyInPandasWithState(poll_assembler(), EMITTED, POLL_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )


def write_assembled(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    """Type the emitted pages into raw rows and record failed polls, per batch."""
    batch = batch.persist()
    ok = batch.where("reason is null").select(
        "*", F.lit("availability").alias("feed"), F.lit(200).alias("http_status"), F.lit(None).cast("timestamp").alias("landed_at")
    )
    rows = typed_pages(ok, "availability").where("record_index is not null").select(*AVAILABILITY_COLUMNS)
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)), f"{base}/raw", ["batch_id"])
    failed = batch.where(F.col("reason").isNotNull()).select("endpoint", "batch_stamp", "reason")
    replace_partitions(failed.withColumn("batch_id", F.lit(batch_id)), f"{base}/failed_polls", ["batch_id"])
    batch.unpersist()


def stream_feed_pages_job(spark: SparkSession, folder: str, base: str, trigger: str | None = None):
    pages = read_landed_stream(spark, folder, PAGES_GLOB, FEED_PAGES)
    writer = assembled_polls(pages).writeStream.outputMode("append").option(
        "checkpointLocation", f"{base}/checkpoint"
    ).foreachBatch(lambda df, batch_id: write_assembled(spark, df, batch_id, base))
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def read_assembled(spark: SparkSession, base: str) -> DataFrame:
    schema = T.StructType([*AVAILABILITY_RAW.fields, T.StructField("batch_id", T.IntegerType())])
    if not path_exists(spark, f"{base}/raw"):
        return spark.createDataFrame([], AVAILABILITY_RAW)
    return spark.read.schema(schema).parquet(f"{base}/raw").select(*AVAILABILITY_COLUMNS)


def stream_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run over the archived pages landed so far and return the raw rows of
    the polls emitted."""
    base = work_path(spark, "stream_feed_pages")
    run(stream_feed_pages_job(spark, data_dir, base))
    return read_assembled(spark, base)
