"""Jobs over several shards of the feed whose stations overlap.

Each shard has an availability and a station endpoint of its own. Neighbouring
shards both list the stations on their border, and polls fail, repeat or land late,
so the network's state at a time has to be put together from what each shard gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.timecols import poll_time, utc_date, utc_slot
from dockflow.operators.dedup import keep_greatest
from dockflow.operators.quality import has_coordinates
from dockflow.plans.cleaning import trim_station_key, validate_availability_rows
from dockflow.schemas import (
    AVAILABILITY_COLUMNS, AVAILABILITY_RAW, ENRICHED_COLUMNS, FACT_COLUMNS, FEED_PAGES, STATIONS_RAW, STATION_COLUMNS,
    STATION_DETAIL_COLUMNS,
)
from dockflow.session import materialise, work_path
from dockflow.sinks.parquet import overwrite_parquet
from dockflow.sinks.versions import VersionedTable
from dockflow.sources.feed import POLL_KEYS
from dockflow.sources.polls import PAGE_FACTS, Polls, decide_pages, land_polls, read_pages
from dockflow.sources.tables import read_table, table_path

SLOT_MINUTES = 20


def read_shard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "shard_pages"), FEED_PAGES)


def _slot(stamp: str = "batch_stamp"):
    return utc_slot(poll_time(F.col(stamp)), SLOT_MINUTES)


def newest_polls(polls: Polls) -> DataFrame:
    """Each endpoint's newest usable poll of each cycle: ``cycle``, ``endpoint`` and ``batch_stamp``."""
    usable = polls.outcomes.where("reason is null").select("endpoint", "batch_stamp", _slot().alias("cycle"))
    return keep_greatest(
        usable.where("cycle is not null"), ["cycle", "endpoint"], [poll_time(F.col("batch_stamp"))], ["polled"]
    )


def network_snapshots(availability: Polls, stations: Polls) -> DataFrame:
    """One enriched row per station and 20-minute cycle, whichever shards listed it.

    ``n_shards`` counts the endpoints with a valid row of the station;
    ``shards_missing`` those without any usable poll in the cycle.
    """
    polls = newest_polls(availability)
    facts = availability.rows.join(polls, ["endpoint", "batch_stamp"]).select("cycle", "endpoint", *AVAILABILITY_COLUMNS)
    valid = validate_availability_rows(facts).where("stationcode is not null")
    # First within each endpoint, so that the second round only counts rows.
    per_shard = keep_greatest(valid, ["cycle", "stationcode", "endpoint"], ["event_ts"])
    shards = per_shard.groupBy("cycle", "stationcode").agg(F.count(F.lit(1)).cast("int").alias("n_shards"))
    clean = keep_greatest(per_shard.drop("endpoint"), ["cycle", "stationcode"], ["event_ts"])

    listed = stations.rows.join(newest_polls(stations), ["endpoint", "batch_stamp"]).select("cycle", *STATION_COLUMNS)
    details = keep_greatest(
        trim_station_key(listed).where(has_coordinates()), ["cycle", "stationcode"], [poll_time(F.col("timestamp"))], ["polled"]
    ).select("cycle", "stationcode", *STATION_DETAIL_COLUMNS)

    endpoints = availability.outcomes.agg(F.count_distinct("endpoint").alias("n_endpoints"))
    missing = polls.groupBy("cycle").agg(F.count(F.lit(1)).alias("n_polled")).join(F.broadcast(endpoints)).select(
        "cycle", (F.col("n_endpoints") - F.col("n_polled")).cast("int").alias("shards_missing")
    )
    return (
        clean.select("cycle", *FACT_COLUMNS)
        .join(shards, ["cycle", "stationcode"])
        .join(details, ["cycle", "stationcode"], "left")
        .join(missing, "cycle")
        .select("cycle", *ENRICHED_COLUMNS[:-1], "n_shards", "shards_missing")
    )


def network_snapshot_by_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole network's snapshot of every cycle, as a table that a rerun replaces.

    ``<out_dir>/failed_polls`` lists the polls of both feeds that could not be used.
    """
    out_dir = out_dir or work_path(spark, "network-snapshots")
    pages = read_shard_pages(spark, data_dir)
    availability, stations = land_polls(pages, "availability"), land_polls(pages, "stations")
    overwrite_parquet(
        availability.outcomes.unionByName(stations.outcomes).where("reason is not null"), f"{out_dir}/failed_polls"
    )
    snapshots = network_snapshots(availability, stations)
    table = VersionedTable(spark, f"{out_dir}/snapshots", snapshots.schema)
    table.replace(snapshots.withColumn("day", utc_date(F.col("cycle"))), ["day"])
    return table.read()


# The newest state of each endpoint ------------------------------------------------

_RAW = {"availability": AVAILABILITY_RAW, "stations": STATIONS_RAW}


def live_table(spark: SparkSession, path: str, feed: str = "availability") -> VersionedTable:
    """The raw table of ``feed`` at its newest polls.

    Rows carry their endpoint. Each endpoint also has one row that only names its
    poll, so that a poll without records is known too.
    """
    head = [T.StructField("endpoint", T.StringType()), T.StructField("is_record", T.BooleanType())]
    return VersionedTable(spark, path, T.StructType([*head, *_RAW[feed].fields]))


def take_in_polls(table: VersionedTable, pages: DataFrame, feed: str = "availability") -> DataFrame:
    """Bring a live table up to date with newly landed ``pages``.

    An endpoint's rows are replaced by those of its newest usable poll, if that is
    newer than the one the table holds. Failed, older and repeated polls change
    nothing. ``pages`` hold whole polls; those of earlier runs aren't needed.
    Returns the polls that failed, with their reason.
    """
    base = table.current()
    polls = land_polls(pages, feed)
    usable = polls.outcomes.where("reason is null").select("endpoint", "batch_stamp", poll_time(F.col("batch_stamp")).alias("polled"))
    held = table.read(base)
    known = held.where("not is_record").select(
        "endpoint", F.struct(poll_time(F.col("timestamp")).alias("polled"), F.col("timestamp").alias("batch_stamp")).alias("known")
    )
    newest = usable.where("polled is not null").groupBy("endpoint").agg(F.max(F.struct("polled", "batch_stamp")).alias("newest"))
    newer = newest.join(known, "endpoint", "left").where("known is null or newest > known").select("endpoint", "newest.batch_stamp")
    if not newer.isEmpty():
        rows = polls.rows.join(newer, ["endpoint", "batch_stamp"], "left_semi").drop("batch_stamp").withColumn("is_record", F.lit(True))
        named = newer.select("endpoint", F.lit(False).alias("is_record"), F.col("batch_stamp").alias("timestamp"))
        kept = held.join(newer, "endpoint", "left_anti")
        table.replace(
            kept.unionByName(rows).unionByName(named, allowMissingColumns=True).select(*table.schema.names), base=base
        )
    return polls.outcomes.where("reason is not null")


def live_rows(table: VersionedTable) -> DataFrame:
    """The records of the live table, with their endpoint."""
    return table.read().where("is_record").drop("is_record")


def live_availability_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw availability table after all landed polls: for each endpoint its newest usable one."""
    out_dir = out_dir or work_path(spark, "live-availability")
    table = live_table(spark, f"{out_dir}/raw")
    overwrite_parquet(take_in_polls(table, read_shard_pages(spark, data_dir)), f"{out_dir}/failed_polls")
    return live_rows(table)


# Completeness ----------------------------------------------------------------------


def poll_completeness_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots in which each endpoint was expected, landed and usable, per UTC day.

    Every endpoint is expected in all slots of the table's whole span, also on days
    without any of its pages.
    """
    facts = materialise(read_pages(read_shard_pages(spark, data_dir)).select(*PAGE_FACTS), "page-facts")
    polls = facts.groupBy(*POLL_KEYS).agg(F.max(F.col("http_status") == 200).alias("landed"))
    usable = decide_pages(facts).groupBy(*POLL_KEYS).agg(F.max("reason").isNull().alias("usable"))
    slots = (
        polls.join(usable, POLL_KEYS).withColumn("slot", _slot()).groupBy("feed", "endpoint", "slot")
        .agg(F.max("landed").alias("landed"), F.max("usable").alias("usable"))
    )
    days = slots.where("slot is not null").agg(F.min("slot").alias("first"), F.max("slot").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr(f"interval {SLOT_MINUTES} minutes"))).alias("slot")
    ).groupBy(utc_date(F.col("slot")).alias("day")).agg(F.count(F.lit(1)).alias("expected"))
    counts = slots.where("slot is not null").groupBy("feed", "endpoint", utc_date(F.col("slot")).alias("day")).agg(
        F.count_if("landed").alias("landed"), F.count_if(F.col("landed") & F.col("usable")).alias("usable")
    )
    return (
        slots.select("feed", "endpoint").distinct().join(F.broadcast(days))
        .join(counts, ["feed", "endpoint", "day"], "left")
        .select(
            "feed", "endpoint", "day", "expected", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("landed", "usable")),
        )
        .withColumn("completeness", F.col("usable") / F.col("expected"))
    )
