"""Whole refresh cycles from archived feed pages to history.

A cycle pairs one availability poll with the station poll of the same shard
landed in the same 20-minute UTC slot. Every cycle is cleaned, enriched and
loaded with its own rows only; a cycle whose polls failed, or that has no
station poll, loads nothing and is reported. All cycles are processed as one
partitioned dataset, so the stages run in order (ingest, clean, enrich,
publish, load) and no record passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.timecols import poll_time, utc_date, utc_slot
from dockflow.operators.dedup import keep_greatest
from dockflow.operators.quality import has_coordinates
from dockflow.plans.cleaning import trim_station_key, validate_availability_rows
from dockflow.schemas import ENRICHED_COLUMNS, FACT_COLUMNS, STATION_DETAIL_COLUMNS
from dockflow.session import work_path
from dockflow.sinks.parquet import LOSSLESS_CSV, replace_partitions
from dockflow.sources.polls import Polls, land_polls
from dockflow.sources.tables import read_feed_pages

SHARD_SEGMENT = r"/(availability|stations)(?=/|$)"
#: An availability poll is known by both: shards may share a batch stamp.
CYCLE_KEYS = ["endpoint", "cycle"]


def _in_slots(polls: DataFrame) -> DataFrame:
    """Polls with their shard and 20-minute slot."""
    return polls.select(
        F.regexp_replace("endpoint", SHARD_SEGMENT, "").alias("shard"), utc_slot(poll_time(F.col("batch_stamp")), 20).alias("slot"),
        "endpoint", "batch_stamp", "reason",
    )


def plan_cycles(availability: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair the outcomes of both feeds' polls: one row per availability poll.

    ``endpoint`` and ``cycle`` (the batch stamp) name the cycle, ``station_endpoint``
    and ``station_stamp`` its station poll, and ``failure`` is null if it can run. Of
    several station polls in a slot the newest usable one counts, or else the newest.
    """
    station = keep_greatest(
        _in_slots(stations).withColumn("usable", F.col("reason").isNull()), ["shard", "slot"],
        ["usable", poll_time(F.col("batch_stamp")), "batch_stamp"], ["usable", "polled", "batch_stamp"],
    ).select(
        "shard", "slot", F.col("endpoint").alias("station_endpoint"), F.col("batch_stamp").alias("station_stamp"),
        F.col("reason").alias("station_reason"),
    )
    return _in_slots(availability).join(station, ["shard", "slot"], "left").select(
        "endpoint", F.col("batch_stamp").alias("cycle"), "station_endpoint", "station_stamp",
        F.when(F.col("reason").isNotNull(), F.concat(F.lit("availability: "), F.col("reason")))
        .when(F.col("station_stamp").isNull(), F.lit("no station poll"))
        .when(F.col("station_reason").isNotNull(), F.concat(F.lit("stations: "), F.col("station_reason")))
        .alias("failure"),
    )


def cycle_enriched(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Enriched rows of all runnable cycles (with ``CYCLE_KEYS``) and the cycle report."""
    availability, stations = land_polls(pages, "availability"), land_polls(pages, "stations")
    cycles = plan_cycles(availability.outcomes, stations.outcomes)
    return enrich_cycles(availability, stations, cycles.where("failure is null")), cycles


def enrich_cycles(availability: Polls, stations: Polls, cycles: DataFrame) -> DataFrame:
    """Clean and enrich each cycle with nothing but the rows of its own two polls."""
    facts = availability.rows.withColumnRenamed("batch_stamp", "cycle").join(cycles, CYCLE_KEYS, "left_semi")
    clean = keep_greatest(validate_availability_rows(facts), [*CYCLE_KEYS, "stationcode"], ["event_ts"])
    details = keep_greatest(
        trim_station_key(stations.rows).where(has_coordinates()), ["endpoint", "batch_stamp", "stationcode"], []
    ).select(
        F.col("endpoint").alias("station_endpoint"), F.col("batch_stamp").alias("station_stamp"), "stationcode",
        *STATION_DETAIL_COLUMNS,
    )
    return (
        clean.select(*FACT_COLUMNS, *CYCLE_KEYS)
        .join(cycles.select(*CYCLE_KEYS, "station_endpoint", "station_stamp"), CYCLE_KEYS)
        .join(details, ["station_endpoint", "station_stamp", "stationcode"], "left")
        .withColumn("aggregation_timestamp", poll_time(F.col("cycle")))
        .select(*ENRICHED_COLUMNS, *CYCLE_KEYS)
    )


def full_refresh_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every archived cycle and return history afterwards (17 columns).

    Publishes per cycle the enriched Parquet and CSV (partitioned by endpoint and
    cycle), the cycle report, and loads history partitioned by poll date, endpoint
    and cycle with partition overwrite, so replaying a cycle replaces its rows.
    """
    out_dir = out_dir or work_path(spark, "refresh")
    enriched, cycles = cycle_enriched(read_feed_pages(spark, data_dir))
    replace_partitions(enriched.repartition(*CYCLE_KEYS), f"{out_dir}/enriched", CYCLE_KEYS)
    published = spark.read.schema(enriched.schema).parquet(f"{out_dir}/enriched")
    published.write.mode("overwrite").partitionBy(*CYCLE_KEYS).options(**LOSSLESS_CSV).csv(f"{out_dir}/enriched_csv")
    cycles.write.mode("overwrite").parquet(f"{out_dir}/cycles")
    history = published.withColumn("poll_date", utc_date(F.col("aggregation_timestamp")))
    replace_partitions(history.repartition("poll_date", *CYCLE_KEYS), f"{out_dir}/history", ["poll_date", *CYCLE_KEYS])
    schema = T.StructType([*published.schema.fields, T.StructField("poll_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/history").select(*ENRICHED_COLUMNS)


def failed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycle report: every availability poll and why it could not run."""
    _, cycles = cycle_enriched(read_feed_pages(spark, data_dir))
    return cycles.where(F.col("failure").isNotNull())
