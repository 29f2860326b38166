"""Cleaning of the landed availability and station snapshots.

Availability: trim the key, keep rows whose counts are present, non-negative
and consistent, parse the report time, then keep one row per station and
poll. Stations: trim the key, keep rows with coordinates, keep the newest row
per station. Validation always precedes deduplication, so an invalid
duplicate never displaces a valid row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.keys import normalize_key, sentinel_to_double
from dockflow.functions.timecols import parse_event_time, poll_time
from dockflow.operators.dedup import keep_greatest
from dockflow.operators.enrich import latest_per_station
from dockflow.operators.quality import (
    counts_non_negative,
    first_broken_count_rule,
    has_coordinates,
    parts_match_total,
)
from dockflow.schemas import AVAILABILITY_COLUMNS, CLEAN_AVAILABILITY_COLUMNS, STATION_COLUMNS
from dockflow.session import work_path
from dockflow.sinks.parquet import overwrite_parquet
from dockflow.sources.tables import read_availability_raw, read_stations_raw


def trim_station_key(df: DataFrame) -> DataFrame:
    return df.withColumn("stationcode", normalize_key(F.col("stationcode")))


def coordinates_to_double(df: DataFrame) -> DataFrame:
    """Coordinates arriving as text (with ``\\N`` for missing) become doubles."""
    for c in ("lat", "lon"):
        if not isinstance(df.schema[c].dataType, T.DoubleType):
            df = df.withColumn(c, sentinel_to_double(F.col(c)))
    return df


def validate_availability_rows(raw: DataFrame) -> DataFrame:
    """Row-level cleaning shared by the batch and streaming paths."""
    return (
        coordinates_to_double(trim_station_key(raw))
        .where(counts_non_negative())
        .where(parts_match_total())
        .withColumn("event_ts", parse_event_time(F.col("last_reported")))
    )


def dedup_snapshots(rows: DataFrame, period: str | None = None) -> DataFrame:
    """One row per (stationcode, timestamp); the greatest event_ts wins, then
    the other columns in schema order.

    Spark sorts rows by key to find the greatest. Few rows share a key, so they are
    distributed by it first: a task then sorts one shuffle partition, not all rows
    of the files that it reads. ``period`` names a further column that is the same for
    all rows of a poll: it is kept, and rows are distributed by it and the station, so
    that a join on these two does not move them again.
    """
    keys = ["stationcode", "timestamp"]
    if period:
        dealt, keys, kept = rows.repartition(period, "stationcode"), [period, *keys], [period]
    else:
        dealt, kept = rows.repartition(*keys), []
    return keep_greatest(dealt, keys, ["event_ts"]).select(*CLEAN_AVAILABILITY_COLUMNS, *kept)


def clean_availability_frame(raw: DataFrame) -> DataFrame:
    """Raw availability (15 columns) to clean availability (16 columns)."""
    return dedup_snapshots(validate_availability_rows(raw.select(*AVAILABILITY_COLUMNS)))


def validate_station_rows(raw: DataFrame) -> DataFrame:
    return trim_station_key(raw.select(*STATION_COLUMNS)).where(has_coordinates())


def dedup_stations(rows: DataFrame) -> DataFrame:
    """One row per station: the newest by stamp read as UTC, then the other
    columns in schema order."""
    return keep_greatest(rows, ["stationcode"], [poll_time(F.col("timestamp"))], ["_poll"]).select(
        *STATION_COLUMNS
    )


def clean_stations_frame(raw: DataFrame) -> DataFrame:
    return dedup_stations(validate_station_rows(raw))


def latest_station_info_frame(raw: DataFrame) -> DataFrame:
    """Each station's newest catalogue row without filtering, stamp dropped."""
    return latest_per_station(trim_station_key(raw.select(*STATION_COLUMNS)))


def quarantine_frame(raw: DataFrame) -> DataFrame:
    """Raw rows the count checks reject, each with the first rule it breaks."""
    return (
        raw.select(*AVAILABILITY_COLUMNS)
        .withColumn("reason", first_broken_count_rule())
        .where(F.col("reason").isNotNull())
    )


# Jobs -----------------------------------------------------------------------


def clean_availability(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean landed availability, overwrite the clean table and read it back."""
    out_path = out_path or work_path(spark, "clean_availability")
    overwrite_parquet(clean_availability_frame(read_availability_raw(spark, data_dir)), out_path)
    return spark.read.parquet(out_path)


def clean_stations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean landed station snapshots, overwrite the clean table, read it back."""
    out_path = out_path or work_path(spark, "clean_stations")
    overwrite_parquet(clean_stations_frame(read_stations_raw(spark, data_dir)), out_path)
    return spark.read.parquet(out_path)


def latest_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_station_info_frame(read_stations_raw(spark, data_dir))


def quarantine_invalid_availability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean table and, next to it, the quarantine of rejected rows.

    Both come from one scan of the raw table per write; the quarantine is read
    back and returned.
    """
    out_dir = out_dir or work_path(spark, "cleaning")
    raw = read_availability_raw(spark, data_dir)
    overwrite_parquet(clean_availability_frame(raw), f"{out_dir}/clean_availability")
    overwrite_parquet(quarantine_frame(raw), f"{out_dir}/quarantine_availability")
    return spark.read.parquet(f"{out_dir}/quarantine_availability")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean availability rows by station code then stamp.

    An ordered ``limit`` is planned as a top-k: each task keeps its own n best
    rows and only those reach the final merge.
    """
    clean = clean_availability_frame(read_availability_raw(spark, data_dir))
    return clean.orderBy(
        F.col("stationcode").asc_nulls_first(), F.col("timestamp").asc_nulls_first()
    ).limit(n)
