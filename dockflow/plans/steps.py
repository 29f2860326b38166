"""Each step of the refresh pipeline as a job of its own over the landed tables.

The composite jobs (cleaning, enrichment, ingest) chain these steps; running
one alone shows exactly what it does to the data, and each can be reused in
other pipelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.flags import parse_yes_flag as yes_flag
from dockflow.functions.keys import normalize_key as trimmed_key
from dockflow.functions.keys import sentinel_to_double as text_to_double
from dockflow.functions.timecols import parse_event_time as strict_event_time
from dockflow.functions.timecols import poll_time
from dockflow.operators.enrich import latest_per_station as newest_station_rows
from dockflow.operators.enrich import project_facts, project_station_details
from dockflow.operators.quality import counts_non_negative, has_coordinates, parts_match_total
from dockflow.plans.cleaning import clean_stations_frame, dedup_snapshots as dedup_rows
from dockflow.plans.cleaning import dedup_stations as dedup_station_rows
from dockflow.plans.cleaning import validate_availability_rows, validate_station_rows
from dockflow.plans.enrichment import enriched_from_raw
from dockflow.plans.oracle_sql import CLEAN_AVAILABILITY_SQL, CLEAN_STATIONS_SQL, ENRICH_AVAILABILITY_SQL
from dockflow.schemas import AVAILABILITY_COLUMNS
from dockflow.session import work_path
from dockflow.sinks.parquet import export_csv, overwrite_parquet, read_csv_export
from dockflow.sources.feed import (
    AVAILABILITY_MAPPING, POLL_KEYS, STATION_MAPPING, explode_records, select_pages, type_failures, typed_records,
)
from dockflow.sources.tables import read_availability_raw, read_feed_pages, read_stations_raw

# Sources ----------------------------------------------------------------------


def paged_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages each archived poll's paged scan reads, with their bodies."""
    return select_pages(read_feed_pages(spark, data_dir)).select(
        "page_id", "feed", "endpoint", "batch_stamp", "feed_offset", "page_limit", "is_last", "body"
    )


def feed_page_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of the scanned pages, as compact JSON text."""
    records = explode_records(select_pages(read_feed_pages(spark, data_dir)))
    return records.select("feed", "endpoint", "batch_stamp", "feed_offset", "record_index", "record_text")


def _typed(spark: SparkSession, data_dir: str, feed: str, mapping) -> DataFrame:
    pages = read_feed_pages(spark, data_dir).where(F.col("feed") == feed)
    return typed_records(explode_records(select_pages(pages)), mapping)


def normalize_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability feed records mapped to the 15 raw columns, batch stamp included."""
    return _typed(spark, data_dir, "availability", AVAILABILITY_MAPPING).select(*AVAILABILITY_COLUMNS)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed availability records of polls without any wrongly typed count.

    One count sent as text or as a fraction makes the whole poll unfit.
    """
    pages = read_feed_pages(spark, data_dir).where(F.col("feed") == "availability")
    records = explode_records(select_pages(pages))
    fit = records.join(type_failures(records, "availability"), POLL_KEYS, "left_anti")
    return typed_records(fit, AVAILABILITY_MAPPING).select(*AVAILABILITY_COLUMNS)


def normalize_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station feed records mapped to the 7 raw columns."""
    from dockflow.schemas import STATION_COLUMNS

    return _typed(spark, data_dir, "stations", STATION_MAPPING).select(*STATION_COLUMNS)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed availability table read with its declared schema."""
    return read_availability_raw(spark, data_dir)


def parquet_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a snapshot table with the current raw availability, read it back."""
    path = work_path(spark, "snapshot")
    overwrite_parquet(read_availability_raw(spark, data_dir), path)
    return spark.read.parquet(path)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean station rows as CSV with a header and read them back."""
    path = work_path(spark, "csv")
    stations = clean_stations_frame(read_stations_raw(spark, data_dir))
    export_csv(stations, path)
    return read_csv_export(spark, path, stations.schema)


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one enriched batch to an empty history and read it back."""
    from dockflow.sinks.parquet import append_parquet

    path = work_path(spark, "history_append")
    batch = enriched_from_raw(spark, data_dir)
    append_parquet(batch, path)
    return spark.read.schema(batch.schema).parquet(path)


# Row filters and projections ----------------------------------------------------


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_availability_raw(spark, data_dir).where(counts_non_negative())


def filter_parts_match_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_availability_raw(spark, data_dir).where(parts_match_total())


def filter_has_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stations_raw(spark, data_dir).where(has_coordinates())


def project_join_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven fact columns the enrichment join keeps."""
    from dockflow.plans.cleaning import clean_availability_frame

    return project_facts(clean_availability_frame(read_availability_raw(spark, data_dir)))


def project_station_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station code and the five details that the enrichment join takes from the catalogue."""
    return project_station_details(clean_stations_frame(read_stations_raw(spark, data_dir)))


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from_raw(spark, data_dir)


def dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_rows(validate_availability_rows(read_availability_raw(spark, data_dir)))


def dedup_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_station_rows(validate_station_rows(read_stations_raw(spark, data_dir)))


def latest_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest clean catalogue row per station, stamp dropped."""
    return newest_station_rows(clean_stations_frame(read_stations_raw(spark, data_dir)))


# Column functions over the data --------------------------------------------------


def parse_yes_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw flag text of the availability feed and its parsed value."""
    records = explode_records(select_pages(read_feed_pages(spark, data_dir).where(F.col("feed") == "availability")))
    texts = records.select(F.explode(F.array(*[
        F.try_variant_get(F.col("record"), f"$.{f}", "string")
        for f in ("is_installed", "is_renting", "is_returning")
    ])).alias("raw_value")).distinct()
    return texts.withColumn("parsed", yes_flag(F.col("raw_value")))


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every scanned feed record: the raw JSON and the flattened
    pair (null unless an object holding numbers)."""
    return _coordinates(explode_records(select_pages(read_feed_pages(spark, data_dir))))


def _coordinates(records: DataFrame) -> DataFrame:
    from dockflow.sources.feed import map_column

    return records.select(
        "feed", "batch_stamp", "record_index",
        F.try_variant_get(F.col("record"), "$.stationcode", "string").alias("stationcode"),
        F.get_json_object("record_text", "$.coordonnees_geo").alias("coordonnees_geo"),
        map_column(F.col("record"), "coordonnees_geo.lon", "coordinate").alias("lon"),
        map_column(F.col("record"), "coordonnees_geo.lat", "coordinate").alias("lat"),
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw station code of both tables and its trimmed key."""
    codes = read_availability_raw(spark, data_dir).select("stationcode").unionByName(
        read_stations_raw(spark, data_dir).select("stationcode")
    ).distinct()
    return codes.select(F.col("stationcode").alias("raw_code"), trimmed_key(F.col("stationcode")).alias("stationcode"))


def sentinel_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates written as text (missing ones as the \\N sentinel) and read back."""
    raw = read_availability_raw(spark, data_dir)
    as_text = raw.select(
        "stationcode", "timestamp",
        F.coalesce(F.col("lat").cast("string"), F.lit("\\N")).alias("lat_text"),
        F.coalesce(F.col("lon").cast("string"), F.lit("\\N")).alias("lon_text"),
    )
    return as_text.withColumn("lat", text_to_double(F.col("lat_text"))).withColumn(
        "lon", text_to_double(F.col("lon_text"))
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct report time text and the instant the strict parser reads."""
    texts = read_availability_raw(spark, data_dir).select("last_reported").distinct()
    return texts.withColumn("event_ts", strict_event_time(F.col("last_reported")))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct batch stamp of both tables read as a UTC instant."""
    stamps = read_availability_raw(spark, data_dir).select("timestamp").unionByName(
        read_stations_raw(spark, data_dir).select("timestamp")
    ).distinct()
    return stamps.withColumn("poll_ts", poll_time(F.col("timestamp")))


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records typed with their poll's batch stamp: one stamp per poll."""
    return normalize_availability(spark, data_dir).groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n_records")
    )


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with one processing stamp for the whole run."""
    return enriched_from_raw(spark, data_dir).groupBy("aggregation_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# DuckDB statements of the simple steps, used by the test suite --------------

FILTER_NON_NEGATIVE_SQL = """SELECT * FROM availability_raw
WHERE num_bikes_available >= 0 AND num_docks_available >= 0 AND mechanical >= 0 AND ebike >= 0"""
FILTER_PARTS_MATCH_TOTAL_SQL = """SELECT * FROM availability_raw
WHERE CAST(mechanical AS BIGINT) + CAST(ebike AS BIGINT) = num_bikes_available"""
FILTER_HAS_COORDINATES_SQL = "SELECT * FROM stations_raw WHERE lat IS NOT NULL AND lon IS NOT NULL"
PARQUET_SCAN_SQL = "SELECT * FROM availability_raw"
PARQUET_SNAPSHOT_SINK_SQL = PARQUET_SCAN_SQL
DEDUP_SNAPSHOTS_SQL = CLEAN_AVAILABILITY_SQL
DEDUP_STATIONS_SQL = CLEAN_STATIONS_SQL
ENRICH_LEFT_JOIN_SQL = ENRICH_AVAILABILITY_SQL
HISTORY_APPEND_SQL = ENRICH_AVAILABILITY_SQL
LATEST_PER_STATION_SQL = f"""SELECT stationcode, name, capacity, lat, lon, station_opening_hours
FROM ({CLEAN_STATIONS_SQL})"""
PROJECT_JOIN_INPUTS_SQL = f"""SELECT stationcode, event_ts, num_bikes_available, num_docks_available,
  mechanical, ebike, is_installed, is_renting, is_returning, last_reported, arrondissement
FROM ({CLEAN_AVAILABILITY_SQL})"""
PROJECT_STATION_INPUTS_SQL = f"""SELECT stationcode, name, capacity, lat, lon, station_opening_hours
FROM ({CLEAN_STATIONS_SQL})"""
CSV_EXPORT_SQL = CLEAN_STATIONS_SQL
