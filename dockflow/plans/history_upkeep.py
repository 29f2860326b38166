"""Upkeep of a growing history: thinning old days, and carrying catalogue corrections into it.

Both keep history as a versioned table whose rows lie in one folder per day or group
of stations. A change rewrites only the folders it concerns and takes effect in one
step, so readers never find a part missing or half written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.timecols import as_utc_instant, poll_time, stamp_processing_time, utc_date, utc_hour
from dockflow.operators.dedup import keep_greatest
from dockflow.plans.cleaning import clean_availability_frame, clean_stations_frame
from dockflow.plans.enrichment import DEFAULT_RUN_TS, enrich_frame
from dockflow.plans.history import BACKFILL_HISTORY_SQL, ENRICHED_SCHEMA, HISTORY_ROW_SCHEMA, backfill_frame
from dockflow.plans.oracle_sql import CLEAN_STATIONS_SQL, ENRICH_AVAILABILITY_SQL, poll_ts_sql
from dockflow.schemas import ENRICHED_COLUMNS, HISTORY_COLUMNS, STATION_DETAIL_COLUMNS
from dockflow.session import materialise, work_path
from dockflow.sinks.parquet import overwrite_parquet
from dockflow.sinks.versions import VersionedTable
from dockflow.sources.tables import read_availability_raw, read_stations_raw

# Thinning ---------------------------------------------------------------------

#: Folders of days as they were loaded, and of days that thinning has been through.
LOADED, THINNED = "loaded_day", "thinned_day"


def load_days(history: VersionedTable, rows: DataFrame) -> int:
    """Add enriched rows to history, each UTC date of their poll time in a folder of its own."""
    return history.swap(rows.withColumn(LOADED, utc_date(F.col("aggregation_timestamp"))), LOADED)


def thin_history(history: VersionedTable, full_days: int = 2) -> int:
    """Keep every poll of the newest ``full_days`` dates, and before them the last one of each station and hour.

    Rows without a poll time stay. Days thinned before are left alone, unless rows
    were loaded into them since. Returns the version that history then has.
    """
    version = history.current()
    parts = [(folder, *history.part(folder)) for folder in history.versions().get(version, [])]
    days = {day for _, _, day in parts if day is not None}
    if not days:
        return version
    first_full = str(dt.date.fromisoformat(max(days)) - dt.timedelta(days=full_days - 1))
    due = {day for _, kind, day in parts if kind == LOADED and day is not None and day < first_full}
    if not due:
        return version
    replaced = [folder for folder, _, day in parts if day in due]
    hourly = history.read_folders(replaced).withColumn("hour", utc_hour(F.col("aggregation_timestamp")))
    kept = keep_greatest(hourly, ["stationcode", "hour"], ["aggregation_timestamp", "batch_stamp"])
    return history.swap(kept.withColumn(THINNED, utc_date(F.col("hour"))), THINNED, replaced)


def history_thinning(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build history from all landed polls and thin it; returns the rows left."""
    history = VersionedTable(spark, path or work_path(spark, "thinned-history"), HISTORY_ROW_SCHEMA)
    load_days(history, backfill_frame(spark, data_dir))
    thin_history(history)
    return history.read().select(*HISTORY_COLUMNS)


# Corrections ------------------------------------------------------------------

#: Positions jitter between snapshots; only a larger change, in degrees, is a correction.
JITTER_DEGREES = 0.0001
#: Folders that hold the history of all stations whose code has the same hash.
STATION_GROUP = "station_group"
STATION_GROUPS = 64


def _station_group() -> Column:
    return F.pmod(F.xxhash64("stationcode"), F.lit(STATION_GROUPS)).cast("int")


def load_by_station(history: VersionedTable, rows: DataFrame) -> int:
    """Add enriched rows to history, in one folder per group of stations."""
    return history.swap(rows.withColumn(STATION_GROUP, _station_group()), STATION_GROUP)


def corrected_stations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stations of the clean catalogue ``after`` that ``before`` lacks or describes otherwise.

    Returns the code and each detail as ``old_*`` and ``new_*``.
    """
    details = lambda stations, name: stations.select(
        "stationcode", F.struct(*STATION_DETAIL_COLUMNS).alias(name)
    ).where("stationcode is not null")
    both = details(after, "new").join(details(before, "old"), "stationcode", "left")
    old, new = F.col("old"), F.col("new")
    differs = F.col("old").isNull()
    for name in ("name", "capacity", "station_opening_hours"):
        differs |= ~old[name].eqNullSafe(new[name])
    for name in ("lat", "lon"):
        # Spark holds NaN equal to NaN and greater than any number.
        differs |= (old[name] != new[name]) & (F.abs(old[name] - new[name]) > JITTER_DEGREES)
    return both.where(differs).select(
        "stationcode", *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("old", "new") for name in STATION_DETAIL_COLUMNS)
    )


def correct_history(history: VersionedTable, corrections: DataFrame, run_ts: str | dt.datetime) -> int:
    """Give the rows of corrected stations their new details, and ``run_ts`` as their stamp.

    Rows that have the new details already stay as they are, so that a correction can
    be repeated. Folders without a corrected station are not read.
    """
    groups = {str(r[0]) for r in corrections.select(_station_group()).distinct().collect()}
    version = history.current()
    concerned = [f for f in history.versions().get(version, []) if history.part(f)[1] in groups]
    if not concerned:
        return version
    new = corrections.select("stationcode", F.struct(*(F.col(f"new_{c}").alias(c) for c in STATION_DETAIL_COLUMNS)).alias("new"))
    rows = history.read_folders(concerned).join(new, "stationcode", "left")
    changes = F.col("new").isNotNull() & ~F.struct(*STATION_DETAIL_COLUMNS).eqNullSafe(F.col("new"))
    rows = materialise(rows.withColumn("changes", changes), "corrected-rows")
    if rows.where("changes").isEmpty():
        return version
    values = {c: F.when(F.col("changes"), F.col("new")[c]).otherwise(F.col(c)) for c in STATION_DETAIL_COLUMNS}
    values["aggregation_timestamp"] = F.when(F.col("changes"), stamp_processing_time(run_ts)).otherwise(F.col("aggregation_timestamp"))
    mended = rows.select(*(values.get(c, F.col(c)).alias(c) for c in history.schema.names), _station_group().alias(STATION_GROUP))
    return history.swap(mended, STATION_GROUP, concerned)


def history_station_correction(
    spark: SparkSession,
    data_dir: str,
    known_until: str | dt.datetime = "2026-03-28T00:00:00",
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    corrected_at: str | dt.datetime = "2026-04-01T00:20:00",
    out_dir: str | None = None,
) -> DataFrame:
    """History enriched with the catalogue as of ``known_until``, then corrected by all later snapshots.

    Lists the corrected stations with their old and new details in
    ``out_dir/corrections``; returns the corrected history.
    """
    out_dir = out_dir or work_path(spark, "station-correction")
    catalogue = read_stations_raw(spark, data_dir)
    before = clean_stations_frame(catalogue.where(poll_time(F.col("timestamp")) < F.lit(as_utc_instant(known_until))))
    history = VersionedTable(spark, f"{out_dir}/history", ENRICHED_SCHEMA)
    load_by_station(history, enrich_frame(clean_availability_frame(read_availability_raw(spark, data_dir)), before, run_ts))

    overwrite_parquet(corrected_stations(before, clean_stations_frame(catalogue)), f"{out_dir}/corrections")
    correct_history(history, spark.read.parquet(f"{out_dir}/corrections"), corrected_at)
    return history.read().select(*ENRICHED_COLUMNS)


# DuckDB statements of the same results, used by the test suite --------------

HISTORY_THINNING_SQL = f"""WITH history AS ({BACKFILL_HISTORY_SQL}),
newest AS (SELECT CAST(max(aggregation_timestamp) AS DATE) AS day FROM history)
SELECT history.* FROM history, newest
QUALIFY aggregation_timestamp IS NULL OR CAST(aggregation_timestamp AS DATE) >= day - 1
  OR row_number() OVER (PARTITION BY stationcode, date_trunc('hour', aggregation_timestamp)
    ORDER BY aggregation_timestamp DESC, batch_stamp DESC) = 1"""

_KNOWN_STATIONS_SQL = CLEAN_STATIONS_SQL.replace(
    "FROM stations_raw", f"FROM (SELECT * FROM stations_raw WHERE {poll_ts_sql('timestamp')} < TIMESTAMP '2026-03-28 00:00:00')"
)
HISTORY_STATION_CORRECTION_SQL = f"""WITH enriched AS ({ENRICH_AVAILABILITY_SQL}),
before AS (SELECT * FROM ({_KNOWN_STATIONS_SQL}) WHERE stationcode IS NOT NULL),
corrected AS (
  SELECT a.stationcode FROM ({CLEAN_STATIONS_SQL}) a LEFT JOIN before b ON a.stationcode = b.stationcode
  WHERE b.stationcode IS NULL OR a.name IS DISTINCT FROM b.name OR a.capacity IS DISTINCT FROM b.capacity
    OR a.station_opening_hours IS DISTINCT FROM b.station_opening_hours
    OR (a.lat <> b.lat AND (isnan(a.lat) OR isnan(b.lat) OR abs(a.lat - b.lat) > 0.0001))
    OR (a.lon <> b.lon AND (isnan(a.lon) OR isnan(b.lon) OR abs(a.lon - b.lon) > 0.0001))
)
SELECT e.* EXCLUDE (name, capacity, lat, lon, station_opening_hours, aggregation_timestamp),
  CASE WHEN c.stationcode IS NULL THEN b.name ELSE e.name END AS name,
  CASE WHEN c.stationcode IS NULL THEN b.capacity ELSE e.capacity END AS capacity,
  CASE WHEN c.stationcode IS NULL THEN b.lat ELSE e.lat END AS lat,
  CASE WHEN c.stationcode IS NULL THEN b.lon ELSE e.lon END AS lon,
  CASE WHEN c.stationcode IS NULL THEN b.station_opening_hours ELSE e.station_opening_hours END AS station_opening_hours,
  CASE WHEN c.stationcode IS NULL THEN e.aggregation_timestamp ELSE TIMESTAMP '2026-04-01 00:20:00' END AS aggregation_timestamp
FROM enriched e LEFT JOIN corrected c ON e.stationcode = c.stationcode LEFT JOIN before b ON e.stationcode = b.stationcode"""
