"""The station dimension: version history, attribute changes, lifecycle,
codes the catalogue lacks and positions that disagree between feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.geo import haversine_m
from dockflow.functions.keys import normalize_key
from dockflow.functions.timecols import poll_time, utc_date
from dockflow.operators.dedup import keep_greatest
from dockflow.plans.inputs import clean_snapshots, clean_station_table
from dockflow.plans.oracle_sql import CLEAN_AVAILABILITY_CTE as _AV
from dockflow.plans.oracle_sql import CLEAN_STATIONS_CTE as _ST
from dockflow.plans.oracle_sql import poll_ts_sql as _poll
from dockflow.schemas import FACT_COLUMNS, STATION_COLUMNS
from dockflow.sinks.tables import merge_keep_greatest
from dockflow.sources.tables import read_availability_raw, read_stations_raw

VERSION_ATTRIBUTES = ["name", "capacity", "lat", "lon", "station_opening_hours"]
TRACKED_CHANGES = ["name", "capacity", "station_opening_hours"]


def catalogue_snapshots(stations_raw: DataFrame) -> DataFrame:
    """One catalogue row per station and snapshot time, with coordinates.

    Codes are trimmed, rows without code, coordinates or readable stamp are
    dropped, and repeats within a snapshot are resolved by the clean-stations
    survivor order.
    """
    rows = (
        stations_raw.select(*STATION_COLUMNS)
        .withColumn("stationcode", normalize_key(F.col("stationcode")))
        .where(F.col("stationcode").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .withColumn("snapshot_ts", poll_time(F.col("timestamp")))
        .where(F.col("snapshot_ts").isNotNull())
    )
    return keep_greatest(rows, ["stationcode", "snapshot_ts"], [])


def _same(a: str, prefix: str = "prev_") -> F.Column:
    return F.col(a).eqNullSafe(F.col(f"{prefix}{a}"))


def station_versions(stations_raw: DataFrame) -> DataFrame:
    """Slowly changing dimension (type 2): one row per maximal run of
    snapshots in which a station's details stayed the same."""
    return versions_from_snapshots(catalogue_snapshots(stations_raw))


def versions_from_snapshots(snaps: DataFrame) -> DataFrame:
    """Versions from one row per station and ``snapshot_ts``."""
    w = Window.partitionBy("stationcode").orderBy("snapshot_ts")
    for a in VERSION_ATTRIBUTES:
        snaps = snaps.withColumn(f"prev_{a}", F.lag(a).over(w))
    unchanged = reduce(lambda x, y: x & y, [_same(a) for a in VERSION_ATTRIBUTES])
    snaps = snaps.withColumn("_n", F.row_number().over(w))
    marked = snaps.withColumn("_start", ((F.col("_n") == 1) | ~unchanged).cast("int"))
    runs = marked.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = runs.groupBy("stationcode", "_run").agg(
        F.min(F.struct("snapshot_ts", *VERSION_ATTRIBUTES)).alias("_first"),
    )
    vw = Window.partitionBy("stationcode").orderBy("valid_from")
    return (
        versions.select(
            "stationcode", *[F.col(f"_first.{a}").alias(a) for a in VERSION_ATTRIBUTES],
            F.col("_first.snapshot_ts").alias("valid_from"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(vw))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select("stationcode", *VERSION_ATTRIBUTES, "valid_from", "valid_to", "is_current")
    )


def extend_station_dimension(spark: SparkSession, stations_raw: DataFrame, table: str) -> None:
    """Merge new catalogue snapshots into the station dimension.

    The table holds one row per station and snapshot, by day, so that snapshots
    may land in any order: versions follow from all of them on reading. Only the
    days of the new snapshots are rewritten.
    """
    merge_keep_greatest(
        spark, catalogue_snapshots(stations_raw), table, ["stationcode", "snapshot_ts"], [], part=utc_date(F.col("snapshot_ts"))
    )


def read_station_dimension(spark: SparkSession, table: str) -> DataFrame:
    """Versions of every station by all snapshots merged so far."""
    return versions_from_snapshots(spark.read.parquet(table).drop("_bucket"))


def station_history_scd2(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build (or extend) the station dimension table from the landed
    catalogue snapshots and return its versions."""
    from dockflow.session import work_path

    table = table or work_path(spark, "station_dimension")
    extend_station_dimension(spark, read_stations_raw(spark, data_dir), table)
    return read_station_dimension(spark, table)


def station_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rename, capacity change and opening-hours change between
    consecutive catalogue snapshots of a station."""
    snaps = catalogue_snapshots(read_stations_raw(spark, data_dir))
    w = Window.partitionBy("stationcode").orderBy("snapshot_ts")
    for a in TRACKED_CHANGES:
        snaps = snaps.withColumn(f"prev_{a}", F.lag(a).over(w))
    snaps = snaps.withColumn("_n", F.row_number().over(w))
    changes = F.array(*[
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(f"prev_{a}").cast("string").alias("old_value"),
            F.col(a).cast("string").alias("new_value"),
            _same(a).alias("same"),
        )
        for a in TRACKED_CHANGES
    ])
    return (
        snaps.where(F.col("_n") > 1)
        .select("stationcode", "snapshot_ts", F.explode(changes).alias("c"))
        .where(~F.col("c.same"))
        .select(
            "stationcode", "c.attribute", "c.old_value", "c.new_value",
            F.col("snapshot_ts").alias("changed_at"),
        )
    )


def station_lifecycle(spark: SparkSession, data_dir: str, gone_after_hours: int = 6) -> DataFrame:
    """First and last appearance of every code in each feed, and its status."""
    def spans(df: DataFrame, first: str, last: str) -> DataFrame:
        return (
            df.select(normalize_key(F.col("stationcode")).alias("stationcode"),
                      poll_time(F.col("timestamp")).alias("t"))
            .where(F.col("stationcode").isNotNull())
            .groupBy("stationcode")
            .agg(F.min("t").alias(first), F.max("t").alias(last), F.lit(True).alias(f"_{first}"))
        )

    avail = read_availability_raw(spark, data_dir)
    latest = avail.select(F.max(poll_time(F.col("timestamp")))).scalar()
    cat = spans(read_stations_raw(spark, data_dir), "first_catalogue", "last_catalogue")
    rep = spans(avail, "first_report", "last_report")
    both = cat.join(rep, "stationcode", "full")
    gone = F.col("last_report") < latest - F.expr(f"INTERVAL {gone_after_hours} HOURS")
    status = (
        F.when(F.col("_first_report").isNull(), "catalogue_only")
        .when(F.col("_first_catalogue").isNull(), "unlisted")
        .when(gone, "gone")
        .otherwise("active")
    )
    return both.select(
        "stationcode", "first_catalogue", "last_catalogue", "first_report", "last_report",
        status.alias("status"),
    )


def unknown_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability codes the clean catalogue does not know, with their span
    and whether the raw catalogue lists them at all."""
    facts = clean_snapshots(spark, data_dir).where(F.col("stationcode").isNotNull())
    known = clean_station_table(spark, data_dir).select("stationcode")
    in_raw = (
        read_stations_raw(spark, data_dir)
        .select(normalize_key(F.col("stationcode")).alias("stationcode"))
        .where(F.col("stationcode").isNotNull())
        .distinct()
        .withColumn("in_raw_stations", F.lit(True))
    )
    return (
        facts.join(known, "stationcode", "left_anti")
        .groupBy("stationcode")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(F.struct("poll_ts", "timestamp")).getField("timestamp").alias("first_stamp"),
            F.max(F.struct("poll_ts", "timestamp")).getField("timestamp").alias("last_stamp"),
        )
        .join(in_raw, "stationcode", "left")
        .withColumn("in_raw_stations", F.coalesce(F.col("in_raw_stations"), F.lit(False)))
    )


def coordinate_drift(spark: SparkSession, data_dir: str, limit_m: float = 50.0) -> DataFrame:
    """Stations whose latest availability position lies more than 50 m from
    their catalogue position (swapped or zero positions show up here)."""
    positioned = (
        clean_snapshots(spark, data_dir)
        .where(F.col("stationcode").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
    order = ["poll_ts", "event_ts", "name", "num_bikes_available", "num_docks_available",
             "mechanical", "ebike", "is_installed", "is_renting", "is_returning", "lon", "lat",
             "last_reported", "arrondissement", "capacity", "timestamp"]
    latest = keep_greatest(positioned.select("stationcode", *order), ["stationcode"], order).select(
        "stationcode", F.col("lat").alias("avail_lat"), F.col("lon").alias("avail_lon")
    )
    stations = clean_station_table(spark, data_dir).select(
        "stationcode", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon")
    )
    dist = haversine_m(F.col("avail_lat"), F.col("avail_lon"), F.col("station_lat"), F.col("station_lon"))
    return (
        latest.join(stations, "stationcode")
        .withColumn("distance_m", dist)
        .where(F.col("distance_m") > limit_m)
    )


def _utc_hour(time: F.Column | str) -> F.Column:
    return F.floor(F.unix_seconds(time) / 3600)


def as_of_station_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean snapshot with the station version valid at its poll time.

    Positions jitter, so a station can have a version per snapshot. Versions
    are listed under every UTC hour they are valid in, and facts join on code
    and hour: a fact meets only the versions of its own hour, however long the
    history is. The left join keeps facts no version covers.
    """
    facts = clean_snapshots(spark, data_dir).select(*FACT_COLUMNS, "poll_ts")
    facts = facts.withColumn("hour", _utc_hour("poll_ts"))
    last_hour = read_availability_raw(spark, data_dir).select(F.max(_utc_hour(poll_time(F.col("timestamp"))))).scalar()
    versions = (
        station_versions(read_stations_raw(spark, data_dir))
        .withColumn("_first", _utc_hour("valid_from"))
        .withColumn("_last", F.coalesce(_utc_hour("valid_to"), last_hour))
        .where(F.col("_first") <= F.col("_last"))
        .select(
            F.col("stationcode").alias("v_code"), *VERSION_ATTRIBUTES, "valid_from", "valid_to",
            F.explode(F.sequence("_first", "_last")).alias("v_hour"),
        )
    )
    cond = (
        (facts["stationcode"] == versions["v_code"])
        & (facts["hour"] == versions["v_hour"])
        & (versions["valid_from"] <= facts["poll_ts"])
        & (versions["valid_to"].isNull() | (facts["poll_ts"] < versions["valid_to"]))
    )
    return facts.join(versions, cond, "left").select(*FACT_COLUMNS, *VERSION_ATTRIBUTES, "valid_from")



# DuckDB statements of the same reports, used by the test suite ---------------

_SNAPSHOTS = f"""snaps AS (
  SELECT * FROM (
    SELECT trim(stationcode, ' ') AS stationcode, name, capacity, lon, lat, station_opening_hours, timestamp,
      {_poll('timestamp')} AS snapshot_ts
    FROM stations_raw
  ) WHERE stationcode IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND snapshot_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, snapshot_ts ORDER BY name DESC NULLS LAST,
    capacity DESC NULLS LAST, lon DESC NULLS LAST, lat DESC NULLS LAST,
    station_opening_hours DESC NULLS LAST, timestamp DESC NULLS LAST) = 1
)"""

_VERSIONS = f"""{_SNAPSHOTS},
marked AS (
  SELECT *, lag(name) OVER w AS p_name, lag(capacity) OVER w AS p_capacity, lag(lat) OVER w AS p_lat,
    lag(lon) OVER w AS p_lon, lag(station_opening_hours) OVER w AS p_hours, row_number() OVER w AS rn
  FROM snaps WINDOW w AS (PARTITION BY stationcode ORDER BY snapshot_ts)
),
starts AS (
  SELECT * FROM marked WHERE rn = 1 OR name IS DISTINCT FROM p_name OR capacity IS DISTINCT FROM p_capacity
    OR lat IS DISTINCT FROM p_lat OR lon IS DISTINCT FROM p_lon OR station_opening_hours IS DISTINCT FROM p_hours
),
versions AS (
  SELECT stationcode, name, capacity, lat, lon, station_opening_hours, snapshot_ts AS valid_from,
    lead(snapshot_ts) OVER (PARTITION BY stationcode ORDER BY snapshot_ts) AS valid_to
  FROM starts
)"""

STATION_HISTORY_SCD2_SQL = f"WITH {_VERSIONS} SELECT *, valid_to IS NULL AS is_current FROM versions"

STATION_ATTRIBUTE_CHANGES_SQL = f"""WITH {_SNAPSHOTS},
marked AS (
  SELECT *, lag(name) OVER w AS p_name, lag(capacity) OVER w AS p_capacity,
    lag(station_opening_hours) OVER w AS p_hours, row_number() OVER w AS rn
  FROM snaps WINDOW w AS (PARTITION BY stationcode ORDER BY snapshot_ts)
)
SELECT stationcode, 'name' AS attribute, p_name AS old_value, name AS new_value, snapshot_ts AS changed_at
  FROM marked WHERE rn > 1 AND name IS DISTINCT FROM p_name
UNION ALL SELECT stationcode, 'capacity', CAST(p_capacity AS VARCHAR), CAST(capacity AS VARCHAR), snapshot_ts
  FROM marked WHERE rn > 1 AND capacity IS DISTINCT FROM p_capacity
UNION ALL SELECT stationcode, 'station_opening_hours', p_hours, station_opening_hours, snapshot_ts
  FROM marked WHERE rn > 1 AND station_opening_hours IS DISTINCT FROM p_hours"""

STATION_LIFECYCLE_SQL = f"""WITH
cat AS (
  SELECT trim(stationcode, ' ') AS stationcode, min({_poll('timestamp')}) AS first_catalogue,
    max({_poll('timestamp')}) AS last_catalogue
  FROM stations_raw WHERE stationcode IS NOT NULL GROUP BY 1
),
rep AS (
  SELECT trim(stationcode, ' ') AS stationcode, min({_poll('timestamp')}) AS first_report,
    max({_poll('timestamp')}) AS last_report
  FROM availability_raw WHERE stationcode IS NOT NULL GROUP BY 1
),
latest AS (SELECT max({_poll('timestamp')}) AS t FROM availability_raw)
SELECT coalesce(cat.stationcode, rep.stationcode) AS stationcode, first_catalogue, last_catalogue,
  first_report, last_report,
  CASE WHEN rep.stationcode IS NULL THEN 'catalogue_only' WHEN cat.stationcode IS NULL THEN 'unlisted'
    WHEN last_report < (SELECT t FROM latest) - INTERVAL 6 HOUR THEN 'gone' ELSE 'active' END AS status
FROM cat FULL JOIN rep ON cat.stationcode = rep.stationcode"""

UNKNOWN_STATION_CODES_SQL = f"""WITH {_AV}, {_ST}
SELECT stationcode, count(*) AS n_rows, arg_min(timestamp, (poll_ts, timestamp)) AS first_stamp,
  arg_max(timestamp, (poll_ts, timestamp)) AS last_stamp,
  stationcode IN (SELECT trim(stationcode, ' ') FROM stations_raw WHERE stationcode IS NOT NULL) AS in_raw_stations
FROM clean_availability_polled
WHERE stationcode IS NOT NULL AND stationcode NOT IN (SELECT stationcode FROM clean_stations WHERE stationcode IS NOT NULL)
GROUP BY stationcode"""

_HAVERSINE = """2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"""

COORDINATE_DRIFT_SQL = f"""WITH {_AV}, {_ST},
latest AS (
  SELECT stationcode, lat AS avail_lat, lon AS avail_lon FROM clean_availability_polled
  WHERE stationcode IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY poll_ts DESC NULLS LAST,
    event_ts DESC NULLS LAST, name DESC NULLS LAST, num_bikes_available DESC NULLS LAST,
    num_docks_available DESC NULLS LAST, mechanical DESC NULLS LAST, ebike DESC NULLS LAST,
    is_installed DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST,
    lon DESC NULLS LAST, lat DESC NULLS LAST, last_reported DESC NULLS LAST,
    arrondissement DESC NULLS LAST, capacity DESC NULLS LAST, timestamp DESC NULLS LAST) = 1
),
pairs AS (
  SELECT l.*, s.lat AS station_lat, s.lon AS station_lon,
    {_HAVERSINE.format(lat1="l.avail_lat", lon1="l.avail_lon", lat2="s.lat", lon2="s.lon")} AS distance_m
  FROM latest l JOIN clean_stations s USING (stationcode)
)
SELECT * FROM pairs WHERE distance_m > 50"""

AS_OF_STATION_ENRICH_SQL = f"""WITH {_AV}, {_VERSIONS}
SELECT a.stationcode, a.event_ts, a.num_bikes_available, a.num_docks_available, a.mechanical, a.ebike,
  a.is_installed, a.is_renting, a.is_returning, a.last_reported, a.arrondissement,
  v.name, v.capacity, v.lat, v.lon, v.station_opening_hours, v.valid_from
FROM clean_availability_polled a LEFT JOIN versions v ON a.stationcode = v.stationcode
  AND v.valid_from <= a.poll_ts AND (v.valid_to IS NULL OR a.poll_ts < v.valid_to)"""
