"""DuckDB SQL that states what the cleaning and enrichment jobs compute.

The statements run over views named after the landed tables
(``availability_raw``, ``stations_raw``, ``feed_pages``). They are written
independently of the Spark code, row by row with window functions, and the
test suite compares each job with its statement. Report-specific statements
live beside their jobs and start from the common table expressions here.
"""

# Strict report-time shape and batch-stamp shape (same rules as the jobs).
REPORT_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
POLL_STAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Report time as a naive UTC timestamp, null unless strictly shaped.
EVENT_TS_SQL = f"""CASE WHEN regexp_full_match(last_reported, '{REPORT_TIME_RE}')
  THEN timezone('UTC', try_strptime(replace(last_reported, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END"""


def poll_ts_sql(column: str) -> str:
    """Batch stamp text as a naive UTC timestamp, null when unreadable."""
    return f"CASE WHEN regexp_full_match({column}, '{POLL_STAMP_RE}') THEN try_cast({column} AS TIMESTAMP) END"


CLEAN_AVAILABILITY_CTE = f"""
valid_availability AS (
  SELECT trim(stationcode, ' ') AS stationcode, name, num_bikes_available, num_docks_available,
         mechanical, ebike, is_installed, is_renting, is_returning, lon, lat, last_reported,
         arrondissement, capacity, timestamp, {EVENT_TS_SQL} AS event_ts
  FROM availability_raw
  WHERE num_bikes_available >= 0 AND num_docks_available >= 0 AND mechanical >= 0 AND ebike >= 0
    AND CAST(mechanical AS BIGINT) + CAST(ebike AS BIGINT) = num_bikes_available
),
clean_availability AS (
  SELECT * FROM valid_availability
  QUALIFY row_number() OVER (
    PARTITION BY stationcode, timestamp
    ORDER BY event_ts DESC NULLS LAST, name DESC NULLS LAST, num_bikes_available DESC NULLS LAST,
      num_docks_available DESC NULLS LAST, mechanical DESC NULLS LAST, ebike DESC NULLS LAST,
      is_installed DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST,
      lon DESC NULLS LAST, lat DESC NULLS LAST, last_reported DESC NULLS LAST,
      arrondissement DESC NULLS LAST, capacity DESC NULLS LAST) = 1
),
clean_availability_polled AS (
  SELECT *, {poll_ts_sql('timestamp')} AS poll_ts FROM clean_availability
)"""

STATION_ORDER_SQL = """poll_ts DESC NULLS LAST, name DESC NULLS LAST, capacity DESC NULLS LAST,
      lon DESC NULLS LAST, lat DESC NULLS LAST, station_opening_hours DESC NULLS LAST,
      timestamp DESC NULLS LAST"""

CLEAN_STATIONS_CTE = f"""
trimmed_stations AS (
  SELECT trim(stationcode, ' ') AS stationcode, name, capacity, lon, lat, station_opening_hours,
         timestamp, {poll_ts_sql('timestamp')} AS poll_ts
  FROM stations_raw
),
clean_stations AS (
  SELECT stationcode, name, capacity, lon, lat, station_opening_hours, timestamp
  FROM trimmed_stations WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY {STATION_ORDER_SQL}) = 1
)"""

CLEAN_AVAILABILITY_SQL = f"""WITH {CLEAN_AVAILABILITY_CTE}
SELECT stationcode, name, num_bikes_available, num_docks_available, mechanical, ebike,
  is_installed, is_renting, is_returning, lon, lat, last_reported, arrondissement, capacity,
  timestamp, event_ts
FROM clean_availability"""

CLEAN_STATIONS_SQL = f"WITH {CLEAN_STATIONS_CTE} SELECT * FROM clean_stations"

LATEST_STATION_INFO_SQL = f"""WITH {CLEAN_STATIONS_CTE}
SELECT stationcode, name, capacity, lat, lon, station_opening_hours FROM trimmed_stations
QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY {STATION_ORDER_SQL}) = 1"""


def enriched_sql(run_ts: str) -> str:
    """Enrichment with a fixed run time given as naive UTC ISO text."""
    return f"""WITH {CLEAN_AVAILABILITY_CTE}, {CLEAN_STATIONS_CTE}
SELECT a.stationcode, a.event_ts, a.num_bikes_available, a.num_docks_available, a.mechanical,
  a.ebike, a.is_installed, a.is_renting, a.is_returning, a.last_reported, a.arrondissement,
  s.name, s.capacity, s.lat, s.lon, s.station_opening_hours,
  TIMESTAMP '{run_ts.replace("T", " ")}' AS aggregation_timestamp
FROM clean_availability a LEFT JOIN clean_stations s ON a.stationcode = s.stationcode"""


ENRICH_AVAILABILITY_SQL = enriched_sql("2026-04-01T00:00:00")

QUARANTINE_INVALID_AVAILABILITY_SQL = """
SELECT *, CASE
  WHEN num_bikes_available IS NULL OR num_docks_available IS NULL OR mechanical IS NULL OR ebike IS NULL
    THEN 'null_count'
  WHEN num_bikes_available < 0 OR num_docks_available < 0 OR mechanical < 0 OR ebike < 0
    THEN 'negative_count'
  WHEN CAST(mechanical AS BIGINT) + CAST(ebike AS BIGINT) <> num_bikes_available THEN 'parts_mismatch'
  END AS reason
FROM availability_raw
WHERE reason IS NOT NULL"""

PREVIEW_ROWS_SQL = f"""{CLEAN_AVAILABILITY_SQL}
ORDER BY stationcode ASC NULLS FIRST, timestamp ASC NULLS FIRST LIMIT 20"""

STAGE_ROW_COUNTS_SQL = f"""WITH {CLEAN_AVAILABILITY_CTE}, {CLEAN_STATIONS_CTE},
joined AS (
  SELECT a.stationcode, s.stationcode IS NULL AS no_station
  FROM clean_availability a LEFT JOIN clean_stations s ON a.stationcode = s.stationcode
)
SELECT 'availability' AS dataset, 'raw' AS stage, count(*) AS n_rows FROM availability_raw
UNION ALL SELECT 'availability', 'non_negative', count(*) FROM availability_raw
  WHERE num_bikes_available >= 0 AND num_docks_available >= 0 AND mechanical >= 0 AND ebike >= 0
UNION ALL SELECT 'availability', 'parts_match', count(*) FROM valid_availability
UNION ALL SELECT 'availability', 'deduplicated', count(*) FROM clean_availability
UNION ALL SELECT 'stations', 'raw', count(*) FROM stations_raw
UNION ALL SELECT 'stations', 'has_coordinates', count(*) FROM stations_raw
  WHERE lat IS NOT NULL AND lon IS NOT NULL
UNION ALL SELECT 'stations', 'deduplicated', count(*) FROM clean_stations
UNION ALL SELECT 'enriched', 'joined', count(*) FROM joined
UNION ALL SELECT 'enriched', 'no_station', count(*) FROM joined WHERE no_station"""
