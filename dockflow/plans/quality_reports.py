"""Feed quality reports over the landed tables.

They count what the cleaning rules reject, per poll or snapshot, so that
feed problems are visible before they reach history. All counts come from
one aggregation per report; a "distinct keys" count uses a distinct count of
a struct, so a null key counts as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.keys import normalize_key
from dockflow.functions.timecols import parse_event_time, poll_time, utc_slot
from dockflow.operators.quality import parts_match_total
from dockflow.plans.cleaning import clean_availability_frame
from dockflow.plans.oracle_sql import CLEAN_AVAILABILITY_CTE, EVENT_TS_SQL, poll_ts_sql
from dockflow.schemas import AVAILABILITY_COLUMNS, COUNT_COLUMNS, STATION_COLUMNS
from dockflow.sources.tables import read_availability_raw, read_stations_raw

_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _distinct_key_count(code: F.Column) -> F.Column:
    return F.count_distinct(F.struct(code.alias("k")))


def availability_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch stamp: raw rows breaking each cleaning rule, and rows kept."""
    raw = read_availability_raw(spark, data_dir)
    code = normalize_key(F.col("stationcode"))
    any_null = F.exists(F.array(*[F.col(c) for c in COUNT_COLUMNS]), lambda x: x.isNull())
    any_negative = F.exists(F.array(*[F.col(c) for c in COUNT_COLUMNS]), lambda x: x < 0)
    report = raw.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(code.isNull() | (code == "")).alias("null_code"),
        F.count_if(any_negative).alias("negative_count"),
        F.count_if(any_null).alias("null_count"),
        F.count_if(~any_null & ~parts_match_total()).alias("parts_mismatch"),
        F.count_if(parse_event_time(F.col("last_reported")).isNull()).alias("bad_report_time"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_coordinates"),
        (F.count(F.lit(1)) - _distinct_key_count(code)).alias("repeated_keys"),
    )
    kept = clean_availability_frame(raw).groupBy("timestamp").agg(F.count(F.lit(1)).alias("n_clean"))
    return report.join(kept, "timestamp", "left").withColumn(
        "n_clean", F.coalesce(F.col("n_clean"), F.lit(0)).cast("long")
    )


def last_reported_shape(text: F.Column) -> F.Column:
    """Shape class of a report time text; shapes the strict parser accepts
    count as 'other' when the date itself is impossible."""
    parses = parse_event_time(text).isNotNull()
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(f"^{_DATE_TIME}Z\\z") & parses, "utc_z")
        .when(text.rlike(f"^{_DATE_TIME}[+-]00:00\\z") & parses, "utc_offset")
        .when(text.rlike(f"^{_DATE_TIME}[+-][0-9]{{2}}:[0-9]{{2}}\\z") & parses, "offset")
        .when(text.rlike(f"^{_DATE_TIME}\\z"), "no_offset")
        .when(text.rlike(rf"^{_DATE_TIME}\.[0-9]+(Z|[+-][0-9]{{2}}:[0-9]{{2}})?\z"), "fraction")
        .otherwise("other")
    )


def last_reported_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and shape of last_reported: rows, and whether that shape parses."""
    shape = last_reported_shape(F.col("last_reported"))
    return (
        read_availability_raw(spark, data_dir)
        .groupBy("timestamp", shape.alias("shape"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("parses", F.col("shape").isin("utc_z", "utc_offset", "offset"))
    )


def missed_polls(spark: SparkSession, data_dir: str, slot_minutes: int = 20) -> DataFrame:
    """20-minute polling slots inside the landed span with no availability row.

    Only per-slot summaries are ordered: their number is set by the time span
    and the slot length, not by the data volume, so the final ordered pass
    over them is small whatever the number of stations or shards.
    """
    stamps = (
        read_availability_raw(spark, data_dir)
        .select("timestamp")
        .withColumn("poll_ts", poll_time(F.col("timestamp")))
        .where(F.col("poll_ts").isNotNull())
        .withColumn("slot", utc_slot(F.col("poll_ts"), slot_minutes))
    )
    per_slot = stamps.groupBy("slot").agg(
        F.max("timestamp").alias("slot_max"), F.min("timestamp").alias("slot_min")
    )
    step = F.expr(f"INTERVAL {slot_minutes} MINUTES")
    bounds = per_slot.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    every = bounds.select(F.explode(F.sequence("lo", "hi", step)).alias("slot"))
    timeline = every.join(per_slot, "slot", "left")
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("slot").rowsBetween(1, Window.unboundedFollowing)
    return (
        timeline.withColumn("prev_stamp", F.max("slot_max").over(before))
        .withColumn("next_stamp", F.min("slot_min").over(after))
        .where(F.col("slot_max").isNull())
        .select(
            F.col("slot").alias("slot_start"),
            (F.col("slot") + step).alias("slot_end"),
            "prev_stamp",
            "next_stamp",
        )
    )


def poll_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch stamp: exact repeated rows, and whether the poll was landed twice."""
    copies = (
        read_availability_raw(spark, data_dir)
        .groupBy(*AVAILABILITY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        copies.groupBy("timestamp")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.max("copies").alias("max_copies"),
            F.min("copies").alias("_least"),
        )
        .select(
            "timestamp", "n_rows", "n_distinct_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("repeated_rows"),
            "max_copies",
            (F.col("_least") >= 2).alias("relanded"),
        )
    )


def station_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station snapshot: missing keys, padded keys, missing or zero
    positions, missing capacity, repeated stations and exact repeats."""
    raw = read_stations_raw(spark, data_dir)
    code = normalize_key(F.col("stationcode"))
    n = F.count(F.lit(1))
    return raw.groupBy("timestamp").agg(
        n.alias("n_rows"),
        F.count_if(code.isNull() | (code == "")).alias("null_code"),
        F.count_if(F.col("stationcode") != code).alias("padded_code"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_coordinates"),
        F.count_if((F.col("lat") == 0) & (F.col("lon") == 0)).alias("zero_position"),
        F.count_if(F.col("capacity").isNull()).alias("null_capacity"),
        (n - _distinct_key_count(code)).alias("repeated_keys"),
        (n - F.count_distinct(F.struct(*STATION_COLUMNS))).alias("exact_repeats"),
    )


# DuckDB statements of the same reports, used by the test suite ---------------

AVAILABILITY_QUALITY_REPORT_SQL = f"""WITH {CLEAN_AVAILABILITY_CTE},
kept AS (SELECT timestamp, count(*) AS n_clean FROM clean_availability GROUP BY timestamp),
raw AS (SELECT *, trim(stationcode, ' ') AS code, {EVENT_TS_SQL} AS ev FROM availability_raw),
report AS (
  SELECT timestamp, count(*) AS n_rows,
    count(*) FILTER (WHERE code IS NULL OR code = '') AS null_code,
    count(*) FILTER (WHERE num_bikes_available < 0 OR num_docks_available < 0 OR mechanical < 0 OR ebike < 0) AS negative_count,
    count(*) FILTER (WHERE num_bikes_available IS NULL OR num_docks_available IS NULL OR mechanical IS NULL OR ebike IS NULL) AS null_count,
    count(*) FILTER (WHERE num_docks_available IS NOT NULL
      AND CAST(mechanical AS BIGINT) + ebike <> num_bikes_available) AS parts_mismatch,
    count(*) FILTER (WHERE ev IS NULL) AS bad_report_time,
    count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_coordinates,
    count(*) - count(DISTINCT coalesce(code, chr(0) || 'null')) AS repeated_keys
  FROM raw GROUP BY timestamp
)
SELECT report.*, coalesce(kept.n_clean, 0) AS n_clean FROM report LEFT JOIN kept USING (timestamp)"""

_DT = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

LAST_REPORTED_FORMAT_AUDIT_SQL = f"""WITH shaped AS (
  SELECT timestamp, {EVENT_TS_SQL} IS NOT NULL AS ok,
    CASE
      WHEN last_reported IS NULL THEN 'null'
      WHEN regexp_full_match(last_reported, '{_DT}Z') AND {EVENT_TS_SQL} IS NOT NULL THEN 'utc_z'
      WHEN regexp_full_match(last_reported, '{_DT}[+-]00:00') AND {EVENT_TS_SQL} IS NOT NULL THEN 'utc_offset'
      WHEN regexp_full_match(last_reported, '{_DT}[+-][0-9]{{2}}:[0-9]{{2}}') AND {EVENT_TS_SQL} IS NOT NULL THEN 'offset'
      WHEN regexp_full_match(last_reported, '{_DT}') THEN 'no_offset'
      WHEN regexp_full_match(last_reported, '{_DT}\\.[0-9]+(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') THEN 'fraction'
      ELSE 'other' END AS shape
  FROM availability_raw
)
SELECT timestamp, shape, count(*) AS n_rows, shape IN ('utc_z', 'utc_offset', 'offset') AS parses
FROM shaped GROUP BY timestamp, shape"""

MISSED_POLLS_SQL = f"""WITH stamps AS (
  SELECT timestamp, {poll_ts_sql('timestamp')} AS poll_ts FROM availability_raw
),
slotted AS (
  SELECT timestamp, poll_ts, to_timestamp(floor(epoch(poll_ts) / 1200) * 1200) AT TIME ZONE 'UTC' AS slot
  FROM stamps WHERE poll_ts IS NOT NULL
),
every AS (
  SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 20 MINUTE)) AS slot FROM slotted
)
SELECT e.slot AS slot_start, e.slot + INTERVAL 20 MINUTE AS slot_end,
  (SELECT max(timestamp) FROM slotted s WHERE s.poll_ts < e.slot) AS prev_stamp,
  (SELECT min(timestamp) FROM slotted s WHERE s.poll_ts >= e.slot + INTERVAL 20 MINUTE) AS next_stamp
FROM every e WHERE NOT EXISTS (SELECT 1 FROM slotted s WHERE s.slot = e.slot)"""

POLL_REPEAT_REPORT_SQL = """WITH copies AS (
  SELECT timestamp, count(*) AS copies FROM availability_raw GROUP BY timestamp, stationcode, name, num_bikes_available, num_docks_available, mechanical, ebike, is_installed,
    is_renting, is_returning, lon, lat, last_reported, arrondissement, capacity
)
SELECT timestamp, sum(copies) AS n_rows, count(*) AS n_distinct_rows, sum(copies) - count(*) AS repeated_rows,
  max(copies) AS max_copies, min(copies) >= 2 AS relanded
FROM copies GROUP BY timestamp"""

STATION_QUALITY_REPORT_SQL = """WITH s AS (SELECT *, trim(stationcode, ' ') AS code FROM stations_raw),
distinct_rows AS (
  SELECT timestamp, count(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (code) FROM s) GROUP BY timestamp
)
SELECT timestamp, count(*) AS n_rows,
  count(*) FILTER (WHERE code IS NULL OR code = '') AS null_code,
  count(*) FILTER (WHERE stationcode <> code) AS padded_code,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_coordinates,
  count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_position,
  count(*) FILTER (WHERE capacity IS NULL) AS null_capacity,
  count(*) - count(DISTINCT coalesce(code, chr(0) || 'null')) AS repeated_keys,
  count(*) - any_value(d.n_distinct) AS exact_repeats
FROM s JOIN distinct_rows d USING (timestamp) GROUP BY timestamp"""

