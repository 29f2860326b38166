"""Reports over clean availability: network, district, station and time views.

Every job reads the landed availability table, cleans it (one shuffle for the
deduplication) and aggregates. Aggregations are hash or sort aggregates with
map-side partial aggregation, so a hot station or district is combined
inside each task before the shuffle. Calendar fields are computed in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.geo import is_finite
from dockflow.functions.timecols import minutes_between, utc_date, utc_hour, utc_hour_of_day
from dockflow.operators.sequences import exponential_smoothing, with_previous, with_run_id
from dockflow.plans.inputs import clean_snapshots, station_snapshots
from dockflow.plans.oracle_sql import CLEAN_AVAILABILITY_CTE as _CTE



def _distinct_codes() -> F.Column:
    return F.count_distinct(F.col("stationcode"))


def network_totals_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: stations reporting and free bikes, e-bikes and docks network-wide."""
    from dockflow.functions.timecols import poll_time

    totals = (
        clean_snapshots(spark, data_dir)
        .groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _distinct_codes().alias("n_stations"),
            F.sum(F.col("num_bikes_available")).alias("bikes_total"),
            F.sum("mechanical").alias("mechanical_total"),
            F.sum("ebike").alias("ebike_total"),
            F.sum(F.col("num_docks_available")).alias("docks_total"),
            F.count_if(F.col("is_installed")).alias("installed"),
            F.count_if(F.col("is_renting")).alias("renting"),
        )
    )
    cols = totals.columns
    return totals.select("timestamp", poll_time(F.col("timestamp")).alias("poll_ts"), *cols[1:])


def district_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and UTC hour: stations reporting, bike and dock statistics."""
    return (
        clean_snapshots(spark, data_dir)
        .withColumn("hour", utc_hour(F.col("poll_ts")))
        .groupBy("arrondissement", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _distinct_codes().alias("n_stations"),
            F.avg(F.col("num_bikes_available")).alias("bikes_avg"),
            F.min(F.col("num_bikes_available")).alias("bikes_min"),
            F.max(F.col("num_bikes_available")).alias("bikes_max"),
            F.avg(F.col("num_docks_available")).alias("docks_avg"),
            F.avg("ebike").alias("ebike_avg"),
        )
    )


def _hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        station_snapshots(spark, data_dir)
        .withColumn("hour_of_day", utc_hour_of_day(F.col("poll_ts")))
        .groupBy("stationcode", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.avg(F.col("num_bikes_available")).alias("bikes_avg"),
            F.avg((F.col("num_bikes_available") == 0).cast("double")).alias("empty_share"),
            F.avg((F.col("num_docks_available") == 0).cast("double")).alias("full_share"),
        )
    )


def station_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's typical day: mean bikes and empty/full shares per UTC hour."""
    return _hour_profile(spark, data_dir)


def station_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per station: mean free bikes for each UTC hour h00..h23.

    The pivot values are listed up front, so Spark plans a single aggregation
    without a pass to discover them.
    """
    pivoted = (
        station_snapshots(spark, data_dir)
        .withColumn("hour_of_day", utc_hour_of_day(F.col("poll_ts")))
        .groupBy("stationcode")
        .pivot("hour_of_day", list(range(24)))
        .agg(F.avg(F.col("num_bikes_available")))
    )
    return pivoted.select("stationcode", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def daily_station_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        station_snapshots(spark, data_dir)
        .withColumn("day", utc_date(F.col("poll_ts")))
        .groupBy("stationcode", "day")
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.min(F.col("num_bikes_available")).alias("bikes_min"),
            F.max(F.col("num_bikes_available")).alias("bikes_max"),
            F.avg(F.col("num_bikes_available")).alias("bikes_avg"),
            F.avg("ebike").alias("ebike_avg"),
            F.count_if(F.col("num_bikes_available") == 0).alias("empty_polls"),
            F.count_if(F.col("num_docks_available") == 0).alias("full_polls"),
            F.max("capacity").alias("capacity_max"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def daily_station_summary(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One summary row per station and UTC day, published as a table partitioned
    by day; a rerun replaces only the days it recomputes."""
    from dockflow.session import work_path
    from dockflow.sinks.parquet import replace_partitions

    summary = daily_station_summary_frame(spark, data_dir)
    out_path = out_path or work_path(spark, "daily_station_summary")
    replace_partitions(summary, out_path, ["day"])
    return spark.read.schema(summary.schema).parquet(out_path).select(*summary.columns)


def ebike_share_by_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of electric bikes among free bikes per district and UTC day."""
    agg = (
        clean_snapshots(spark, data_dir)
        .withColumn("day", utc_date(F.col("poll_ts")))
        .groupBy("arrondissement", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("num_bikes_available")).alias("bikes_total"),
            F.sum("ebike").alias("ebike_total"),
        )
    )
    share = F.when(F.col("bikes_total") != 0, F.col("ebike_total") / F.col("bikes_total"))
    return agg.withColumn("ebike_share", share)


def bike_flow_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken and returned per station and UTC hour, from changes in free
    bikes between consecutive polls at most 60 minutes apart (lower bounds)."""
    seq = with_previous(station_snapshots(spark, data_dir), ["poll_ts", "num_bikes_available"])
    gap = minutes_between(F.col("poll_ts"), F.col("prev_poll_ts"))
    delta = F.col("num_bikes_available") - F.col("prev_num_bikes_available")
    return (
        seq.where(F.col("prev_poll_ts").isNotNull() & (gap <= 60))
        .withColumn("delta", delta)
        .withColumn("hour", utc_hour(F.col("poll_ts")))
        .groupBy("stationcode", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_deltas"),
            F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(0)).cast("long").alias("departures"),
            F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(0)).cast("long").alias("arrivals"),
        )
    )


def busiest_stations_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the greatest turnover (taken + returned) per UTC day.

    ``row_number() <= k`` is planned as a group limit on both sides of the
    shuffle, so each task forwards at most k rows per day.
    """
    daily = (
        bike_flow_estimates(spark, data_dir)
        .withColumn("day", utc_date(F.col("hour")))
        .groupBy("day", "stationcode")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
        .withColumn("turnover", F.col("departures") + F.col("arrivals"))
    )
    w = Window.partitionBy("day").orderBy(F.col("turnover").desc(), F.col("stationcode").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "stationcode", "turnover", "departures", "arrivals")
    )


def rolling_hour_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's free bikes averaged over the hour up to each poll,
    the window being (t - 60 min, t] of poll time.

    A poll's window reaches at most one hour back, so rows are cut into
    hourly segments per station: each row is placed in its own hour and, as
    context only, in the next one. Every segment then computes its frames on
    its own, so no task holds a station's whole history.
    """
    rows = station_snapshots(spark, data_dir).select("stationcode", "timestamp", "num_bikes_available", "poll_ts")
    micros = F.unix_micros(F.col("poll_ts"))
    hour = F.floor(F.unix_seconds(F.col("poll_ts")) / F.lit(3600))
    placed = rows.withColumn("_seg", F.explode(F.array(
        F.struct(hour.alias("h"), F.lit(True).alias("own")),
        F.struct((hour + 1).alias("h"), F.lit(False).alias("own")),
    ))).select("*", F.col("_seg.h").alias("_h"), F.col("_seg.own").alias("_own")).drop("_seg")
    # A row without a poll time stays in its own (null) segment only.
    placed = placed.where(F.col("_own") | F.col("_h").isNotNull())
    w = (
        Window.partitionBy("stationcode", "_h")
        .orderBy(micros)
        .rangeBetween(-3_600_000_000 + 1, 0)
    )
    return placed.select(
        "stationcode",
        "timestamp",
        "num_bikes_available",
        "_own",
        F.count(F.lit(1)).over(w).alias("n_window"),
        F.avg(F.col("num_bikes_available")).over(w).alias("bikes_avg_1h"),
    ).where(F.col("_own")).drop("_own")


def poll_over_poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station snapshot with the station's previous snapshot and the change."""
    seq = with_previous(station_snapshots(spark, data_dir), ["timestamp", "num_bikes_available", "poll_ts"])
    return seq.select(
        "stationcode",
        "timestamp",
        "num_bikes_available",
        F.col("prev_timestamp"),
        F.col("prev_num_bikes_available").alias("prev_bikes"),
        (F.col("num_bikes_available") - F.col("prev_num_bikes_available")).alias("bikes_delta"),
        minutes_between(F.col("poll_ts"), F.col("prev_poll_ts")).alias("minutes_since"),
    )


def _episodes(df: DataFrame, state) -> DataFrame:
    return with_run_id(df, state).where(F.col("_state").isNotNull())


def empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive polls in which a station stayed empty or full."""
    state = (
        F.when((F.col("num_bikes_available") == 0) & (F.col("num_docks_available") > 0), F.lit("empty"))
        .when((F.col("num_docks_available") == 0) & (F.col("num_bikes_available") > 0), F.lit("full"))
    )
    runs = _episodes(station_snapshots(spark, data_dir), state)
    return (
        runs.groupBy("stationcode", "run_id")
        .agg(
            F.first("_state").alias("state"),
            F.min("poll_ts").alias("start_poll"),
            F.max("poll_ts").alias("end_poll"),
            F.count(F.lit(1)).cast("int").alias("n_polls"),
        )
        .withColumn("minutes", minutes_between(F.col("end_poll"), F.col("start_poll")))
        .select("stationcode", "state", "start_poll", "end_poll", "n_polls", "minutes")
    )


def station_downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of polls in which a station was not fully in service."""
    down = ~(F.col("is_installed") & F.col("is_renting") & F.col("is_returning"))
    runs = _episodes(station_snapshots(spark, data_dir), F.when(down, F.lit(True)))
    return (
        runs.groupBy("stationcode", "run_id")
        .agg(
            F.min("poll_ts").alias("start_poll"),
            F.max("poll_ts").alias("end_poll"),
            F.count(F.lit(1)).cast("int").alias("n_polls"),
            F.count_if(~F.col("is_installed")).cast("int").alias("not_installed"),
            F.count_if(~F.col("is_renting")).cast("int").alias("not_renting"),
        )
        .drop("run_id")
    )


def district_empty_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of each district ranked by how often they were found empty."""
    per_station = (
        station_snapshots(spark, data_dir)
        .groupBy("arrondissement", "stationcode")
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.avg((F.col("num_bikes_available") == 0).cast("double")).alias("empty_share"),
        )
    )
    w = Window.partitionBy("arrondissement").orderBy(F.col("empty_share").desc())
    return per_station.withColumn("empty_rank", F.dense_rank().over(w).cast("int"))


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, district and network subtotals in one table; ``level`` tells a
    subtotal from a group whose own key is null."""
    gid = F.grouping_id("arrondissement", "stationcode")
    return (
        clean_snapshots(spark, data_dir)
        .rollup("arrondissement", "stationcode")
        .agg(
            gid.alias("_gid"),
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.col("num_bikes_available")).alias("bikes_avg"),
            F.avg(F.col("num_docks_available")).alias("docks_avg"),
        )
        .select(
            F.when(F.col("_gid") == 0, "station").when(F.col("_gid") == 1, "district")
            .otherwise("total").alias("level"),
            "arrondissement", "stationcode", "n_rows", "bikes_avg", "docks_avg",
        )
    )


def capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose free bikes plus free docks exceed their stated capacity."""
    excess = F.col("num_bikes_available").cast("long") + F.col("num_docks_available").cast("long") - F.col("capacity").cast("long")
    return (
        station_snapshots(spark, data_dir)
        .where(F.col("capacity").isNotNull())
        .groupBy("stationcode")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(excess > 0).alias("n_over"),
            F.max(excess).cast("int").alias("max_excess"),
        )
        .where(F.col("n_over") > 0)
    )


def _lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        station_snapshots(spark, data_dir)
        .where(F.col("event_ts").isNotNull())
        .withColumn("lag", minutes_between(F.col("poll_ts"), F.col("event_ts")))
    )


def reporting_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how far the last report lags the poll, in minutes.

    Rows are first counted by station and lag. The median is the mean of the two
    lags at which the running count reaches the middle rows.
    """
    counts = _lag_rows(spark, data_dir).groupBy("stationcode", "lag").agg(F.count(F.lit(1)).alias("_k"))
    totals = counts.groupBy("stationcode").agg(
        F.sum("_k").alias("n"),
        F.min("lag").alias("lag_min"),
        F.max("lag").alias("lag_max"),
        (F.sum(F.col("lag") * F.col("_k")) / F.sum("_k")).alias("lag_avg"),
    )
    upward = Window.partitionBy("stationcode").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select("stationcode", "lag", F.sum("_k").over(upward).alias("_upto"))
    at = lambda row: F.min(F.when(F.col("_upto") >= row, F.col("lag")))
    medians = running.join(totals.select("stationcode", "n"), "stationcode").groupBy("stationcode").agg(
        ((at(F.ceil(F.col("n") / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2).alias("lag_median")
    )
    return totals.join(medians, "stationcode")


def stale_stations(spark: SparkSession, data_dir: str, limit_minutes: float = 60.0) -> DataFrame:
    """Stations whose report lagged the poll by more than an hour, and when."""
    stale = F.col("lag") > limit_minutes
    return (
        _lag_rows(spark, data_dir)
        .groupBy("stationcode")
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.count_if(stale).alias("n_stale"),
            F.min(F.when(stale, F.col("poll_ts"))).alias("first_stale"),
            F.max(F.when(stale, F.col("poll_ts"))).alias("last_stale"),
            F.max(F.when(stale, F.col("lag"))).alias("max_lag_minutes"),
        )
        .where(F.col("n_stale") > 0)
    )


def data_freshness_per_poll(spark: SparkSession, data_dir: str, fresh_minutes: float = 30.0) -> DataFrame:
    """Per poll: share of snapshots whose report is at most 30 minutes old."""
    age = minutes_between(F.col("poll_ts"), F.col("event_ts"))
    fresh = F.col("event_ts").isNotNull() & (age >= 0) & (age <= fresh_minutes)
    return (
        clean_snapshots(spark, data_dir)
        .groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(fresh).alias("fresh_rows"),
            F.count_if(F.col("event_ts").isNull()).alias("no_time_rows"),
        )
        .withColumn("fresh_share", F.col("fresh_rows") / F.col("n_rows"))
    )


def rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and district: stations nearly empty or nearly full (under a
    tenth of capacity, compared exactly in integers) and the bikes to move."""
    cap = F.col("capacity")
    near_empty = F.col("num_bikes_available").cast("long") * 10 < cap
    near_full = F.col("num_docks_available").cast("long") * 10 < cap
    half = F.ceil(cap / 2)
    return (
        clean_snapshots(spark, data_dir)
        .where((cap > 0) & F.col("is_installed"))
        .groupBy("timestamp", "arrondissement")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.count_if(near_empty).alias("near_empty"),
            F.count_if(near_full).alias("near_full"),
            F.sum(F.when(near_full, F.col("num_bikes_available") - half).otherwise(0)).cast("long").alias("surplus"),
            F.sum(F.when(near_empty, half - F.col("num_bikes_available")).otherwise(0)).cast("long").alias("deficit"),
        )
    )


def anomaly_zscore_flags(spark: SparkSession, data_dir: str, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Snapshots whose free bikes lie more than three population standard
    deviations from the station's mean (stations with at least 10 rows).

    Station statistics are an aggregate joined back to the rows, rather than
    a window over each station, so a hub station never has to sit in one task.
    """
    rows = station_snapshots(spark, data_dir)
    stats = (
        rows.groupBy("stationcode")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(F.col("num_bikes_available")).alias("mean"),
            F.stddev_pop(F.col("num_bikes_available")).alias("sd"),
        )
        .where((F.col("_n") >= min_rows) & (F.col("sd") > 0))
    )
    z = (F.col("num_bikes_available") - F.col("mean")) / F.col("sd")
    return (
        rows.join(stats, "stationcode")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > z_limit)
        .select("stationcode", "timestamp", "num_bikes_available", "mean", "sd", "z")
    )


def fill_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of fill ratio per district
    (linear interpolation between neighbours)."""
    pct = F.percentile(F.col("fill"), F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    return (
        clean_snapshots(spark, data_dir)
        .where(F.col("capacity") > 0)
        .withColumn("fill", F.col("num_bikes_available") / F.col("capacity"))
        .groupBy("arrondissement")
        .agg(F.count(F.lit(1)).alias("n_rows"), pct.alias("_p"))
        .select(
            "arrondissement", "n_rows",
            F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"),
        )
    )


def grid_cell_hourly(spark: SparkSession, data_dir: str, cell_lat: float = 0.005, cell_lon: float = 0.0075) -> DataFrame:
    """Free bikes and docks per fixed grid cell and UTC hour, for heat maps."""
    return (
        clean_snapshots(spark, data_dir)
        .where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
        .withColumn("cell_y", F.floor(F.col("lat") / cell_lat).cast("long"))
        .withColumn("cell_x", F.floor(F.col("lon") / cell_lon).cast("long"))
        .withColumn("hour", utc_hour(F.col("poll_ts")))
        .groupBy("cell_y", "cell_x", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _distinct_codes().alias("n_stations"),
            F.sum(F.col("num_bikes_available")).alias("bikes_total"),
            F.sum(F.col("num_docks_available")).alias("docks_total"),
        )
    )


def smoothed_bikes(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed free bikes along each station's polls:
    s_1 = b_1, s_i = alpha * b_i + (1 - alpha) * s_(i-1).

    The recurrence runs over range-partitioned segments of each station's
    polls and is stitched across segments (see ``exponential_smoothing``).
    """
    rows = station_snapshots(spark, data_dir).select(
        "stationcode", "timestamp", "num_bikes_available", "poll_ts"
    )
    return exponential_smoothing(rows, "num_bikes_available", alpha).select(
        "stationcode", "timestamp", "num_bikes_available", "smoothed"
    )


# DuckDB statements of the same reports, used by the test suite ---------------

_PRE = f"WITH {_CTE}"
_KNOWN = "clean_availability_polled WHERE stationcode IS NOT NULL"
_MIN = "(epoch_us({a}) - epoch_us({b})) / 60000000.0"

NETWORK_TOTALS_PER_POLL_SQL = f"""{_PRE}
SELECT timestamp, min(poll_ts) AS poll_ts, count(*) AS n_rows, count(DISTINCT stationcode) AS n_stations,
  sum(num_bikes_available) AS bikes_total, sum(mechanical) AS mechanical_total,
  sum(ebike) AS ebike_total, sum(num_docks_available) AS docks_total,
  count(*) FILTER (WHERE is_installed) AS installed, count(*) FILTER (WHERE is_renting) AS renting
FROM clean_availability_polled GROUP BY timestamp"""

DISTRICT_HOURLY_AVAILABILITY_SQL = f"""{_PRE}
SELECT arrondissement, date_trunc('hour', poll_ts) AS hour, count(*) AS n_rows,
  count(DISTINCT stationcode) AS n_stations, avg(num_bikes_available) AS bikes_avg,
  min(num_bikes_available) AS bikes_min, max(num_bikes_available) AS bikes_max,
  avg(num_docks_available) AS docks_avg, avg(ebike) AS ebike_avg
FROM clean_availability_polled GROUP BY ALL"""

STATION_HOUR_OF_DAY_PROFILE_SQL = f"""{_PRE}
SELECT stationcode, CAST(hour(poll_ts) AS INTEGER) AS hour_of_day, count(*) AS n_polls,
  avg(num_bikes_available) AS bikes_avg,
  avg(CASE WHEN num_bikes_available = 0 THEN 1.0 ELSE 0.0 END) AS empty_share,
  avg(CASE WHEN num_docks_available = 0 THEN 1.0 ELSE 0.0 END) AS full_share
FROM {_KNOWN} GROUP BY ALL"""

STATION_HOUR_PIVOT_SQL = f"""{_PRE}
SELECT stationcode, {", ".join(f"avg(num_bikes_available) FILTER (WHERE hour(poll_ts) = {h}) AS h{h:02d}" for h in range(24))}
FROM {_KNOWN} GROUP BY stationcode"""

DAILY_STATION_SUMMARY_SQL = f"""{_PRE}
SELECT stationcode, CAST(poll_ts AS DATE) AS day, count(*) AS n_polls,
  min(num_bikes_available) AS bikes_min, max(num_bikes_available) AS bikes_max,
  avg(num_bikes_available) AS bikes_avg, avg(ebike) AS ebike_avg,
  count(*) FILTER (WHERE num_bikes_available = 0) AS empty_polls,
  count(*) FILTER (WHERE num_docks_available = 0) AS full_polls,
  max(capacity) AS capacity_max, max(event_ts) AS last_event_ts
FROM {_KNOWN} GROUP BY ALL"""

EBIKE_SHARE_BY_DISTRICT_DAY_SQL = f"""{_PRE}
SELECT arrondissement, CAST(poll_ts AS DATE) AS day, count(*) AS n_rows,
  sum(num_bikes_available) AS bikes_total, sum(ebike) AS ebike_total,
  CASE WHEN sum(num_bikes_available) <> 0 THEN sum(ebike) / sum(num_bikes_available) END AS ebike_share
FROM clean_availability_polled GROUP BY ALL"""

_ORDERED = f"""ordered AS (
  SELECT *, lag(poll_ts) OVER w AS prev_poll_ts, lag(num_bikes_available) OVER w AS prev_bikes,
    lag(timestamp) OVER w AS prev_timestamp
  FROM {_KNOWN}
  WINDOW w AS (PARTITION BY stationcode ORDER BY poll_ts ASC NULLS FIRST, timestamp ASC NULLS FIRST)
)"""

_FLOWS = f"""{_PRE}, {_ORDERED},
flows AS (
  SELECT stationcode, date_trunc('hour', poll_ts) AS hour, count(*) AS n_deltas,
    sum(CASE WHEN num_bikes_available < prev_bikes THEN prev_bikes - num_bikes_available ELSE 0 END) AS departures,
    sum(CASE WHEN num_bikes_available > prev_bikes THEN num_bikes_available - prev_bikes ELSE 0 END) AS arrivals
  FROM ordered
  WHERE prev_poll_ts IS NOT NULL AND {_MIN.format(a="poll_ts", b="prev_poll_ts")} <= 60
  GROUP BY ALL
)"""

BIKE_FLOW_ESTIMATES_SQL = f"{_FLOWS} SELECT * FROM flows"

BUSIEST_STATIONS_TOPK_SQL = f"""{_FLOWS},
daily AS (
  SELECT CAST(hour AS DATE) AS day, stationcode, sum(departures) + sum(arrivals) AS turnover,
    sum(departures) AS departures, sum(arrivals) AS arrivals
  FROM flows GROUP BY ALL
)
SELECT day, CAST(rank AS INTEGER) AS rank, stationcode, turnover, departures, arrivals FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY turnover DESC, stationcode ASC) AS rank FROM daily
) WHERE rank <= 10"""

ROLLING_HOUR_AVERAGE_SQL = f"""{_PRE}
SELECT a.stationcode, a.timestamp, a.num_bikes_available, count(*) AS n_window,
  avg(b.num_bikes_available) AS bikes_avg_1h
FROM clean_availability_polled a
JOIN clean_availability_polled b ON a.stationcode = b.stationcode
  AND b.poll_ts <= a.poll_ts AND b.poll_ts > a.poll_ts - INTERVAL 60 MINUTE
GROUP BY a.stationcode, a.timestamp, a.num_bikes_available"""

POLL_OVER_POLL_CHANGES_SQL = f"""{_PRE}, {_ORDERED}
SELECT stationcode, timestamp, num_bikes_available, prev_timestamp, prev_bikes,
  num_bikes_available - prev_bikes AS bikes_delta, {_MIN.format(a="poll_ts", b="prev_poll_ts")} AS minutes_since
FROM ordered"""


def _runs_sql(state: str) -> str:
    return f"""{_PRE},
stated AS (
  SELECT *, {state} AS state,
    row_number() OVER (PARTITION BY stationcode ORDER BY poll_ts NULLS FIRST, timestamp NULLS FIRST) AS rn
  FROM {_KNOWN}
),
runs AS (
  SELECT *, rn - row_number() OVER (PARTITION BY stationcode, state ORDER BY rn) AS grp
  FROM stated WHERE state IS NOT NULL
)"""


EMPTY_FULL_EPISODES_SQL = _runs_sql(
    "CASE WHEN num_bikes_available = 0 AND num_docks_available > 0 THEN 'empty' "
    "WHEN num_docks_available = 0 AND num_bikes_available > 0 THEN 'full' END"
) + f"""
SELECT stationcode, state, min(poll_ts) AS start_poll, max(poll_ts) AS end_poll,
  CAST(count(*) AS INTEGER) AS n_polls, {_MIN.format(a="max(poll_ts)", b="min(poll_ts)")} AS minutes
FROM runs GROUP BY stationcode, state, grp"""

STATION_DOWNTIME_EPISODES_SQL = _runs_sql(
    "CASE WHEN NOT (is_installed AND is_renting AND is_returning) THEN true END"
) + """
SELECT stationcode, min(poll_ts) AS start_poll, max(poll_ts) AS end_poll, CAST(count(*) AS INTEGER) AS n_polls,
  CAST(count(*) FILTER (WHERE NOT is_installed) AS INTEGER) AS not_installed,
  CAST(count(*) FILTER (WHERE NOT is_renting) AS INTEGER) AS not_renting
FROM runs GROUP BY stationcode, grp"""

DISTRICT_EMPTY_RANK_SQL = f"""{_PRE},
s AS (
  SELECT arrondissement, stationcode, count(*) AS n_polls,
    avg(CASE WHEN num_bikes_available = 0 THEN 1.0 ELSE 0.0 END) AS empty_share
  FROM {_KNOWN} GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY arrondissement ORDER BY empty_share DESC) AS INTEGER) AS empty_rank
FROM s"""

AVAILABILITY_ROLLUP_SQL = f"""{_PRE}
SELECT CASE grouping(arrondissement, stationcode) WHEN 0 THEN 'station' WHEN 1 THEN 'district' ELSE 'total' END AS level,
  arrondissement, stationcode, count(*) AS n_rows, avg(num_bikes_available) AS bikes_avg,
  avg(num_docks_available) AS docks_avg
FROM clean_availability_polled GROUP BY ROLLUP (arrondissement, stationcode)"""

CAPACITY_MISMATCH_SQL = f"""{_PRE}
SELECT stationcode, count(*) AS n_rows,
  count(*) FILTER (WHERE num_bikes_available + num_docks_available > capacity) AS n_over,
  CAST(max(CAST(num_bikes_available AS BIGINT) + num_docks_available - capacity) AS INTEGER) AS max_excess
FROM {_KNOWN} AND capacity IS NOT NULL GROUP BY stationcode HAVING n_over > 0"""

_LAGS = f"""lags AS (
  SELECT *, {_MIN.format(a="poll_ts", b="event_ts")} AS lag FROM {_KNOWN} AND event_ts IS NOT NULL
)"""

REPORTING_LAG_STATS_SQL = f"""{_PRE}, {_LAGS}
SELECT stationcode, count(*) AS n, min(lag) AS lag_min, max(lag) AS lag_max, avg(lag) AS lag_avg,
  quantile_cont(lag, 0.5) AS lag_median
FROM lags GROUP BY stationcode"""

STALE_STATIONS_SQL = f"""{_PRE}, {_LAGS}
SELECT stationcode, count(*) AS n_polls, count(*) FILTER (WHERE lag > 60) AS n_stale,
  min(poll_ts) FILTER (WHERE lag > 60) AS first_stale, max(poll_ts) FILTER (WHERE lag > 60) AS last_stale,
  max(lag) FILTER (WHERE lag > 60) AS max_lag_minutes
FROM lags GROUP BY stationcode HAVING n_stale > 0"""

DATA_FRESHNESS_PER_POLL_SQL = f"""{_PRE}
SELECT timestamp, count(*) AS n_rows,
  count(*) FILTER (WHERE event_ts IS NOT NULL AND {_MIN.format(a="poll_ts", b="event_ts")} BETWEEN 0 AND 30) AS fresh_rows,
  count(*) FILTER (WHERE event_ts IS NULL) AS no_time_rows,
  fresh_rows / n_rows AS fresh_share
FROM clean_availability_polled GROUP BY timestamp"""

REBALANCING_NEEDS_SQL = f"""{_PRE}
SELECT timestamp, arrondissement, count(*) AS n_stations,
  count(*) FILTER (WHERE num_bikes_available < 0.1 * capacity) AS near_empty,
  count(*) FILTER (WHERE num_docks_available < 0.1 * capacity) AS near_full,
  coalesce(sum(num_bikes_available - ceil(capacity / 2)) FILTER (WHERE num_docks_available < 0.1 * capacity), 0) AS surplus,
  coalesce(sum(ceil(capacity / 2) - num_bikes_available) FILTER (WHERE num_bikes_available < 0.1 * capacity), 0) AS deficit
FROM clean_availability_polled WHERE capacity > 0 AND is_installed GROUP BY ALL"""

ANOMALY_ZSCORE_FLAGS_SQL = f"""{_PRE},
st AS (
  SELECT *, count(*) OVER s AS n, avg(num_bikes_available) OVER s AS mean,
    stddev_pop(num_bikes_available) OVER s AS sd
  FROM {_KNOWN} WINDOW s AS (PARTITION BY stationcode)
)
SELECT stationcode, timestamp, num_bikes_available, mean, sd, (num_bikes_available - mean) / sd AS z
FROM st WHERE n >= 10 AND sd > 0 AND abs(num_bikes_available - mean) > 3 * sd"""

FILL_RATIO_PERCENTILES_SQL = f"""{_PRE}
SELECT arrondissement, count(*) AS n_rows,
  quantile_cont(num_bikes_available / capacity, 0.1) AS p10,
  quantile_cont(num_bikes_available / capacity, 0.5) AS p50,
  quantile_cont(num_bikes_available / capacity, 0.9) AS p90
FROM clean_availability_polled WHERE capacity > 0 GROUP BY arrondissement"""

GRID_CELL_HOURLY_SQL = f"""{_PRE}
SELECT CAST(floor(lat / 0.005) AS BIGINT) AS cell_y, CAST(floor(lon / 0.0075) AS BIGINT) AS cell_x,
  date_trunc('hour', poll_ts) AS hour, count(*) AS n_rows, count(DISTINCT stationcode) AS n_stations,
  sum(num_bikes_available) AS bikes_total, sum(num_docks_available) AS docks_total
FROM clean_availability_polled WHERE isfinite(lat) AND isfinite(lon) GROUP BY ALL"""
