"""Reports for running the service: how well it was offered, and which bikes to move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.timecols import SECONDS_PER_DAY, minutes_between, utc_date, utc_hour_of_day
from dockflow.operators.routing import van_routes
from dockflow.operators.sequences import with_previous
from dockflow.plans.geo_reports import positioned_stations
from dockflow.plans.inputs import station_snapshots
from dockflow.plans.oracle_sql import CLEAN_AVAILABILITY_CTE
from dockflow.session import materialise

#: Local time of the stations; its days have 23 or 25 hours when the clocks change.
TIME_ZONE = "Europe/Paris"
#: How long a snapshot tells a station's state if none follows.
LONGEST_MINUTES = 60


def in_service() -> Column:
    return F.col("is_installed") & F.col("is_renting") & F.col("is_returning")


def local_day(at: Column, zone: str = TIME_ZONE) -> Column:
    """Calendar day of an instant in local time, whatever the session's time zone."""
    return utc_date(F.from_utc_timestamp(at, zone))


def day_end(day: Column, zone: str = TIME_ZONE) -> Column:
    """The instant at which a local calendar day ends."""
    return F.to_utc_timestamp(F.timestamp_seconds((F.unix_date(day) + 1).cast("long") * SECONDS_PER_DAY), zone)


def split_by_local_day(spans: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Cut spans of under a day at local midnight; adds ``day`` and ``minutes``."""
    midnight = day_end(local_day(F.col(start)))
    pieces = F.array(
        F.struct(local_day(F.col(start)).alias("day"), minutes_between(F.least(end, midnight), F.col(start)).alias("minutes")),
        F.struct(
            F.date_add(local_day(F.col(start)), 1).alias("day"), minutes_between(F.greatest(end, midnight), midnight).alias("minutes")
        ),
    )
    return spans.withColumn("piece", F.explode(pieces)).select("*", "piece.*").drop("piece").where("minutes > 0")


def service_level(snapshots: DataFrame) -> DataFrame:
    """Minutes that the stations of each district were usable, empty, full or out of service, per local day.

    A snapshot's state lasts until the station's next one, for an hour at most.
    """
    state = (
        F.when(~in_service(), "out").when(F.col("num_bikes_available") == 0, "empty")
        .when(F.col("num_docks_available") == 0, "full").otherwise("usable")
    )
    rows = snapshots.where("poll_ts is not null").select("stationcode", "poll_ts", "timestamp", "arrondissement", state.alias("state"))
    spans = with_previous(rows, ["poll_ts", "arrondissement", "state"]).where("prev_poll_ts is not null").select(
        "stationcode", F.col("prev_arrondissement").alias("arrondissement"), F.col("prev_state").alias("state"),
        F.col("prev_poll_ts").alias("start"),
        F.least("poll_ts", F.col("prev_poll_ts") + F.expr(f"interval {LONGEST_MINUTES} minutes")).alias("end"),
    )
    minutes = lambda name: F.sum(F.when(F.col("state") == name, F.col("minutes")).otherwise(0.0))
    return split_by_local_day(spans).groupBy("arrondissement", "day").agg(
        F.count_distinct("stationcode").alias("n_stations"), F.sum("minutes").alias("known_minutes"),
        *(minutes(name).alias(f"{name}_minutes") for name in ("out", "empty", "full")),
        (minutes("usable") / F.sum("minutes")).alias("usable_share"),
    )


def service_level_by_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_level(station_snapshots(spark, data_dir))


def match_moves(offers: DataFrame, group: list[str]) -> DataFrame:
    """Send bikes from nearly full to nearly empty stations of one group.

    ``offers`` has ``stationcode`` and ``n_bikes``: above 0 to give, below 0 to get.
    Bikes given and bikes needed are numbered in order, the largest amount first, and
    each bike goes to the need of its number. A station thus covers a range of
    numbers; a move is where two ranges overlap, and no single bike becomes a row.
    """
    side = Window.partitionBy(*group, F.col("n_bikes") > 0).orderBy(F.desc(F.abs("n_bikes")), "stationcode")
    ends = offers.withColumn("last", F.sum(F.abs("n_bikes")).over(side.rowsBetween(Window.unboundedPreceding, 0)))
    # From the highest number down, each end is followed by the numbers below it that both ranges share.
    down = Window.partitionBy(*group).orderBy(F.desc("last"), "n_bikes")
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    station = lambda gives: F.last(F.when((F.col("n_bikes") > 0) == gives, F.col("stationcode")), ignorenulls=True).over(so_far)
    return ends.select(
        *group, station(True).alias("from_station"), station(False).alias("to_station"),
        (F.col("last") - F.coalesce(F.lead("last").over(down), F.lit(0))).alias("n_bikes"),
    ).where("n_bikes > 0 and from_station is not null and to_station is not null")


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and district, how many bikes go from which nearly full to which nearly empty station.

    Both fill up or empty to half their capacity; under a tenth of the capacity
    counts as nearly.
    """
    half = F.ceil(F.col("capacity") / 2).cast("long")
    bikes, docks = (F.col(c).cast("long") for c in ("num_bikes_available", "num_docks_available"))
    offer = F.when((docks * 10 < F.col("capacity")) & (bikes > half), bikes - half).when(bikes * 10 < F.col("capacity"), bikes - half)
    offers = station_snapshots(spark, data_dir).where(in_service() & (F.col("capacity") > 0)).select(
        "timestamp", "arrondissement", "stationcode", offer.alias("n_bikes")
    )
    return match_moves(offers.where("n_bikes <> 0"), ["timestamp", "arrondissement"])


def rebalancing_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stops of each district's van in each poll, with the bikes it takes or leaves there.

    Carries out the moves between stations whose positions are known.
    """
    points = materialise(positioned_stations(spark, data_dir).withColumnRenamed("id", "stationcode"), "station-positions")
    moves = rebalancing_moves(spark, data_dir)
    for side in ("from_station", "to_station"):
        moves = moves.join(points.select(F.col("stationcode").alias(side)), side, "left_semi")
    ends = F.inline(F.array(
        F.struct(F.col("from_station").alias("stationcode"), F.col("n_bikes").alias("bikes")),
        F.struct(F.col("to_station").alias("stationcode"), (-F.col("n_bikes")).alias("bikes")),
    ))
    poll = ["timestamp", "arrondissement"]
    amounts = moves.select(*poll, ends).groupBy(*poll, "stationcode").agg(F.sum("bikes").alias("bikes"))
    return van_routes(amounts.join(points, "stationcode"), poll)


def station_capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and week, in which share of its polls it was at least 90 % full of bikes."""
    day = utc_date(F.col("poll_ts"))
    rated = F.coalesce(F.col("capacity") > 0, F.lit(False))
    high = rated & (F.col("num_bikes_available").cast("long") * 10 >= F.col("capacity").cast("long") * 9)
    return (
        station_snapshots(spark, data_dir).groupBy("stationcode", F.date_sub(day, F.weekday(day)).alias("week"))
        .agg(F.count(F.lit(1)).alias("n_polls"), F.count_if(rated).alias("n_rated"), F.count_if(high).alias("high_polls"))
        .withColumn("high_share", F.try_divide("high_polls", "n_rated"))
    )


STATION_CAPACITY_UTILISATION_SQL = f"""WITH {CLEAN_AVAILABILITY_CTE}
SELECT stationcode, CAST(date_trunc('week', poll_ts) AS DATE) AS week, count(*) AS n_polls,
  count(*) FILTER (WHERE capacity > 0) AS n_rated,
  count(*) FILTER (WHERE capacity > 0 AND 10 * num_bikes_available::BIGINT >= 9 * capacity::BIGINT) AS high_polls,
  high_polls / nullif(n_rated, 0) AS high_share
FROM clean_availability_polled WHERE stationcode IS NOT NULL GROUP BY ALL"""


def missed_rentals_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rentals each station missed while it was empty.

    Its own departures a minute at the same hour of day, while it had bikes, stand in
    for the demand. ``unrated_minutes`` are those at hours without such a rate.
    """
    pairs = with_previous(station_snapshots(spark, data_dir), ["poll_ts", "num_bikes_available"]).select(
        "stationcode", utc_hour_of_day(F.col("prev_poll_ts")).alias("hour"),
        minutes_between(F.col("poll_ts"), F.col("prev_poll_ts")).alias("minutes"),
        F.greatest(F.col("prev_num_bikes_available") - F.col("num_bikes_available"), F.lit(0)).alias("departures"),
        ((F.col("num_bikes_available") == 0) & (F.col("prev_num_bikes_available") == 0)).alias("is_blocked"),
    ).where(F.col("minutes") <= LONGEST_MINUTES)
    total = lambda blocked, name: F.sum(F.when(F.col("is_blocked") == blocked, F.col(name)).otherwise(0))
    hours = pairs.groupBy("stationcode", "hour").agg(
        total(True, "minutes").alias("blocked"), total(False, "minutes").alias("open"),
        total(False, "departures").alias("departures"), F.count_if("is_blocked").alias("n_blocked"),
    )
    missed = F.when(F.col("open") > 0, F.col("departures") / F.col("open") * F.col("blocked")).otherwise(0.0)
    return (
        hours.groupBy("stationcode").agg(
            F.sum("blocked").alias("empty_minutes"), F.sum(F.when(F.col("open") > 0, 0.0).otherwise(F.col("blocked"))).alias("unrated_minutes"),
            F.sum(missed).alias("missed_est"), F.sum("n_blocked").alias("n_blocked"),
        ).where("n_blocked > 0").drop("n_blocked")
    )


MISSED_RENTALS_ESTIMATE_SQL = f"""WITH {CLEAN_AVAILABILITY_CTE},
pairs AS (
  SELECT stationcode, hour(lag(poll_ts) OVER w) AS hour, epoch_us(poll_ts - lag(poll_ts) OVER w) / 6e7 AS minutes,
    lag(num_bikes_available) OVER w AS before, num_bikes_available AS after
  FROM clean_availability_polled WHERE stationcode IS NOT NULL
  WINDOW w AS (PARTITION BY stationcode ORDER BY poll_ts, timestamp)
),
hours AS (
  SELECT stationcode, hour, before = 0 AND after = 0 AS is_blocked, minutes, greatest(before - after, 0) AS departures
  FROM pairs WHERE minutes <= 60
),
rates AS (
  SELECT stationcode, hour, coalesce(sum(minutes) FILTER (WHERE is_blocked), 0) AS blocked,
    nullif(coalesce(sum(minutes) FILTER (WHERE NOT is_blocked), 0), 0) AS open,
    sum(departures) FILTER (WHERE NOT is_blocked) AS departures, count(*) FILTER (WHERE is_blocked) AS n_blocked
  FROM hours GROUP BY stationcode, hour
)
SELECT stationcode, sum(blocked) AS empty_minutes, coalesce(sum(blocked) FILTER (WHERE open IS NULL), 0) AS unrated_minutes,
  coalesce(sum(departures / open * blocked), 0) AS missed_est
FROM rates GROUP BY stationcode HAVING sum(n_blocked) > 0"""
