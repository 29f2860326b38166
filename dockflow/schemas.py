"""Table schemas and column lists shared by all jobs.

Column order is part of every table's contract, so the lists below are the
single source of truth for projections.
"""

from pyspark.sql import types as T

# Landed availability snapshots: one row per station record per poll.
AVAILABILITY_RAW = T.StructType([
    T.StructField("stationcode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("num_bikes_available", T.IntegerType()),
    T.StructField("num_docks_available", T.IntegerType()),
    T.StructField("mechanical", T.IntegerType()),
    T.StructField("ebike", T.IntegerType()),
    T.StructField("is_installed", T.BooleanType()),
    T.StructField("is_renting", T.BooleanType()),
    T.StructField("is_returning", T.BooleanType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("last_reported", T.StringType()),
    T.StructField("arrondissement", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# Landed station catalogue snapshots.
STATIONS_RAW = T.StructType([
    T.StructField("stationcode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("station_opening_hours", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# Archived raw pages of both feeds, one row per page request.
FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("batch_stamp", T.StringType()),
    T.StructField("feed_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AVAILABILITY_COLUMNS = AVAILABILITY_RAW.fieldNames()
STATION_COLUMNS = STATIONS_RAW.fieldNames()
COUNT_COLUMNS = ["num_bikes_available", "num_docks_available", "mechanical", "ebike"]
CLEAN_AVAILABILITY_COLUMNS = AVAILABILITY_COLUMNS + ["event_ts"]

# Fact columns kept for the enrichment join, in output order.
FACT_COLUMNS = [
    "stationcode", "event_ts", "num_bikes_available", "num_docks_available",
    "mechanical", "ebike", "is_installed", "is_renting", "is_returning",
    "last_reported", "arrondissement",
]
# Station details attached by the join, in output order (lat before lon).
STATION_DETAIL_COLUMNS = ["name", "capacity", "lat", "lon", "station_opening_hours"]
ENRICHED_COLUMNS = FACT_COLUMNS + STATION_DETAIL_COLUMNS + ["aggregation_timestamp"]
HISTORY_COLUMNS = ENRICHED_COLUMNS + ["batch_stamp"]
