"""Streams over landed availability and station files.

Every job reads a folder of landed Parquet files as a file stream with the
declared schema (no inference), applies the same row-level steps as the
batch jobs, and writes to a checkpointed sink. Run with ``available_now``
to take in everything landed so far and stop, or with a processing-time
trigger (``"20 minutes"``) to follow the polling cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions.keys import normalize_key
from dockflow.functions.timecols import poll_time
from dockflow.operators.enrich import enrich_left_join, latest_per_station, project_facts
from dockflow.operators.quality import counts_non_negative, parts_match_total
from dockflow.plans.cleaning import clean_stations_frame, validate_availability_rows
from dockflow.schemas import (
    AVAILABILITY_COLUMNS,
    AVAILABILITY_RAW,
    CLEAN_AVAILABILITY_COLUMNS,
    ENRICHED_COLUMNS,
    STATIONS_RAW,
)
from dockflow.session import work_path
from dockflow.sources.tables import read_table

AVAILABILITY_GLOB = "availability_raw*.parquet"
STATIONS_GLOB = "stations_raw*.parquet"
#: Landed files that a merging stream takes in at once; each merge costs several jobs however small it is.
MERGE_BYTES = 256 << 20
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_landed_stream(spark: SparkSession, folder: str, glob: str, schema, max_bytes: int | None = None) -> DataFrame:
    """Stream what lands in ``folder`` under names like ``glob``: Parquet files, or tables of many part files.

    ``max_bytes`` bounds a micro-batch, which always takes at least one file.
    The state of new queries is kept on disk, since it has a key per station and poll.
    """
    for name, value in _STATE_ON_DISK.items():
        spark.conf.set(name, value)
    reader = spark.readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", trigger: str | None = None,
           fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start(sink)


def run(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` run to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def clean_rows_stream(raw: DataFrame) -> DataFrame:
    """Row-level cleaning of a stream, with ``poll_ts`` for the watermark."""
    return validate_availability_rows(raw).withColumn("poll_ts", poll_time(F.col("timestamp")))


def dedup_clean_stream(raw: DataFrame, delay: str = "24 hours") -> DataFrame:
    """Clean rows, one per (stationcode, timestamp), with a watermark on poll time.

    The watermark is on the poll stamp, not on ``event_ts``: a silent station
    reports old times for days and those rows must still be kept. The first
    arriving row of a key wins; keys behind the watermark are dropped and
    their state is evicted.
    """
    return (
        clean_rows_stream(raw)
        .withWatermark("poll_ts", delay)
        .dropDuplicates(["stationcode", "timestamp", "poll_ts"])
    )


def stream_snapshots_job(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Append landed availability files, unchanged and typed, to a raw stream table."""
    raw = read_landed_stream(spark, folder, AVAILABILITY_GLOB, AVAILABILITY_RAW)
    return _start(raw.select(*AVAILABILITY_COLUMNS), sink, checkpoint, trigger=trigger)


def stream_clean_dedup_job(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    raw = read_landed_stream(spark, folder, AVAILABILITY_GLOB, AVAILABILITY_RAW)
    clean = dedup_clean_stream(raw).select(*CLEAN_AVAILABILITY_COLUMNS)
    return _start(clean, sink, checkpoint, trigger=trigger)


def stream_enrich_append_job(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Enrich the cleaned stream with the current stations (read once per run)
    and append it to a streaming history.

    A stream-static left join: the station table is small and read afresh
    when the run starts, so start a new ``available_now`` run per cycle to
    pick up a refreshed catalogue. ``aggregation_timestamp`` is the start
    time of the micro-batch that wrote the row. Never point this sink at the
    batch history folder: readers of a streaming sink see only the files in
    its own log.
    """
    raw = read_landed_stream(spark, folder, AVAILABILITY_GLOB, AVAILABILITY_RAW)
    facts = project_facts(dedup_clean_stream(raw))
    stations_raw = read_table(spark, f"{folder.rstrip('/')}/stations_raw.parquet", STATIONS_RAW)
    stations = latest_per_station(clean_stations_frame(stations_raw))
    enriched = enrich_left_join(facts, stations).withColumn("aggregation_timestamp", F.current_timestamp())
    return _start(enriched.select(*ENRICHED_COLUMNS), sink, checkpoint, trigger=trigger)


def valid_distinct_rows(raw: DataFrame, delay: str) -> DataFrame:
    """Rows passing the count checks, exact repeats once, with ``poll_ts``."""
    return (
        raw.where(counts_non_negative() & parts_match_total())
        .withColumn("poll_ts", poll_time(F.col("timestamp")))
        .withWatermark("poll_ts", delay)
        .dropDuplicates([*AVAILABILITY_COLUMNS, "poll_ts"])
        .withColumn("code", normalize_key(F.col("stationcode")))
    )


def district_hourly_stream(raw: DataFrame, delay: str = "12 hours") -> DataFrame:
    """Hourly tumbling windows of poll time per district, emitted once final."""
    rows = valid_distinct_rows(raw, delay)
    return (
        rows.groupBy("arrondissement", F.window("poll_ts", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.size(F.collect_set("code")).cast("long").alias("n_stations"),
            F.avg("num_bikes_available").alias("bikes_avg"),
            F.avg("num_docks_available").alias("docks_avg"),
            F.sum("ebike").alias("ebike_total"),
        )
        .select(
            "arrondissement", F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"), "n_rows", "n_stations", "bikes_avg",
            "docks_avg", "ebike_total",
        )
    )


def stream_district_hourly_job(spark, folder, sink, checkpoint, trigger=None, glob=AVAILABILITY_GLOB) -> StreamingQuery:
    raw = read_landed_stream(spark, folder, glob, AVAILABILITY_RAW)
    return _start(district_hourly_stream(raw), sink, checkpoint, trigger=trigger)


# Jobs over a data folder: run once over what has landed, return the sink ----


def _run_to_sink(spark: SparkSession, label: str, starter, data_dir: str) -> tuple[str, str]:
    base = work_path(spark, label)
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    run(starter(spark, data_dir, sink, checkpoint))
    return sink, checkpoint


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, _ = _run_to_sink(spark, "stream_snapshots", stream_snapshots_job, data_dir)
    return spark.read.schema(AVAILABILITY_RAW).parquet(sink)


def stream_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, _ = _run_to_sink(spark, "stream_clean_dedup", stream_clean_dedup_job, data_dir)
    return spark.read.parquet(sink).select(*CLEAN_AVAILABILITY_COLUMNS)


def stream_enrich_append(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, _ = _run_to_sink(spark, "stream_enrich_append", stream_enrich_append_job, data_dir)
    return spark.read.parquet(sink).select(*ENRICHED_COLUMNS)



# DuckDB statements of the final stream results, used by the test suite -------

_VALID_DISTINCT = """valid AS (
  SELECT DISTINCT * FROM availability_raw
  WHERE num_bikes_available >= 0 AND num_docks_available >= 0 AND mechanical >= 0 AND ebike >= 0
    AND CAST(mechanical AS BIGINT) + CAST(ebike AS BIGINT) = num_bikes_available
)"""

STREAM_NETWORK_TOTALS_SQL = f"""WITH {_VALID_DISTINCT}
SELECT timestamp, CAST(timestamp AS TIMESTAMP) AS poll_ts, count(*) AS n_rows,
  count(DISTINCT trim(stationcode, ' ')) AS n_stations, sum(num_bikes_available) AS bikes_total,
  sum(mechanical) AS mechanical_total, sum(ebike) AS ebike_total, sum(num_docks_available) AS docks_total
FROM valid GROUP BY timestamp"""

STREAM_DISTRICT_HOURLY_SQL = f"""WITH {_VALID_DISTINCT}
SELECT arrondissement, date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS window_start,
  date_trunc('hour', CAST(timestamp AS TIMESTAMP)) + INTERVAL 1 HOUR AS window_end, count(*) AS n_rows,
  count(DISTINCT trim(stationcode, ' ')) AS n_stations, avg(num_bikes_available) AS bikes_avg,
  avg(num_docks_available) AS docks_avg, sum(ebike) AS ebike_total
FROM valid GROUP BY ALL"""
