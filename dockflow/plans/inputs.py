"""Cleaned inputs shared by the report jobs, built lazily from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.timecols import poll_time
from dockflow.plans.cleaning import clean_availability_frame, clean_stations_frame
from dockflow.sources.tables import read_availability_raw, read_stations_raw


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean availability with ``poll_ts``, the batch stamp read as UTC."""
    clean = clean_availability_frame(read_availability_raw(spark, data_dir))
    return clean.withColumn("poll_ts", poll_time(F.col("timestamp")))


def station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean availability rows of known (non-null) station codes, with poll_ts."""
    return clean_snapshots(spark, data_dir).where(F.col("stationcode").isNotNull())


def clean_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stations_frame(read_stations_raw(spark, data_dir))
