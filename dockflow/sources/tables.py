"""Parquet scans of the landed tables, always with a declared schema.

A declared schema means no footer inference at plan time and a stable
contract when a producer adds columns. Filters and projections applied later
still reach the Parquet reader as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockflow.schemas import AVAILABILITY_RAW, FEED_PAGES, STATIONS_RAW


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table or folder; a missing path raises."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_availability_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "availability_raw"), AVAILABILITY_RAW)


def read_stations_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "stations_raw"), STATIONS_RAW)


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "feed_pages"), FEED_PAGES)
