"""Repair of station codes before cleaning, which merges or loses stations with broken ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.geo import is_finite
from dockflow.functions.keys import normalize_key
from dockflow.operators.geo import nearest_within
from dockflow.plans.inputs import clean_station_table
from dockflow.schemas import AVAILABILITY_COLUMNS
from dockflow.sources.tables import read_availability_raw

RADIUS_M = 20.0
#: White space of any kind at either end, also no-break and other Unicode spaces.
SURROUNDING_SPACE = r"(?U)^\s+|\s+\z"


def repair_codes(raw: DataFrame, stations: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Give each row the code of a known station where that is certain; adds ``code_source``.

    ``given``: the code is known as it is, but for spaces around it. ``trimmed``: it is
    known without other white space around it. ``position``: it is missing, and the
    nearest known station within ``radius_m`` is taken. ``unknown``: all others keep
    their code. Every row stays, also repeated ones.
    """
    bare = lambda code: F.regexp_replace(code, SURROUNDING_SPACE, "")
    known = stations.where((F.col("stationcode") != "") & (bare("stationcode") == F.col("stationcode")))
    located = lambda df: df.where(is_finite(F.col("lat")) & is_finite(F.col("lon")) & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    rows = raw.withColumn("bare", bare("stationcode"))
    missing = F.coalesce(F.col("bare") == "", F.lit(True))

    # Few positions lack a code, however many rows they have.
    place = F.struct("lat", "lon")
    places = located(rows.where(missing)).select("lat", "lon", place.cast("string").alias("id")).distinct()
    candidates = located(known).select(F.col("stationcode").alias("id"), "lat", "lon")
    nearest = places.join(nearest_within(places, candidates, radius_m), "id").select("lat", "lon", "neighbour")

    codes = known.select(F.col("stationcode").alias("bare"), F.lit(True).alias("is_known"))
    trimmed = normalize_key(F.col("stationcode"))
    source = (
        F.when(F.col("is_known") & (trimmed == F.col("bare")), "given").when(F.col("is_known"), "trimmed")
        .when(missing & F.col("neighbour").isNotNull(), "position").otherwise("unknown")
    )
    found = rows.join(codes, "bare", "left").join(nearest, ["lat", "lon"], "left").withColumn("code_source", source)
    code = F.when(F.col("is_known"), F.col("bare")).when(F.col("code_source") == "position", F.col("neighbour")).otherwise(trimmed)
    return found.withColumn("stationcode", code).select(*AVAILABILITY_COLUMNS, "code_source")


def repair_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_codes(read_availability_raw(spark, data_dir), clean_station_table(spark, data_dir))
