"""Estimates with stated error bounds: distinct stations, quantiles, heavy
hitters and a stratified sample.

Each runs over the whole input; the estimates trade exactness for bounded
memory per group (sketches) or for a smaller working set (sampling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.keys import normalize_key
from dockflow.functions.timecols import poll_time, utc_date
from dockflow.plans.inputs import clean_snapshots
from dockflow.sources.tables import read_availability_raw

# Relative standard deviation of the distinct-count sketch (HyperLogLog++):
# 1% keeps every day's estimate well inside a 3% error.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact row count and a HyperLogLog estimate of distinct codes.

    The sketch is merged map-side, so each task sends one small register
    array per day instead of its distinct codes.
    """
    raw = read_availability_raw(spark, data_dir)
    return (
        raw.withColumn("day", utc_date(poll_time(F.col("timestamp"))))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(normalize_key(F.col("stationcode")), DISTINCT_RSD).alias("stations_est"),
        )
    )


def approx_fill_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile fill ratio per district from a quantile
    sketch; each estimate is one of the group's values within 0.01% of n in rank."""
    q = F.percentile_approx(F.col("fill"), F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY)
    return (
        clean_snapshots(spark, data_dir)
        .where(F.col("capacity") > 0)
        .withColumn("fill", F.col("num_bikes_available") / F.col("capacity"))
        .groupBy("arrondissement")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select("arrondissement", "n_rows", F.col("_q")[0].alias("p50_est"), F.col("_q")[1].alias("p90_est"))
    )


def approx_heavy_hitter_codes(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Station codes holding at least ``min_share`` of all availability rows.

    Counting per code with map-side combining is cheaper than a sketch here:
    each task ships one count per code it saw and the output has at most
    1 / min_share rows, so the estimates are in fact exact. The total comes
    from the same scan as a scalar subquery.
    """
    raw = read_availability_raw(spark, data_dir)
    total = raw.select(F.count(F.lit(1))).scalar()
    return (
        raw.groupBy("stationcode")
        .agg(F.count(F.lit(1)).alias("n_est"))
        .withColumn("share_est", F.col("n_est") / total)
        .where(F.col("share_est") >= min_share)
    )


def bernoulli_keep(fraction: float, seed: int, *keys: str) -> F.Column:
    """Keep a row with probability ``fraction``, decided by a seeded hash of its
    key, so the sample is reproducible under any partitioning or task retry."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 53))
    return (h / F.lit(float(1 << 53))) < F.lit(fraction)


def sampled_district_means(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 20260401
) -> DataFrame:
    """Mean free bikes per district estimated from a 5% Bernoulli sample of
    clean snapshots, alongside the exact row counts."""
    clean = clean_snapshots(spark, data_dir)
    keep = bernoulli_keep(fraction, seed, "stationcode", "timestamp")
    return clean.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(keep).alias("n_sampled"),
        F.avg(F.when(keep, F.col("num_bikes_available"))).alias("bikes_mean_est"),
    )
