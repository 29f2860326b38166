import math
import os

import pytest
from dockflow.plans import approximate
from dockflow.plans.inputs import clean_snapshots


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_heavy_hitters_meet_bounds(spark, data):
    raw = spark.read.parquet(f"{data}/availability_raw.parquet")
    n = raw.count()
    exact = {r.stationcode: r["count"] for r in raw.groupBy("stationcode").count().collect()}
    got = {r.stationcode: r for r in approximate.approx_heavy_hitter_codes(spark, data).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, r in got.items():
        assert abs(r.n_est - exact[code]) <= 0.001 * n


def test_distinct_estimates_within_three_percent(spark, data):
    from pyspark.sql import functions as F

    from dockflow.functions.timecols import poll_time, utc_date

    raw = spark.read.parquet(f"{data}/availability_raw.parquet")
    exact = {
        r.day: r.n for r in raw.withColumn("day", utc_date(poll_time(F.col("timestamp"))))
        .groupBy("day").agg(F.count_distinct(F.trim("stationcode")).alias("n")).collect()
    }
    for r in approximate.approx_distinct_stations_per_day(spark, data).collect():
        assert abs(r.stations_est - exact[r.day]) <= 0.03 * exact[r.day]


def test_quantile_estimates_within_rank_bound(spark, data):
    from pyspark.sql import functions as F

    fills = {}
    for r in (clean_snapshots(spark, data).where(F.col("capacity") > 0)
              .select("arrondissement", (F.col("num_bikes_available") / F.col("capacity")).alias("f")).collect()):
        fills.setdefault(r.arrondissement, []).append(r.f)
    for r in approximate.approx_fill_ratio_quantiles(spark, data).collect():
        values = sorted(fills[r.arrondissement])
        n = len(values)
        for q, est in ((0.5, r.p50_est), (0.9, r.p90_est)):
            assert est in values
            ranks = [i for i, v in enumerate(values) if v == est]
            assert min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= max(1, 0.01 * n)


def test_sample_is_reproducible_and_sized(spark, data):
    a = {tuple(r) for r in approximate.sampled_district_means(spark, data).collect()}
    b = {tuple(r) for r in approximate.sampled_district_means(spark, data).collect()}
    assert a == b
    total = sum(r[1] for r in a)
    sampled = sum(r[2] for r in a)
    assert 0.03 * total <= sampled <= 0.07 * total
