import pytest

from dockflow.plans import steps
from support import assert_same, duck

WITH_SQL = [n for n in dir(steps) if n.endswith("_SQL") and hasattr(steps, n[: -len("_SQL")].lower())]


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("sql_name", WITH_SQL)
def test_step_matches_sql(spark, request, data, sql_name):
    path = request.getfixturevalue(data)
    job = getattr(steps, sql_name[: -len("_SQL")].lower())
    assert_same(job(spark, path), duck(path), getattr(steps, sql_name))


def test_flag_parsing_follows_the_feed_rule(spark, sf_small):
    for r in steps.parse_yes_flag(spark, sf_small).collect():
        assert r.parsed == (r.raw_value is not None and r.raw_value.strip().lower() == "oui")


def test_sentinel_round_trip(spark, sf_small):
    from pyspark.sql import functions as F

    rows = steps.sentinel_to_double(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/availability_raw.parquet")
    assert rows.count() == raw.count()
    assert rows.where(F.col("lat_text") == "\\N").where(F.col("lat").isNotNull()).count() == 0
