import pytest
from pyspark.sql import functions as F

from dockflow.plans import cleaning, oracle_sql
from dockflow.sinks.parquet import export_csv
from dockflow.sources.tables import read_availability_raw
from support import assert_same, duck


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_clean_availability_matches_sql(spark, data):
    n = assert_same(cleaning.clean_availability(spark, data), duck(data), oracle_sql.CLEAN_AVAILABILITY_SQL)
    assert n > 0


def test_clean_stations_matches_sql(spark, data):
    assert_same(cleaning.clean_stations(spark, data), duck(data), oracle_sql.CLEAN_STATIONS_SQL)


def test_latest_station_info_matches_sql(spark, data):
    assert_same(cleaning.latest_station_info(spark, data), duck(data), oracle_sql.LATEST_STATION_INFO_SQL)


def test_quarantine_matches_sql(spark, data):
    assert_same(
        cleaning.quarantine_invalid_availability(spark, data),
        duck(data),
        oracle_sql.QUARANTINE_INVALID_AVAILABILITY_SQL,
    )


def test_preview_matches_sql(spark, data):
    assert_same(cleaning.preview_rows(spark, data), duck(data), oracle_sql.PREVIEW_ROWS_SQL)


def test_quarantine_and_clean_input_partition_raw_rows(spark, data):
    raw = spark.read.parquet(f"{data}/availability_raw.parquet")
    kept = cleaning.validate_availability_rows(raw).count()
    rejected = cleaning.quarantine_frame(raw).count()
    assert kept + rejected == raw.count()


def test_cleaning_is_idempotent(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/availability_raw.parquet")
    once = cleaning.clean_availability_frame(raw)
    twice = cleaning.clean_availability_frame(once.drop("event_ts"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dedup_does_not_depend_on_partitioning(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/availability_raw.parquet")
    a = cleaning.clean_availability_frame(raw.repartition(1))
    b = cleaning.clean_availability_frame(raw.repartition(7, F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_keeps_line_breaks_and_null_marks(spark, tmp_path):
    from dockflow.sinks.parquet import export_csv, read_csv_export

    rows = [(1, "two\nlines"), (2, "\\N"), (3, None), (4, ""), (5, "\\\\N"), (6, ' "q", x ')]
    df = spark.createDataFrame(rows, "id int, name string")
    export_csv(df, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in read_csv_export(spark, str(tmp_path / "csv"), df.schema).collect()) == rows


def test_snapshots_are_not_sorted_before_they_are_distributed(spark, data):
    clean = cleaning.clean_availability_frame(read_availability_raw(spark, data))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Sort" not in plan.rpartition("Exchange")[2]


def test_csv_export_is_compressed(spark, tmp_path):
    export_csv(spark.range(3), str(tmp_path / "csv"))
    parts = [p.name for p in (tmp_path / "csv").glob("part-*")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
