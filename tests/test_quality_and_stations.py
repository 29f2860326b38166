import pytest

from dockflow.plans import quality_reports as q
from dockflow.plans import station_reports as s
from support import assert_same, duck

CASES = [
    (q, "availability_quality_report"),
    (q, "last_reported_format_audit"),
    (q, "missed_polls"),
    (q, "poll_repeat_report"),
    (q, "station_quality_report"),
    (s, "station_history_scd2"),
    (s, "station_attribute_changes"),
    (s, "station_lifecycle"),
    (s, "unknown_station_codes"),
    (s, "coordinate_drift"),
    (s, "as_of_station_enrich"),
]


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, request, data, module, job):
    path = request.getfixturevalue(data)
    assert_same(getattr(module, job)(spark, path), duck(path), getattr(module, job.upper() + "_SQL"))


def test_shape_classes(spark):
    from pyspark.sql import functions as F

    texts = [
        ("2025-05-27T12:00:00Z", "utc_z"),
        ("2025-05-27T12:00:00+00:00", "utc_offset"),
        ("2025-05-27T12:00:00-00:00", "utc_offset"),
        ("2025-05-27T12:00:00+02:00", "offset"),
        ("2025-05-27T12:00:00", "no_offset"),
        ("2025-05-27T12:00:00.5Z", "fraction"),
        ("2025-05-27T12:00:00.123", "fraction"),
        ("2025-02-30T12:00:00Z", "other"),
        (" 2025-05-27T12:00:00Z", "other"),
        ("", "other"),
        (None, "null"),
    ]
    df = spark.createDataFrame(texts, "t string, want string")
    got = df.select("want", q.last_reported_shape(F.col("t")).alias("got")).collect()
    assert all(r.got == r.want for r in got), got


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_dimension_extended_in_two_loads_equals_one_load(spark, request, data):
    from pyspark.sql import functions as F

    from dockflow.functions.timecols import poll_time
    from dockflow.session import work_path

    path = request.getfixturevalue(data)
    raw = spark.read.parquet(f"{path}/stations_raw.parquet")
    t = poll_time(F.col("timestamp"))
    cut = raw.select(F.percentile_approx(F.unix_seconds(t), 0.5)).first()[0]
    table = work_path(spark, "dim")
    # Later half first, then the earlier half: the merge must handle snapshots out of order.
    s.extend_station_dimension(spark, raw.where(F.unix_seconds(t) > cut), table)
    s.extend_station_dimension(spark, raw.where(~(F.unix_seconds(t) > cut) | t.isNull()), table)
    assert_same(s.read_station_dimension(spark, table), duck(path), s.STATION_HISTORY_SCD2_SQL)


def test_late_snapshot_inside_a_version_splits_it_as_in_one_load(spark):
    from dockflow.schemas import STATIONS_RAW
    from dockflow.session import work_path

    def snapshots(*rows):
        fields = {"stationcode": "s", "capacity": 10, "lat": 48.8, "lon": 2.3}
        values = [{**fields, "name": name, "timestamp": f"2025-05-01T{at}:00:00"} for at, name in rows]
        return spark.createDataFrame([tuple(v.get(f.name) for f in STATIONS_RAW.fields) for v in values], STATIONS_RAW)

    rows = [("01", "old"), ("04", "old"), ("08", "old"), ("03", "new"), ("03", "newer")]
    table = work_path(spark, "late-dim")
    s.extend_station_dimension(spark, snapshots(*rows[:4]), table)
    s.extend_station_dimension(spark, snapshots(*rows[4:]), table)
    got = [(r.valid_from.hour, r.name) for r in s.read_station_dimension(spark, table).orderBy("valid_from").collect()]
    once = s.station_versions(snapshots(*rows)).orderBy("valid_from").collect()
    assert got == [(r.valid_from.hour, r.name) for r in once] == [(1, "old"), (3, "newer"), (4, "old")]
