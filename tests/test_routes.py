import math
import os

import pytest
from dockflow.operators.routing import plan_route, van_routes


def test_a_full_van_comes_back():
    # Made up: "a" gives more than fits; "b" and "c" stand at one place.
    route = plan_route(["c", "a", "b"], [-15, 30, -15], [48.1, 48.0, 48.1], [2.0, 2.0, 2.0])
    assert [(stop, code, bikes, load) for stop, code, bikes, load, _ in route] == [
        (1, "a", 20, 20), (2, "b", -15, 5), (3, "c", -5, 0), (4, "a", 10, 10), (5, "c", -10, 0)]
    assert route[0][4] == route[2][4] == 0 < route[1][4] == route[3][4]


def test_groups_without_stations_or_district(spark):
    schema = "poll string, district string, stationcode string, bikes long, lat double, lon double"
    rows = spark.createDataFrame([("p", None, "x", 2, 1.0, 1.0), ("p", None, "y", -2, 1.0, 2.0)], schema)
    got = van_routes(rows, ["poll", "district"])
    assert [tuple(r)[:6] for r in got.orderBy("stop").collect()] == [("p", None, 1, "x", 2, 2), ("p", None, 2, "y", -2, 0)]
    assert van_routes(rows.limit(0), ["poll", "district"]).collect() == []
