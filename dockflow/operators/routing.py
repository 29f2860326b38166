"""Routes of one van that evens out bikes between the stations of a small group."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from dockflow.functions.geo import EARTH_RADIUS_M

#: Bikes that fit into a van.
VAN_ROOM = 20

_STOPS = T.ArrayType(T.StructType([
    T.StructField("stop", T.IntegerType()), T.StructField("stationcode", T.StringType()), T.StructField("bikes", T.IntegerType()),
    T.StructField("load", T.IntegerType()), T.StructField("distance_m", T.DoubleType()),
]))


def plan_route(codes, bikes, lat, lon, room: int = VAN_ROOM) -> list[tuple]:
    """Stops of a van that starts empty: number, station, bikes taken (or left, below 0), load, distance.

    ``bikes`` is what each station gives, or needs if below 0; the sum is 0. The van
    starts where most bikes are to be had, does as much as it can at each stop, and
    drives on to the nearest station where it can do anything. Ties go to the first
    code in order.
    """
    order = np.argsort(np.array(codes, dtype=object), kind="stable")
    left, phi, lam = (np.asarray(v)[order] for v in (bikes, np.radians(lat), np.radians(lon)))
    stops, load, distance = [], 0, np.zeros(len(order))
    at = int(np.argmax(left))
    while left.any():
        moved = min(int(left[at]), room - load) if left[at] > 0 else max(int(left[at]), -load)
        load += moved
        left[at] -= moved
        stops.append((len(stops) + 1, codes[order[at]], moved, load, float(distance[at])))
        a = np.sin((phi - phi[at]) / 2) ** 2 + np.cos(phi[at]) * np.cos(phi) * np.sin((lam - lam[at]) / 2) ** 2
        distance = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))
        useful = (left > 0) & (load < room) | (left < 0) & (load > 0)
        at = int(np.argmin(np.where(useful, distance, np.inf)))
    return stops


@pandas_udf(_STOPS)
def _route(codes: pd.Series, bikes: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.Series:
    return pd.Series([plan_route(*group) for group in zip(codes, bikes, lat, lon)], dtype=object)


def van_routes(stations: DataFrame, group: list[str]) -> DataFrame:
    """One row per stop of each group's van.

    ``stations`` has ``stationcode``, ``bikes``, ``lat`` and ``lon``, one row per
    station and group. A group is gathered in one row, so it has to be small: the
    stations of a district that one poll finds nearly empty or nearly full.
    """
    gathered = stations.groupBy(*group).agg(F.collect_list(F.struct("stationcode", "bikes", "lat", "lon")).alias("s"))
    route = _route("s.stationcode", "s.bikes", "s.lat", "s.lon")
    return gathered.select(*group, F.explode(route).alias("stop")).select(*group, "stop.*")
