"""The nearest candidate at each time among many fixed places, such as stations in each poll.

Places are cut once into tiles of about equally many. A row looks through the candidates
of its own tile and time, then through those tiles that reach nearer than the best one
found. So a task holds one tile at one time, however dense the places lie or however many
candidates around a row are missing at that time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.geo import chord_to_metres, with_unit_vector
from dockflow.session import materialise

PLACES_PER_TILE = 4000
_AXES = ("_x", "_y", "_z")
#: Distances computed at once.
_BLOCK = 1 << 20


def cut_into_tiles(places: DataFrame, per_tile: int = PLACES_PER_TILE) -> DataFrame:
    """Unit vectors and ``tile`` of the places ``id``, ``lat``, ``lon``: strips across the widest axis, cut along the next."""
    places = with_unit_vector(places.select("id", "lat", "lon")).drop("lat", "lon")
    n, *spread = places.agg(F.count(F.lit(1)), *[F.max(a) - F.min(a) for a in _AXES]).first()
    cuts = math.ceil(math.sqrt(n / per_tile)) or 1
    first, second, _ = sorted(_AXES, key=lambda a: -(spread[_AXES.index(a)] or 0))
    bounds = places.approxQuantile(first, [i / cuts for i in range(1, cuts)], 0.1 / cuts) if cuts > 1 else []
    strip = sum((F.when(F.col(first) > b, 1).otherwise(0) for b in bounds), F.lit(0))
    along = Window.partitionBy("_strip").orderBy(second, "id")
    return places.withColumn("_strip", strip).withColumn("tile", (F.col("_strip") * cuts + F.ntile(cuts).over(along)).cast("int")).drop("_strip")


def _nearest_in_tile(rows: pa.Table) -> pa.Table:
    """Add to each row without a ``value`` the nearest row with one, of equally near ones the first by id."""
    asks = rows.filter(pc.is_null(rows["value"])).drop(["value"])
    found = rows.filter(pc.is_valid(rows["value"])).sort_by("id")
    if not len(found):
        asks = asks.slice(0, 0)
    here, there = ([t[a].to_numpy() for a in _AXES] for t in (asks, found))
    nearest, chords = np.zeros(len(asks), np.int64), np.zeros(len(asks))
    step = max(1, _BLOCK // max(1, len(found)))
    for i in range(0, len(asks), step):
        squares = sum((a[i:i + step, None] - b) ** 2 for a, b in zip(here, there))
        nearest[i:i + step] = squares.argmin(axis=1)
        chords[i:i + step] = np.sqrt(squares.min(axis=1))
    added = {"chord": pa.array(chords), "neighbour": found["id"].take(pa.array(nearest)), "value": found["value"].take(pa.array(nearest))}
    for name, column in added.items():
        asks = asks.append_column(name, column)
    return asks


def _search(asks: DataFrame, offers: DataFrame) -> DataFrame:
    columns = ["time", "id", "tile", *_AXES]
    rows = asks.select(*columns).unionByName(offers.select(*columns, "value"), allowMissingColumns=True)
    return rows.groupBy("time", "tile").applyInArrow(
        lambda table: _nearest_in_tile(table.select([*columns, "value"])),
        "time string, id string, tile int, _x double, _y double, _z double, chord double, neighbour string, value int",
    )


def _box_chord(beyond: Callable[[str], Column]) -> Column:
    """Length of the vector whose part along each axis is ``beyond(axis)``."""
    return F.sqrt(sum((beyond(a) * beyond(a) for a in _AXES), F.lit(0.0)))


def nearest_at_time(asks: DataFrame, offers: DataFrame, places: DataFrame, per_tile: int = PLACES_PER_TILE) -> DataFrame:
    """The nearest of ``offers`` at the same time for each of ``asks``, of equally near ones the first by id.

    Both have ``time`` and ``id``, no pair of them twice or in both, and offers an integer
    ``value``; ``places`` has ``id`` (once), ``lat`` and ``lon``. Returns ``time``, ``id``,
    ``neighbour``, its ``value`` and ``distance_m``, without rows at unknown places
    or times without an offer.
    """
    places = materialise(cut_into_tiles(places, per_tile), "tiled-places")
    asks, offers = asks.join(places, "id"), materialise(offers.join(places, "id"), "placed-offers")
    asks = materialise(asks, "placed-asks")
    tiles = places.groupBy(F.col("tile").alias("other")).agg(
        *[least(a).alias(f"{end}{a}") for a in _AXES for end, least in (("lo", F.min), ("hi", F.max))]
    )
    best = materialise(_search(asks, offers), "nearest-in-tile")
    # Where a tile has no offer at a time, the farthest corner of the best other tile bounds the search.
    lone = asks.join(best, ["time", "id"], "left_anti")
    stocked = offers.select("time", F.col("tile").alias("other")).distinct().join(F.broadcast(tiles), "other")
    corner = _box_chord(lambda a: F.greatest(F.abs(F.col(a) - F.col(f"lo{a}")), F.abs(F.col(a) - F.col(f"hi{a}"))))
    bounded = lone.join(stocked, "time").groupBy("time", "id", "tile", *_AXES).agg(F.min(corner).alias("chord"))
    gap = _box_chord(lambda a: F.greatest(F.col(f"lo{a}") - F.col(a), F.col(a) - F.col(f"hi{a}"), F.lit(0.0)))
    # A little farther, so that rounding hides no tile.
    wider = best.select(*bounded.columns).unionByName(bounded).join(
        F.broadcast(tiles), (F.col("tile") != F.col("other")) & (gap <= F.col("chord") * (1 + 1e-9) + 1e-15)
    )
    found = best.unionByName(_search(wider.withColumn("tile", F.col("other")), offers))
    nearest = found.groupBy("time", "id").agg(F.min(F.struct("chord", "neighbour", "value")).alias("best"))
    return nearest.select("time", "id", "best.neighbour", "best.value", chord_to_metres(F.col("best.chord")).alias("distance_m"))
