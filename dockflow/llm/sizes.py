"""Joins that send one side to every executor only if it is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import materialise


def small_or_shuffled(df: DataFrame, label: str, rows: int = 1_000_000) -> DataFrame:
    """Write ``df`` once; mark it for broadcast if it has at most ``rows`` rows.

    Larger tables are returned as they are, for an ordinary join by key. Use it
    for rows of a few dozen bytes, so that a broadcast stays in the tens of MB.
    """
    written = materialise(df, label)
    return F.broadcast(written) if written.count() <= rows else written
