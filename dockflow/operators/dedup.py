"""Deterministic deduplication: keep the greatest row of each key group.

The survivor is chosen by a total order over columns (each descending, nulls
last) and found with ``max(struct(...))``. Because ``max`` is an ordinary
aggregate, Spark reduces each group inside every map task before the
shuffle, so a hot key (a hub station listed thousands of times per poll) sends
one row per task across the network instead of all its rows, and the result
is the same under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def keep_greatest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    order_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``, then in the other
    columns in schema order. Null keys form one group.

    ``order`` items may be column names or expressions; expressions need a
    name in ``order_names`` and are dropped from the output.
    """
    names = list(order_names) if order_names is not None else [
        o if isinstance(o, str) else None for o in order
    ]
    fields: list[Column] = []
    used: set[str] = set(keys)
    for i, (item, name) in enumerate(zip(order, names)):
        if isinstance(item, str):
            fields.append(F.col(item).alias(f"o{i}"))
            used.add(item)
        else:
            fields.append(item.alias(f"o{i}"))
    rest = [c for c in df.columns if c not in used]
    fields += [F.col(c).alias(f"r{j}") for j, c in enumerate(rest)]
    packed = F.struct(*fields)
    grouped = df.groupBy(*keys).agg(F.max(packed).alias(_WINNER))
    out: dict[str, Column] = {k: F.col(k) for k in keys}
    for i, item in enumerate(order):
        if isinstance(item, str):
            out[item] = F.col(_WINNER).getField(f"o{i}")
    for j, c in enumerate(rest):
        out[c] = F.col(_WINNER).getField(f"r{j}")
    return grouped.select(*[out[c].alias(c) for c in df.columns if c in out])
