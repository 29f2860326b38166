"""Comparison helpers: a Spark result against a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("availability_raw", "stations_raw", "feed_pages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"CAST(datediff('day', DATE '1970-01-01', {q}) AS BIGINT) AS {q}")
        else:
            cols.append(q)
    res = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})")
    return list(res.columns), [tuple(r) for r in res.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def as_bag(rows_in: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in rows_in]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df: DataFrame, con, sql: str, rel_tol: float = 1e-9) -> int:
    """The Spark result and the SQL result hold the same bag of rows."""
    got_cols, got = spark_rows(df)
    want_cols, want = duck_rows(con, sql)
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    a, b = as_bag(got), as_bag(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
    return len(a)
