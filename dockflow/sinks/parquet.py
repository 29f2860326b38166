"""Parquet and CSV sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Writer options of tables that hold every snapshot: their texts take about a fifth less room than by default.
COMPACT = {"compression": "zstd"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces the table."""
    df.write.mode(mode).options(**COMPACT).parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    write_parquet(df, path, "overwrite")


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows unchanged; loading the same rows twice stores them twice."""
    writer = df.write.mode("append").options(**COMPACT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite).

    A replayed batch lands in the same partition values as its first load and
    replaces them, leaving every other partition untouched.
    """
    (
        df.write.mode("overwrite")
        .options(**COMPACT)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# CSV options that make an export read back as the same rows: keep
# surrounding white space, keep microseconds, escape quotes by doubling, and
# write null as \N so that an empty text stays an empty text. Part files are
# gzipped: as plain text they take more room than all other tables together.
LOSSLESS_CSV = {
    "compression": "gzip",
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
}


def export_csv(df: DataFrame, path: str, **options: str) -> None:
    """Overwrite a folder of gzipped CSV part files with a header row.

    By default the export is lossless (see ``LOSSLESS_CSV``); pass options to
    override, e.g. ``timestampFormat`` for consumers that expect milliseconds.
    """
    texts = {c: _mark(F.col(c)) for c, kind in df.dtypes if kind == "string"}
    df.withColumns(texts).write.mode("overwrite").options(**{**LOSSLESS_CSV, **options}).csv(path)


def read_csv_export(spark, path: str, schema, **options: str) -> DataFrame:
    """Read a CSV export back with the options it was written with."""
    rows = spark.read.schema(schema).options(**{**LOSSLESS_CSV, "multiLine": "true", **options}).csv(path)
    return rows.withColumns({c: _unmark(F.col(c)) for c, kind in rows.dtypes if kind == "string"})


def _mark(text: Column) -> Column:
    """Put a backslash before a text that reads like the null mark."""
    return F.when(text.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmark(text: Column) -> Column:
    return F.when(text.rlike(r"^\\\\+N\z"), F.substr(text, F.lit(2))).otherwise(text)


def publish_parquet_and_csv(df: DataFrame, parquet_path: str, csv_path: str) -> DataFrame:
    """Write ``df`` to Parquet once, then export the CSV from that Parquet.

    The CSV is derived from the written table rather than by recomputing the
    plan, so both hold the same rows and the same stamps.
    """
    overwrite_parquet(df, parquet_path)
    published = df.sparkSession.read.parquet(parquet_path)
    export_csv(published, csv_path)
    return published
