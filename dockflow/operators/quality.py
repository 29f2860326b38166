"""Validation rules of the cleaning step, as named predicates.

The same predicates drive the filters, the quarantine of rejected rows and
the per-stage row counts, so the three can never disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.schemas import COUNT_COLUMNS


def _all(predicates: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, predicates)


def _any(predicates: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, predicates)


def counts_present() -> Column:
    """All four counts non-null."""
    return _all([F.col(c).isNotNull() for c in COUNT_COLUMNS])


def counts_non_negative() -> Column:
    """All four counts non-null and at least 0 (a null makes it false, never null).

    Written as a conjunction of comparisons so that Parquet receives them as
    pushed filters; ``least`` would skip nulls.
    """
    return _all([F.col(c).isNotNull() & (F.col(c) >= 0) for c in COUNT_COLUMNS])


def parts_match_total() -> Column:
    """mechanical + ebike equals num_bikes_available as exact integers.

    The sum is widened to bigint so that an overflowing pair is a mismatch
    rather than an error or a wrapped value.
    """
    total = F.col("mechanical").cast("long") + F.col("ebike").cast("long")
    return F.coalesce(total == F.col("num_bikes_available").cast("long"), F.lit(False))


def has_coordinates() -> Column:
    """lat and lon both non-null; NaN and out-of-range values pass."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def filter_non_negative(df: DataFrame) -> DataFrame:
    return df.where(counts_non_negative())


def filter_parts_match_total(df: DataFrame) -> DataFrame:
    return df.where(parts_match_total())


def filter_has_coordinates(df: DataFrame) -> DataFrame:
    return df.where(has_coordinates())


def first_broken_count_rule() -> Column:
    """Name of the first count rule a row breaks, or null when it passes all."""
    any_null = _any([F.col(c).isNull() for c in COUNT_COLUMNS])
    any_negative = _any([F.col(c) < 0 for c in COUNT_COLUMNS])
    return (
        F.when(any_null, F.lit("null_count"))
        .when(any_negative, F.lit("negative_count"))
        .when(~parts_match_total(), F.lit("parts_mismatch"))
    )
