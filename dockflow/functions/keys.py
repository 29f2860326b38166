"""Station key and coordinate normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a missing value in exported coordinates.
NULL_SENTINEL = "\\N"


def normalize_key(code: Column) -> Column:
    """Station code as text without surrounding spaces.

    Only U+0020 is removed: tabs, case and leading zeros are part of the key,
    and a null code stays null.
    """
    return F.trim(code.cast("string"))


def sentinel_to_double(value: Column, sentinel: str = NULL_SENTINEL) -> Column:
    """Coordinate text to double, with the sentinel and unreadable text as null."""
    text = F.trim(value.cast("string"))
    return F.nullif(text, F.lit(sentinel)).try_cast("double")
