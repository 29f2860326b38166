"""Time columns.

Three clocks meet in this data: the batch stamp of a poll (naive UTC text),
the station's own report time (ISO text with an offset) and the time a job
ran. All calendar arithmetic below works on epoch seconds, so results never
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch stamps: naive UTC text with an optional fraction of a second.
POLL_STAMP_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# Report times accepted by the strict parser: whole seconds then Z or +-HH:MM.
REPORT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
REPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def poll_time(stamp: Column) -> Column:
    """Batch stamp text read as a UTC instant; unreadable text gives null."""
    return F.when(
        stamp.rlike(POLL_STAMP_REGEX),
        F.try_to_timestamp(F.concat(stamp, F.lit("Z"))),
    )


def parse_event_time(text: Column) -> Column:
    """Report time as a UTC instant, or null unless the text is exactly
    ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or ``+-HH:MM``."""
    return F.when(
        text.rlike(REPORT_TIME_REGEX),
        F.try_to_timestamp(text, F.lit(REPORT_TIME_FORMAT)),
    )


def _epoch_floor(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds)


def utc_hour(ts: Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(_epoch_floor(ts, SECONDS_PER_HOUR))


def utc_slot(ts: Column, minutes: int) -> Column:
    """Instant rounded down to a multiple of ``minutes`` since UTC midnight."""
    return F.timestamp_seconds(_epoch_floor(ts, minutes * 60))


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of the instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_HOUR)), F.lit(24)).cast("int")


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in minutes, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def stamp_batch(stamp: str | None = None) -> Column:
    """One batch stamp for every row: the caller's text, or now in UTC ISO form."""
    if stamp is None:
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    return F.lit(stamp)


def as_utc_instant(value: str | dt.datetime) -> dt.datetime:
    """A run time given as ISO text (naive means UTC) or datetime, made aware."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def stamp_processing_time(run_ts: str | dt.datetime | None = None) -> Column:
    """The processing-time stamp of a run, fixed once per run.

    Reading the clock per action would give a Parquet and a CSV export of the
    same result different stamps, so the instant is resolved here, once, and
    embedded as a literal.
    """
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    instant = as_utc_instant(run_ts)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))
