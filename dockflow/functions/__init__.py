"""Column expressions (``Column -> Column``) used by every job."""

from dockflow.functions.flags import parse_yes_flag
from dockflow.functions.keys import normalize_key, sentinel_to_double
from dockflow.functions.timecols import (
    minutes_between,
    parse_event_time,
    poll_time,
    stamp_batch,
    stamp_processing_time,
    utc_date,
    utc_hour,
    utc_hour_of_day,
    utc_slot,
)

__all__ = [
    "minutes_between",
    "normalize_key",
    "parse_event_time",
    "parse_yes_flag",
    "poll_time",
    "sentinel_to_double",
    "stamp_batch",
    "stamp_processing_time",
    "utc_date",
    "utc_hour",
    "utc_hour_of_day",
    "utc_slot",
]
