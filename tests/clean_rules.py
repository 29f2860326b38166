"""Plain-Python cleaning of typed feed rows, to compare the jobs with."""

from __future__ import annotations

import datetime as dt
import re

UTC = dt.timezone.utc


def stamp(text):
    """A batch stamp as an instant, or None."""
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
    except ValueError:
        return None


def slot(text):
    at = stamp(text)
    return at and at.replace(minute=at.minute // 20 * 20, second=0, microsecond=0)


def event_time(text):
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", text):
        return None
    try:
        return dt.datetime.fromisoformat(text).astimezone(UTC)
    except ValueError:
        return None


def greatest(rows):
    """The first row by each value in turn, greatest first and null last."""
    return max(rows, key=lambda row: [(v is not None, v) for v in row])


def clean_availability(rows):
    """Valid rows as (code, event time, other columns in order)."""
    for code, name, bikes, docks, mechanical, ebike, *rest in rows:
        counts = (bikes, docks, mechanical, ebike)
        if None not in counts and min(counts) >= 0 and mechanical + ebike == bikes:
            yield code and code.strip(" "), event_time(rest[5]), name, *counts, *rest


def clean_stations(rows):
    """Rows with a position as (code, poll time, other columns in order)."""
    for code, name, capacity, lon, lat, hours, at in rows:
        if lon is not None and lat is not None:
            yield code and code.strip(" "), stamp(at), name, capacity, lon, lat, hours, at


def enriched(fact, station):
    """The 16 columns of an enriched row."""
    code, event, _, *counts = fact[:7]
    flags, (reported, district) = fact[7:10], fact[12:14]
    _, _, name, capacity, lon, lat, hours, _ = station or [None] * 8
    return (code, event, *counts, *flags, reported, district, name, capacity, lat, lon, hours)
