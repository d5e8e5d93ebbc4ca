"""Event-time parsing, formatting and interval tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of every event time: milliseconds and a zone offset, Z for UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# The same text written back out, always in UTC.
EVENT_TIME_FORMAT_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Attribution horizon: an interaction counts for a result (or a purchase for a
# search) when it happens at most this long after it, both ends included.
HORIZON = "1 minute"

# Text lengths the format allows: "...SSSZ" and "...SSS+hh:mm".
_TIME_TEXT_LENGTHS = (24, 29)


def parse_event_time(text: Column | str) -> Column:
    """Wire time text to a TIMESTAMP instant; anything else gives NULL.

    ``try_to_timestamp`` rejects impossible dates and other layouts without
    failing the job; the length test rejects short fractions (``.12``) that the
    pattern would otherwise accept.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        F.length(c).isin(*_TIME_TEXT_LENGTHS),
        F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)),
    )


def format_event_time(ts: Column | str) -> Column:
    """TIMESTAMP to wire text in UTC with a Z suffix (session time zone is UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, EVENT_TIME_FORMAT_UTC)


def within_horizon(t: Column, start: Column, horizon: str = HORIZON) -> Column:
    """start <= t <= start + horizon, both ends included."""
    return (t >= start) & (t <= start + F.expr(f"INTERVAL {horizon}"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def event_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)
