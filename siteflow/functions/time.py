"""Time expressions: reading the log's ISO-8601 text, UTC days and elapsed seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted form of `event_time`: date, 'T' or a space, time, an optional fraction, and an
# optional 'Z' or +hh:mm offset. A time with no offset is UTC.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """The instant an ISO-8601 event time names, or null when the text is not such a time.

    The result does not depend on the session time zone: text without an offset is read as UTC.
    """
    t = _col(text)
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("+00:00")))
    return F.when(t.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_day_start(day: Column | str) -> Column:
    """The instant at which a UTC day starts."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(86_400_000_000))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from `start` to `end`, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (diff / F.lit(1_000_000)).cast("long")


def iso_utc(ts: Column | str | None = None) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and a +00:00 offset."""
    value = F.current_timestamp() if ts is None else _col(ts)
    return F.concat(
        F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        F.lit("+00:00"),
    )
