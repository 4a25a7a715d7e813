"""Column expressions used by the operators; all are built-in Spark functions."""

from siteflow.functions.events import (
    ASSUMED_SESSION_SECONDS,
    ASSUMED_VISIT_SECONDS,
    assumed_seconds,
    ctr_percent,
    is_click,
    is_session_type,
    is_type,
    is_visit,
    route_of,
    share_percent,
    with_default,
)
from siteflow.functions.json import encode_event, parse_object, prop, utf8_bytes, utf8_text
from siteflow.functions.time import iso_utc, parse_event_time, seconds_between, utc_date

__all__ = [
    "ASSUMED_SESSION_SECONDS",
    "ASSUMED_VISIT_SECONDS",
    "assumed_seconds",
    "ctr_percent",
    "encode_event",
    "is_click",
    "is_session_type",
    "is_type",
    "is_visit",
    "iso_utc",
    "parse_event_time",
    "parse_object",
    "prop",
    "route_of",
    "seconds_between",
    "share_percent",
    "utc_date",
    "utf8_bytes",
    "utf8_text",
    "with_default",
]
