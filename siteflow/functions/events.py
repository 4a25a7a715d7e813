"""Event-type predicates, routing and the arithmetic of the daily metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types the site produces, and the two log routes.
SESSION_CREATED = "session_created"
SESSION_ENDED = "session_ended"
PAGE_VISITED = "page_visited"
PAGE_CLOSED = "page_closed"
BUTTON_CLICKED = "button_clicked"
SEARCH_PERFORMED = "search_performed"
ROUTE_SESSIONS = "sessions"
ROUTE_EVENTS = "events"

# Fixed time estimates of the original daily tables: seconds per page visit and per session.
ASSUMED_VISIT_SECONDS = 30
ASSUMED_SESSION_SECONDS = 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_session_type(event_type: Column | str) -> Column:
    """True when the lower-cased type contains 'session'; null types are not session types."""
    return F.coalesce(F.lower(_col(event_type)).contains("session"), F.lit(False))


def route_of(event_type: Column | str) -> Column:
    """The log an event belongs to: 'sessions' for session types, otherwise 'events'."""
    return F.when(is_session_type(event_type), F.lit(ROUTE_SESSIONS)).otherwise(F.lit(ROUTE_EVENTS))


def is_visit(event_type: Column | str) -> Column:
    """True for rows typed exactly 'page_visited'."""
    return F.coalesce(_col(event_type) == F.lit(PAGE_VISITED), F.lit(False))


def is_click(event_type: Column | str) -> Column:
    """True for rows whose type contains 'click', case-sensitively ('link_click' is a click)."""
    return F.coalesce(_col(event_type).contains("click"), F.lit(False))


def is_type(event_type: Column | str, name: str) -> Column:
    """True for rows typed exactly `name`; never null."""
    return F.coalesce(_col(event_type) == F.lit(name), F.lit(False))


def with_default(c: Column | str, value) -> Column:
    """The column, or `value` where it is null."""
    return F.coalesce(_col(c), F.lit(value))


def ctr_percent(clicks: Column | str, views: Column | str) -> Column:
    """Clicks as a percentage of views: (clicks / views) * 100, or 0.0 without views. Not capped."""
    c, v = _col(clicks), _col(views)
    return F.when(v > 0, (c.cast("double") / v.cast("double")) * F.lit(100.0)).otherwise(F.lit(0.0))


def assumed_seconds(n: Column | str, each) -> Column:
    """A count times a fixed per-item estimate in seconds."""
    return _col(n) * F.lit(each)


def share_percent(value: Column | str, total: Column | str) -> Column:
    """`value` as a percentage of `total`, or 0.0 when the total is 0."""
    v, t = _col(value), _col(total)
    return F.when(t > 0, (v.cast("double") / t.cast("double")) * F.lit(100.0)).otherwise(F.lit(0.0))
