"""Row filters of the daily metrics and the logger's routing rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteflow.functions.events import PAGE_CLOSED, PAGE_VISITED, is_click, is_session_type, is_visit, route_of


def route_events(ev: DataFrame) -> DataFrame:
    """Add `route`: 'sessions' when the lower-cased type contains 'session', else 'events'."""
    return ev.withColumn("route", route_of("event_type"))


def events_route(ev: DataFrame) -> DataFrame:
    """Rows the logger writes to the events log (null types included)."""
    return ev.where(~is_session_type("event_type"))


def page_events(ev: DataFrame) -> DataFrame:
    """Visits and closes that name a page."""
    return ev.where(F.col("event_type").isin(PAGE_VISITED, PAGE_CLOSED) & F.col("page_path").isNotNull())


def visit_events(ev: DataFrame) -> DataFrame:
    """Rows typed exactly 'page_visited'."""
    return ev.where(is_visit("event_type"))


def click_events(ev: DataFrame) -> DataFrame:
    """Rows whose type contains 'click', case-sensitively."""
    return ev.where(is_click("event_type"))


# Reference SQL (DuckDB): the log with its route.
ROUTE_EVENTS_SQL = """
SELECT *, CASE WHEN coalesce(contains(lower(event_type), 'session'), false) THEN 'sessions' ELSE 'events' END AS route
FROM event_log
"""
