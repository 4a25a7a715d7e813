"""Every job whose result SQL can state equals its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from siteflow.operators import metrics, reports, routing, sessions, tables
from siteflow.plans import jobs, refresh
from siteflow.sources import log
from tests.frames import assert_same

CASES = {
    "read_event_log": (jobs.read_event_log, log.READ_EVENT_LOG_SQL),
    "route_events": (jobs.route_events, routing.ROUTE_EVENTS_SQL),
    "page_engagement": (jobs.page_engagement, metrics.PAGE_ENGAGEMENT_SQL),
    "session_day_stats": (jobs.session_day_stats, metrics.SESSION_DAY_STATS_SQL),
    "session_metrics": (jobs.session_metrics, metrics.SESSION_METRICS_SQL),
    "click_through_rates": (jobs.click_through_rates, metrics.CLICK_THROUGH_RATES_SQL),
    "page_dwell": (jobs.page_dwell, sessions.PAGE_DWELL_SQL),
    "page_engagement_measured": (jobs.page_engagement_measured, sessions.PAGE_ENGAGEMENT_MEASURED_SQL),
    "sessions_table": (jobs.sessions_table, sessions.SESSIONS_TABLE_SQL),
    "users_table": (jobs.users_table, sessions.USERS_TABLE_SQL),
    "session_metrics_measured": (jobs.session_metrics_measured, sessions.SESSION_METRICS_MEASURED_SQL),
    "daily_active_users": (jobs.daily_active_users, sessions.DAILY_ACTIVE_USERS_SQL),
    "weekly_active_users": (jobs.weekly_active_users, sessions.WEEKLY_ACTIVE_USERS_SQL),
    "session_status_counts": (jobs.session_status_counts, sessions.SESSION_STATUS_COUNTS_SQL),
    "session_lifecycle_audit": (jobs.session_lifecycle_audit, sessions.SESSION_LIFECYCLE_AUDIT_SQL),
    "journey_mix": (jobs.journey_mix, sessions.JOURNEY_MIX_SQL),
    "page_transitions": (jobs.page_transitions, sessions.PAGE_TRANSITIONS_SQL),
    "hourly_traffic": (jobs.hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    "event_type_breakdown": (jobs.event_type_breakdown, reports.EVENT_TYPE_BREAKDOWN_SQL),
    "event_throughput": (jobs.event_throughput, reports.EVENT_THROUGHPUT_SQL),
    "summary_cards": (jobs.summary_cards, reports.SUMMARY_CARDS_SQL),
    "session_trends": (jobs.session_trends, reports.SESSION_TRENDS_SQL),
    "top_pages": (jobs.top_pages, reports.TOP_PAGES_SQL),
    "top_buttons": (jobs.top_buttons, reports.TOP_BUTTONS_SQL),
    "ctr_details": (jobs.ctr_details, reports.CTR_DETAILS_SQL),
    "dedupe_events": (jobs.dedupe_events, tables.DEDUPE_EVENTS_SQL),
    "archive_events": (jobs.archive_events, tables.ARCHIVE_EVENTS_SQL),
    "check_constraints": (jobs.check_constraints, tables.CHECK_CONSTRAINTS_SQL),
    "find_events": (jobs.find_events, tables.FIND_EVENTS_SQL),
    "find_sessions": (jobs.find_sessions, tables.FIND_SESSIONS_SQL),
    "orphan_sessions": (jobs.orphan_sessions, tables.ORPHAN_SESSIONS_SQL),
    "delete_users": (jobs.delete_users, tables.DELETE_USERS_SQL),
    "read_metric_range": (jobs.read_metric_range, tables.READ_METRIC_RANGE_SQL),
    "refresh_metrics": (jobs.refresh_metrics, refresh.REFRESH_METRICS_SQL),
}

TABLES = [
    "event_log", "topic_records", "api_requests", "journeys", "stored_page_engagement",
    "stored_session_metrics", "stored_click_rates", "stored_users", "stored_sessions",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder).toPandas(), duck.sql(sql).df())
