"""Batch jobs over a data folder: each reads the folder's tables and returns its result DataFrame.

Every function takes `(spark, base)` where `base` is the folder holding the tables as Parquet
(`event_log.parquet`, `api_requests.parquet`, ...). They compose the operators of this package and
leave all physical planning to Spark.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.time import parse_event_time
from siteflow.operators import capacity, intake, metrics, paths, people, properties, reports, retries, routing, sessions
from siteflow.operators import tables, timelines, topic, visitors
from siteflow.plans import audit, erasure, rebuild, refresh
from siteflow.plans.intake import checked_requests, run_intake
from siteflow.plans.tables import events, load, log_rows, table_path
from siteflow.schema import LOG_COLUMNS, PAYLOAD_COLUMNS
from siteflow.sources import archive
from siteflow.sources.log import read_log, unusable_time_rows, write_log
from siteflow.sources.timelines import find_timelines, write_timelines
from siteflow.sources.topic import read_topic_files, write_topic_files
from siteflow.sources.warehouse import (
    CLICK_THROUGH_RATES,
    PAGE_ENGAGEMENT,
    SESSION_METRICS,
    SESSIONS,
    USERS,
    create_table,
    merge_into,
    read_range,
    read_table,
)
from siteflow.sources.workspace import new_work_dir, stage


def read_event_log(spark: SparkSession, base: str) -> DataFrame:
    """Typed canonical events with their UTC day; rows with an unusable time are set aside in a table."""
    unusable_time_rows(log_rows(spark, base)).write.parquet(f"{new_work_dir(spark, 'unusable-times')}/rows")
    return events(spark, base)


def route_events(spark: SparkSession, base: str) -> DataFrame:
    """Every log row with the route the logger gives it."""
    return routing.route_events(log_rows(spark, base))


def page_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Daily page engagement with the fixed 30-second visit estimate."""
    return metrics.page_engagement(events(spark, base))


def session_day_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per session and day: page views, clicks and distinct users."""
    return metrics.session_day_stats(events(spark, base))


def session_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily session metrics over both routes."""
    return metrics.session_metrics(events(spark, base))


def click_through_rates(spark: SparkSession, base: str) -> DataFrame:
    """Daily click-through rates per page and button."""
    return metrics.click_through_rates(events(spark, base))


def page_dwell(spark: SparkSession, base: str) -> DataFrame:
    """Measured time on page for every visit."""
    return sessions.page_dwell(events(spark, base))


def page_engagement_measured(spark: SparkSession, base: str) -> DataFrame:
    """Daily page engagement with measured time on page."""
    return sessions.page_engagement_measured(events(spark, base))


def sessions_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per session across days."""
    return sessions.sessions_table(events(spark, base))


def users_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per user."""
    return sessions.users_table(events(spark, base))


def session_metrics_measured(spark: SparkSession, base: str) -> DataFrame:
    """Daily session metrics with measured durations, each session on its start day."""
    return sessions.session_metrics_measured(sessions.sessions_table(events(spark, base)))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """True distinct users per day."""
    return sessions.active_users(events(spark, base), days=1)


def weekly_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users in the seven days ending on each day."""
    return sessions.active_users(events(spark, base), days=7)


def session_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Active and completed sessions over all log rows."""
    return sessions.session_status_counts(log_rows(spark, base))


def session_lifecycle_audit(spark: SparkSession, base: str) -> DataFrame:
    """Start marker, end marker and unclosed visits per session."""
    return sessions.session_lifecycle_audit(events(spark, base))


def journey_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of sessions following each known journey."""
    return sessions.journey_mix(events(spark, base), load(spark, base, "journeys"))


def session_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions reaching each step of each known journey, in order."""
    return sessions.session_funnel(events(spark, base), load(spark, base, "journeys"))


def daily_session_funnel(spark: SparkSession, base: str) -> DataFrame:
    """The journey funnel for each day on which sessions start, for a trend of conversions."""
    return sessions.daily_session_funnel(events(spark, base), load(spark, base, "journeys"))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Page-to-page moves within sessions."""
    return sessions.page_transitions(events(spark, base))


def entry_exit_pages(spark: SparkSession, base: str) -> DataFrame:
    """How often sessions enter, leave or bounce at each page."""
    return visitors.entry_exit_pages(events(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cohorts of users, and how many of them are active in later weeks."""
    return visitors.user_retention(events(spark, base))


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Events, visits, sessions and users per UTC hour."""
    return reports.hourly_traffic(events(spark, base))


def event_type_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of every event type, by type name."""
    return reports.event_type_breakdown(log_rows(spark, base))


def event_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Total events and average rate over their span."""
    return reports.event_throughput(events(spark, base))


def _daily(spark: SparkSession, base: str):
    ev = events(spark, base)
    return ev, reports.latest_day(ev)


def summary_cards(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard summary of the last seven days."""
    ev, as_of = _daily(spark, base)
    return reports.summary_cards(metrics.session_metrics(ev), metrics.page_engagement(ev), as_of, 7)


def session_trends(spark: SparkSession, base: str) -> DataFrame:
    """Daily session metrics of the last thirty days."""
    ev, as_of = _daily(spark, base)
    return reports.session_trends(metrics.session_metrics(ev), as_of, 30)


def top_pages(spark: SparkSession, base: str) -> DataFrame:
    """Ten most visited pages of the last seven days."""
    ev, as_of = _daily(spark, base)
    return reports.top_pages(metrics.page_engagement(ev), as_of, 7, 10)


def top_buttons(spark: SparkSession, base: str) -> DataFrame:
    """Ten most clicked buttons of the last seven days."""
    ev, as_of = _daily(spark, base)
    return reports.top_buttons(metrics.click_through_rates(ev), as_of, 7, 10)


def ctr_details(spark: SparkSession, base: str) -> DataFrame:
    """Click-through rate per page and button over the last seven days."""
    ev, as_of = _daily(spark, base)
    return reports.ctr_details(metrics.click_through_rates(ev), as_of, 7)


def top_search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Ten most frequent normalised site-search terms."""
    return reports.top_search_terms(log_rows(spark, base), 10)


def approx_daily_unique_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per day."""
    return reports.approx_daily_unique_users(events(spark, base))


def approx_dwell_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median and 90th percentile of time on page per page."""
    return reports.approx_dwell_quantiles(sessions.page_dwell(events(spark, base)))


def validate_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Accepted flag and reason for every intake request; rejects are also written to a quarantine table."""
    checked = checked_requests(spark, load(spark, base, "api_requests"))
    intake.quarantine(checked).write.mode("append").parquet(f"{new_work_dir(spark, 'quarantine')}/requests")
    return checked.select("request_id", "accepted", "reject_reason")


def normalize_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The six payload fields of every accepted intake request."""
    checked = checked_requests(spark, load(spark, base, "api_requests"))
    return intake.normalize_payloads(checked).select("request_id", *PAYLOAD_COLUMNS)


def ingest_receipts(spark: SparkSession, base: str) -> DataFrame:
    """The queued receipt of every accepted intake request."""
    checked = checked_requests(spark, load(spark, base, "api_requests"))
    return intake.ingest_receipts(intake.accepted_events(checked, uuid.uuid4().hex))


def accept_events(spark: SparkSession, base: str) -> DataFrame:
    """The intake job: quarantine rejects, publish accepted events with receipts, return them stamped."""
    work = new_work_dir(spark, "intake")
    requests = load(spark, base, "api_requests")
    return run_intake(spark, requests, f"{work}/quarantine", f"{work}/topic", f"{work}/receipts")


def encode_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Publish every logged event as a keyed topic record and return what was published."""
    path = f"{new_work_dir(spark, 'topic')}/{intake.TOPIC}"
    write_topic_files(topic.encode_topic_records(log_rows(spark, base)), path, intake.TOPIC)
    return read_topic_files(spark, path).select("key", "value")


def decode_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Every received topic record decoded, with the ones to skip flagged and set aside with their raw bytes."""
    decoded = stage(spark, topic.decode_topic_records(load(spark, base, "topic_records"), keep=["key", "value"]), "decoded")
    rejects = decoded.where("NOT accepted").select("partition", "offset", "key", "value", "reject_reason")
    rejects.write.parquet(f"{new_work_dir(spark, 'topic-rejects')}/records")
    return decoded.drop("key", "value")


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day: events that the topic received after the day's metrics were first computed; redeliveries count once."""
    records = load(spark, base, "topic_records")
    decoded = stage(spark, topic.decode_topic_records(records, keep=["topic", "timestamp"]), "received").where("accepted")
    once = decoded.groupBy("topic", "partition", "offset").agg(F.min(F.struct("timestamp", "event_time")).alias("r"))
    received = once.select(parse_event_time("r.event_time").alias("event_time"), F.col("r.timestamp").alias("arrived_at"))
    return reports.late_arrivals(received, _stored(spark, base, "stored_session_metrics", SESSION_METRICS))


# Run time and lookup parameters used when a job is run over a data folder.
RUN_TIME = datetime(2024, 6, 1, tzinfo=timezone.utc)
PROBE_USER = "user_uptime_probe"


def dedupe_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per event id, the earliest copy."""
    return tables.dedupe_events(events(spark, base))


def archive_events(spark: SparkSession, base: str) -> DataFrame:
    """Archive the log's events (one row per id, partitioned by day) and return the archive."""
    path = f"{new_work_dir(spark, 'archive')}/events"
    archive.archive_events(spark, events(spark, base), path)
    return archive.read_archive(spark, path)


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the log that would break each rule of the raw-events table; those rows are set aside in a table."""
    log = log_rows(spark, base)
    aside = new_work_dir(spark, "broken-rules")
    tables.offending_rows(log).write.parquet(f"{aside}/rows")
    tables.repeated_ids(log).write.parquet(f"{aside}/repeats")
    return tables.check_constraints(log)


def conform_table(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """Fresh page engagement shaped to the stored table layout."""
    return tables.conform_page_engagement(metrics.page_engagement(events(spark, base)), now)


def find_events(spark: SparkSession, base: str) -> DataFrame:
    """The probe user's raw events from 2024-05-10 up to 2024-05-12."""
    start, end = datetime(2024, 5, 10, tzinfo=timezone.utc), datetime(2024, 5, 12, tzinfo=timezone.utc)
    return tables.find_events(events(spark, base), start, end, user_id=PROBE_USER)


def find_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The probe user's stored sessions that started in April 2024."""
    start, end = datetime(2024, 4, 1, tzinfo=timezone.utc), datetime(2024, 5, 1, tzinfo=timezone.utc)
    return tables.find_sessions(_stored(spark, base, "stored_sessions", SESSIONS), start, end, user_id=PROBE_USER)


def orphan_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Stored sessions whose user is missing from the stored users."""
    return tables.orphan_sessions(
        _stored(spark, base, "stored_sessions", SESSIONS), _stored(spark, base, "stored_users", USERS)
    )


def delete_users(spark: SparkSession, base: str) -> DataFrame:
    """Delete the probe user and their sessions; write both tables and return the remaining sessions."""
    ids = spark.createDataFrame([(PROBE_USER,)], "user_id STRING")
    users, sessions_left = tables.delete_users(
        _stored(spark, base, "stored_users", USERS), _stored(spark, base, "stored_sessions", SESSIONS), ids
    )
    work = new_work_dir(spark, "delete-users")
    create_table(users, USERS, f"{work}/users")
    create_table(sessions_left, SESSIONS, f"{work}/sessions")
    return read_table(spark, SESSIONS, f"{work}/sessions")


def read_metric_range(spark: SparkSession, base: str) -> DataFrame:
    """Stored page engagement from 2024-05-01 through 2024-05-07."""
    path = table_path(base, "stored_page_engagement")
    return read_range(spark, PAGE_ENGAGEMENT, path, date(2024, 5, 1), date(2024, 5, 7))


def write_event_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the log as JSON Lines split by route, then read the whole log back."""
    path = f"{new_work_dir(spark, 'log')}/log"
    write_log(log_rows(spark, base), path)
    return read_log(spark, path).select(*LOG_COLUMNS, "route")


def _stored(spark: SparkSession, base: str, name: str, spec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(table_path(base, name))


def _warehouse(spark: SparkSession, base: str, name: str, spec) -> str:
    path = f"{new_work_dir(spark, 'warehouse')}/{spec.name}"
    create_table(_stored(spark, base, name, spec), spec, path)
    return path


def _upsert(spark: SparkSession, base: str, name: str, spec, fresh: DataFrame, now: datetime) -> DataFrame:
    path = _warehouse(spark, base, name, spec)
    merge_into(spark, fresh, spec, path, now)
    return read_table(spark, spec, path)


def upsert_page_engagement(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """Merge fresh page engagement into the stored table; return the whole table."""
    fresh = metrics.page_engagement(events(spark, base))
    return _upsert(spark, base, "stored_page_engagement", PAGE_ENGAGEMENT, fresh, now)


def upsert_session_metrics(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """Merge fresh session metrics into the stored table; return the whole table."""
    fresh = metrics.session_metrics(events(spark, base))
    return _upsert(spark, base, "stored_session_metrics", SESSION_METRICS, fresh, now)


def upsert_click_rates(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """Merge fresh click-through rates into the stored table, null-safe on keys; return the whole table."""
    fresh = metrics.click_through_rates(events(spark, base))
    return _upsert(spark, base, "stored_click_rates", CLICK_THROUGH_RATES, fresh, now)


def upsert_sessions_table(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """Merge per-session facts into the stored sessions table; return the whole table."""
    fresh = sessions.sessions_table(events(spark, base))
    return _upsert(spark, base, "stored_sessions", SESSIONS, fresh, now)


def upsert_users_table(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """Merge per-user facts into the stored users table; return the whole table."""
    fresh = sessions.users_table(events(spark, base))
    return _upsert(spark, base, "stored_users", USERS, fresh, now)


def refresh_metrics(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """The periodic refresh over copies of the stored daily tables; returns fresh row counts."""
    paths = {
        PAGE_ENGAGEMENT.name: _warehouse(spark, base, "stored_page_engagement", PAGE_ENGAGEMENT),
        SESSION_METRICS.name: _warehouse(spark, base, "stored_session_metrics", SESSION_METRICS),
        CLICK_THROUGH_RATES.name: _warehouse(spark, base, "stored_click_rates", CLICK_THROUGH_RATES),
    }
    return refresh.refresh_metrics(spark, log_rows(spark, base), paths, now)


def session_timelines(spark: SparkSession, base: str) -> DataFrame:
    """Every session's events in order with their context, stored for lookups by session, type or start.

    The table is written first. Then it is read by each kind of lookup: the site's page visits, the sessions that
    started in the second week of May 2024, and the session found first in that week; the results are written
    beside the table.
    """
    work = new_work_dir(spark, "timelines")
    path = f"{work}/timelines"
    write_timelines(timelines.session_timelines(log_rows(spark, base)), path)
    start, end = datetime(2024, 5, 6, tzinfo=timezone.utc), datetime(2024, 5, 13, tzinfo=timezone.utc)
    week = find_timelines(spark, path, started_from=start, started_before=end)
    week.write.parquet(f"{work}/by-start")
    find_timelines(spark, path, event_type="page_visited").write.parquet(f"{work}/by-type")
    session = spark.read.schema(week.schema).parquet(f"{work}/by-start").agg(F.min("session_id")).first()[0]
    find_timelines(spark, path, session_id=session or "").write.parquet(f"{work}/by-session")
    return find_timelines(spark, path)


def audit_stored_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The stored daily tables checked against the log; keys that need repair are written to a table."""
    stored = {
        PAGE_ENGAGEMENT.name: _stored(spark, base, "stored_page_engagement", PAGE_ENGAGEMENT),
        SESSION_METRICS.name: _stored(spark, base, "stored_session_metrics", SESSION_METRICS),
        CLICK_THROUGH_RATES.name: _stored(spark, base, "stored_click_rates", CLICK_THROUGH_RATES),
    }
    return audit.audit_stored_metrics(spark, log_rows(spark, base), stored, f"{new_work_dir(spark, 'audit')}/repairs")


def rebuild_from_topic(spark: SparkSession, base: str, now: datetime = RUN_TIME) -> DataFrame:
    """The log and daily tables restored from the topic's records; returns each day's totals."""
    return rebuild.rebuild_from_topic(spark, load(spark, base, "topic_records"), new_work_dir(spark, "rebuild"), now)


def erase_users(spark: SparkSession, base: str, user_ids: tuple[str, ...] = ("user_uptime_probe",)) -> DataFrame:
    """All stored tables written without the given users, whatever form their events have there."""
    names = ["event_log", "topic_records", "api_requests", "stored_users", "stored_sessions"]
    stored = {name: load(spark, base, name) for name in names}
    messages = {"topic_records": "value", "api_requests": "body"}
    return erasure.erase_users(spark, stored, messages, list(user_ids), new_work_dir(spark, "erased"))


def merge_client_retries(spark: SparkSession, base: str) -> DataFrame:
    """Accepted events with the number of attempts that the client made to post each."""
    return retries.merge_retries(checked_requests(spark, load(spark, base, "api_requests")))


def link_users(spark: SparkSession, base: str) -> DataFrame:
    """The person behind each user id, found through shared sessions."""
    return people.link_users(log_rows(spark, base))


def peak_open_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the most sessions open at once, and when."""
    return capacity.peak_open_sessions(events(spark, base))


def props_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The properties that each event type carries, with value types, frequency and period."""
    return properties.props_catalog(log_rows(spark, base))


def frequent_paths(spark: SparkSession, base: str) -> DataFrame:
    """Page sequences that at least 1% of the sessions follow, and the journeys that are known already."""
    return paths.frequent_paths(events(spark, base), load(spark, base, "journeys"), least_pct=1)
