"""The three daily metric tables: page engagement, session metrics and click-through rates.

Each takes canonical events (with `date`) and is a chain of partial/final aggregations, so a hot
page, session or user is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteflow.functions.events import (
    ASSUMED_SESSION_SECONDS,
    ASSUMED_VISIT_SECONDS,
    assumed_seconds,
    ctr_percent,
    is_click,
    is_session_type,
    is_visit,
)
from siteflow.operators.routing import click_events, events_route, visit_events
from siteflow.sources.log import CANONICAL_EVENTS_SQL


def page_visit_counts(ev: DataFrame) -> DataFrame:
    """Per (date, page_path): visits, distinct users and distinct sessions of visits with a page.

    Visits are first combined per (date, page, user, session) so that the two exact distinct
    counts run over that small intermediate instead of every event.
    """
    visits = visit_events(ev).where(F.col("page_path").isNotNull())
    per_pair = visits.groupBy("date", "page_path", "user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("date", "page_path").agg(
        F.sum("n").alias("total_visits"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )


def page_engagement(ev: DataFrame, seconds_per_visit: int = ASSUMED_VISIT_SECONDS) -> DataFrame:
    """Daily visits, distinct users and sessions per page on the events route, with a fixed time per visit."""
    counts = page_visit_counts(events_route(ev))
    return counts.select(
        "date",
        "page_path",
        "total_visits",
        "unique_users",
        "unique_sessions",
        assumed_seconds("total_visits", seconds_per_visit).cast("long").alias("total_time_seconds"),
        F.lit(float(seconds_per_visit)).alias("avg_time_seconds"),
    )


def session_day_stats(ev: DataFrame) -> DataFrame:
    """Per (date, session_id): page views, clicks and distinct users. A null session is one group."""
    return ev.groupBy("date", "session_id").agg(
        F.count_if(is_visit("event_type")).alias("page_views"),
        F.count_if(is_click("event_type")).alias("clicks"),
        F.count_distinct("user_id").alias("users"),
    )


def daily_session_rollup(stats: DataFrame, session_seconds: float = ASSUMED_SESSION_SECONDS) -> DataFrame:
    """Per date over `session_day_stats`: sessions, mean views and clicks, and the summed user counts.

    `unique_users` sums per-session counts, so a user with two sessions counts twice; the null
    session group adds to the means and users but not to `total_sessions`.
    """
    return stats.groupBy("date").agg(
        F.count("session_id").alias("total_sessions"),
        F.avg("page_views").alias("avg_page_views"),
        F.avg("clicks").alias("avg_clicks"),
        F.sum("users").alias("unique_users"),
        F.lit(float(session_seconds)).alias("avg_duration_seconds"),
    )


def session_metrics(ev: DataFrame, session_seconds: float = ASSUMED_SESSION_SECONDS) -> DataFrame:
    """Daily session metrics over both routes, with a fixed session duration."""
    return daily_session_rollup(session_day_stats(ev), session_seconds)


def page_view_counts(ev: DataFrame) -> DataFrame:
    """Visits per (date, page_path), a null page forming its own group."""
    return visit_events(ev).groupBy("date", "page_path").agg(F.count(F.lit(1)).alias("views"))


def button_click_counts(ev: DataFrame) -> DataFrame:
    """Clicks per (date, page_path, button_id), null keys kept."""
    return click_events(ev).groupBy("date", "page_path", "button_id").agg(F.count(F.lit(1)).alias("clicks"))


def click_through_rates(ev: DataFrame) -> DataFrame:
    """Daily clicks per page and button on the events route, as a percentage of that page's visits.

    One scan feeds one aggregation keyed by (date, page, is_click, button): visit rows count a
    page's views, click rows count each button's clicks. A window over each (date, page) then
    hands the views to that page's click rows, so the log is read once and only aggregated rows
    are shuffled a second time. A null page never has views (equi-join semantics).
    """
    rows = events_route(ev).where(is_visit("event_type") | is_click("event_type"))
    click = is_click("event_type")
    counts = rows.groupBy(
        "date", "page_path", click.alias("_click"), F.when(click, F.col("button_id")).alias("button_id")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return _attach_views(counts)


def _attach_views(counts: DataFrame) -> DataFrame:
    page = Window.partitionBy("date", "page_path")
    page_views = F.max(F.when(~F.col("_click"), F.col("_n"))).over(page)
    views = F.when(F.col("page_path").isNull(), F.lit(0)).otherwise(F.coalesce(page_views, F.lit(0))).cast("long")
    return (
        counts.withColumn("views", views)
        .where(F.col("_click"))
        .select(
            "date",
            "page_path",
            "button_id",
            F.col("_n").alias("clicks"),
            "views",
            ctr_percent(F.col("_n"), F.col("views")).alias("ctr"),
        )
    )


_EVENTS_ROUTE = "events_route AS (SELECT * FROM events WHERE NOT coalesce(contains(lower(event_type), 'session'), false))"

# Reference SQL (DuckDB) for `page_engagement` over the raw log.
PAGE_ENGAGEMENT_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + ", "
    + _EVENTS_ROUTE
    + """
SELECT date, page_path, count(*) AS total_visits, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, CAST(count(*) * 30 AS BIGINT) AS total_time_seconds,
       30.0::DOUBLE AS avg_time_seconds
FROM events_route WHERE event_type = 'page_visited' AND page_path IS NOT NULL
GROUP BY date, page_path
"""
)

_SESSION_DAY_STATS = """
session_day_stats AS (
  SELECT date, session_id,
         CAST(count_if(event_type = 'page_visited') AS BIGINT) AS page_views,
         CAST(count_if(contains(event_type, 'click')) AS BIGINT) AS clicks,
         count(DISTINCT user_id) AS users
  FROM events GROUP BY date, session_id)
"""

# Reference SQL (DuckDB) for `session_day_stats` over the raw log.
SESSION_DAY_STATS_SQL = "WITH " + CANONICAL_EVENTS_SQL + ", " + _SESSION_DAY_STATS + "SELECT * FROM session_day_stats"

# Reference SQL (DuckDB) for `session_metrics` over the raw log.
SESSION_METRICS_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + ", "
    + _SESSION_DAY_STATS
    + """
SELECT date, count(session_id) AS total_sessions, avg(page_views) AS avg_page_views,
       avg(clicks) AS avg_clicks, CAST(sum(users) AS BIGINT) AS unique_users,
       180.0::DOUBLE AS avg_duration_seconds
FROM session_day_stats GROUP BY date
"""
)

_CLICK_THROUGH_RATES = """
views AS (SELECT date, page_path, count(*) AS views FROM events_route
          WHERE event_type = 'page_visited' GROUP BY date, page_path),
clicks AS (SELECT date, page_path, button_id, count(*) AS clicks FROM events_route
           WHERE contains(event_type, 'click') GROUP BY date, page_path, button_id),
click_through_rates AS (
  SELECT c.date, c.page_path, c.button_id, c.clicks, CAST(coalesce(v.views, 0) AS BIGINT) AS views,
         CASE WHEN coalesce(v.views, 0) > 0 THEN (c.clicks::DOUBLE / v.views::DOUBLE) * 100.0 ELSE 0.0 END AS ctr
  FROM clicks c LEFT JOIN views v ON c.date = v.date AND c.page_path = v.page_path)
"""

# Reference SQL (DuckDB) for `click_through_rates` over the raw log.
CLICK_THROUGH_RATES_SQL = (
    "WITH " + CANONICAL_EVENTS_SQL + ", " + _EVENTS_ROUTE + ", " + _CLICK_THROUGH_RATES + "SELECT * FROM click_through_rates"
)

# Reference SQL (DuckDB): CTEs `page_engagement`, `session_metrics` and `click_through_rates`
# over `events`, for SQL that builds on the daily tables.
DAILY_TABLES_SQL = (
    CANONICAL_EVENTS_SQL
    + ", "
    + _EVENTS_ROUTE
    + """
, page_engagement AS (
  SELECT date, page_path, count(*) AS total_visits, count(DISTINCT user_id) AS unique_users,
         count(DISTINCT session_id) AS unique_sessions, CAST(count(*) * 30 AS BIGINT) AS total_time_seconds,
         30.0::DOUBLE AS avg_time_seconds
  FROM events_route WHERE event_type = 'page_visited' AND page_path IS NOT NULL GROUP BY date, page_path),
"""
    + _SESSION_DAY_STATS
    + """
, session_metrics AS (
  SELECT date, count(session_id) AS total_sessions, avg(page_views) AS avg_page_views,
         avg(clicks) AS avg_clicks, CAST(sum(users) AS BIGINT) AS unique_users,
         180.0::DOUBLE AS avg_duration_seconds
  FROM session_day_stats GROUP BY date),
"""
    + _CLICK_THROUGH_RATES
    + ", as_of AS (SELECT max(date) AS d FROM events)\n"
)
