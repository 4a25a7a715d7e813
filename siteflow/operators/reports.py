"""Reports over events and the daily tables: type breakdown, throughput, dashboard cards, trends,
top-k lists, range click-through rates, site-search terms and approximate counts for dashboards.

Dashboard ranges end on `as_of`, the latest event day by default, and "the last N days" means
as_of - (N - 1) through as_of. Totals used for shares come from scalar subqueries, never from a
single-partition window or a cross join.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from siteflow.functions.events import SEARCH_PERFORMED, ctr_percent, is_type, share_percent
from siteflow.functions.json import parse_object, variant_field
from siteflow.functions.time import seconds_between, utc_date
from siteflow.operators.metrics import DAILY_TABLES_SQL
from siteflow.sources.log import CANONICAL_EVENTS_SQL


def latest_day(ev: DataFrame) -> Column:
    """The latest event day, as a scalar subquery column."""
    return ev.select(F.max("date")).scalar()


def in_last_days(day: Column | str, as_of: Column, days: int) -> Column:
    """True for days from as_of - (days - 1) through as_of."""
    d = F.col(day) if isinstance(day, str) else day
    return d.between(F.date_sub(as_of, days - 1), as_of)


def event_type_breakdown(log: DataFrame) -> DataFrame:
    """Rows and percentage share per exact event type (null its own group), by type name, nulls last."""
    counts = log.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    total = counts.select(F.sum("events")).scalar()
    return counts.select("event_type", "events", share_percent("events", total).alias("pct")).orderBy(
        F.col("event_type").asc_nulls_last()
    )


def event_throughput(ev: DataFrame) -> DataFrame:
    """Total events, whole seconds from first to last event, and events per second (null for a zero span)."""
    agg = ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    elapsed = seconds_between("_first", "_last")
    return agg.select(
        "total_events",
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed > 0, F.col("total_events") / elapsed.cast("double")).alias("events_per_second"),
    )


def summary_cards(session_daily: DataFrame, page_daily: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """One dashboard row over the last `days` days of the daily session and page tables.

    `active_users` sums the daily `unique_users`, so it inherits their double counting; the mean
    duration is weighted by sessions (0 when there are none).
    """
    sm = session_daily.where(in_last_days("date", as_of, days))
    pe = page_daily.where(in_last_days("date", as_of, days))
    page_views = pe.select(F.coalesce(F.sum("total_visits"), F.lit(0)).cast("long")).scalar()
    agg = sm.agg(
        F.coalesce(F.sum("total_sessions"), F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce(F.sum("unique_users"), F.lit(0)).cast("long").alias("active_users"),
        F.sum(F.col("avg_duration_seconds") * F.col("total_sessions")).alias("_weighted"),
    )
    return agg.select(
        "total_sessions",
        "active_users",
        F.when(F.col("total_sessions") > 0, F.col("_weighted") / F.col("total_sessions"))
        .otherwise(F.lit(0.0))
        .alias("avg_duration_seconds"),
        page_views.alias("page_views"),
    )


def session_trends(session_daily: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Daily session metrics of the last `days` days in date order."""
    return session_daily.where(in_last_days("date", as_of, days)).orderBy("date")


def top_pages(page_daily: DataFrame, as_of: Column, days: int = 7, k: int = 10) -> DataFrame:
    """The `k` most visited pages of the last `days` days; ties by path."""
    return (
        page_daily.where(in_last_days("date", as_of, days))
        .groupBy("page_path")
        .agg(F.sum("total_visits").cast("long").alias("total_visits"))
        .orderBy(F.col("total_visits").desc(), F.col("page_path").asc())
        .limit(k)
    )


def top_buttons(click_daily: DataFrame, as_of: Column, days: int = 7, k: int = 10) -> DataFrame:
    """The `k` most clicked non-null buttons of the last `days` days, across pages; ties by id."""
    return (
        click_daily.where(in_last_days("date", as_of, days) & F.col("button_id").isNotNull())
        .groupBy("button_id")
        .agg(F.sum("clicks").cast("long").alias("clicks"))
        .orderBy(F.col("clicks").desc(), F.col("button_id").asc())
        .limit(k)
    )


def ctr_details(click_daily: DataFrame, as_of: Column, days: int = 7, k: int | None = None) -> DataFrame:
    """Click-through rate per page and button over a range, as a ratio of sums.

    Views are summed over the rows of that button only, so they cover the days it was clicked.
    """
    out = (
        click_daily.where(in_last_days("date", as_of, days))
        .groupBy("page_path", "button_id")
        .agg(F.sum("clicks").cast("long").alias("clicks"), F.sum("views").cast("long").alias("views"))
        .withColumn("ctr", ctr_percent("clicks", "views"))
        .orderBy(F.col("clicks").desc(), F.col("page_path").asc_nulls_last(), F.col("button_id").asc_nulls_last())
    )
    return out.limit(k) if k else out


def normalize_term(text: str | None) -> str | None:
    """A search term as users mean it: outer white space removed, NFKC-normalised, case-folded."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text.strip()).casefold()


@pandas_udf(StringType())
def _normalize_terms(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_term)


def search_terms(log: DataFrame) -> DataFrame:
    """Search events' raw query text: rows typed 'search_performed' whose props hold a string `q`."""
    obj = parse_object("props")
    q = variant_field(obj, "q")
    return (
        log.where(is_type("event_type", SEARCH_PERFORMED))
        .select(F.when(F.schema_of_variant(q) == F.lit("STRING"), F.try_variant_get(q, "$", "string")).alias("q"))
        .where(F.col("q").isNotNull())
    )


def top_search_terms(log: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most frequent normalised search terms; ties by term.

    Raw texts are counted first on the JVM, so Python normalises each distinct text once.
    """
    raw = search_terms(log).groupBy("q").agg(F.count(F.lit(1)).alias("n"))
    terms = raw.select(_normalize_terms("q").alias("term"), "n").where(F.col("term") != F.lit(""))
    return (
        terms.groupBy("term")
        .agg(F.sum("n").cast("long").alias("searches"))
        .orderBy(F.col("searches").desc(), F.col("term").asc())
        .limit(k)
    )


def hourly_traffic(ev: DataFrame) -> DataFrame:
    """Per UTC hour with events: rows, page visits and distinct non-null sessions and users."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / F.lit(3600)) * F.lit(3600))
    return ev.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("event_type", "page_visited")).alias("visits"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


def late_arrivals(received: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per UTC day of events: how many arrived only after the day's metrics had first been computed.

    `received` holds `event_time` and `arrived_at`, and `metrics` the stored rows of a daily table. A day was
    first computed at the earliest `created_at` of its rows; no event is late for a day that never was.
    """
    per_day = metrics.groupBy("date").agg(F.min("created_at").alias("first_computed_at"))
    dated = received.where(F.col("event_time").isNotNull()).withColumn("date", utc_date("event_time"))
    counted = dated.join(per_day, "date", "left").groupBy("date", "first_computed_at").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("arrived_at") > F.col("first_computed_at")).alias("late_events")
    )
    return counted.withColumn("late_pct", share_percent("late_events", "events"))


def approx_daily_unique_users(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: estimated distinct users (HyperLogLog++, relative error about `rsd`) and exact rows."""
    return ev.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_dwell_quantiles(dwell: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per page: closed visits and estimated median and 90th percentile of dwell seconds.

    The estimates come from mergeable sketches, so the work is partial per task and exact enough
    that each value's rank is within about n / accuracy of the target.
    """
    closed = dwell.where(F.col("dwell_seconds").isNotNull())
    agg = closed.groupBy("page_path").agg(
        F.count(F.lit(1)).alias("closed_visits"),
        F.percentile_approx("dwell_seconds", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "page_path",
        "closed_visits",
        F.col("_q")[0].cast("double").alias("median_dwell"),
        F.col("_q")[1].cast("double").alias("p90_dwell"),
    )


# ---- Reference SQL (DuckDB) over the raw log view `event_log` ----

EVENT_TYPE_BREAKDOWN_SQL = """
SELECT event_type, count(*) AS events,
       count(*)::DOUBLE / (SELECT count(*) FROM event_log)::DOUBLE * 100.0 AS pct
FROM event_log GROUP BY event_type ORDER BY event_type NULLS LAST
"""

EVENT_THROUGHPUT_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + """
, a AS (SELECT count(*) AS n,
               CAST(trunc((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0) AS BIGINT) AS e
        FROM events)
SELECT n AS total_events, e AS elapsed_seconds, CASE WHEN e > 0 THEN n::DOUBLE / e::DOUBLE END AS events_per_second
FROM a
"""
)

SUMMARY_CARDS_SQL = (
    "WITH "
    + DAILY_TABLES_SQL
    + """
, sm AS (SELECT * FROM session_metrics, as_of WHERE date BETWEEN as_of.d - 6 AND as_of.d),
pe AS (SELECT * FROM page_engagement, as_of WHERE date BETWEEN as_of.d - 6 AND as_of.d)
SELECT CAST(coalesce(sum(total_sessions), 0) AS BIGINT) AS total_sessions,
       CAST(coalesce(sum(unique_users), 0) AS BIGINT) AS active_users,
       CASE WHEN coalesce(sum(total_sessions), 0) > 0
            THEN sum(avg_duration_seconds * total_sessions) / sum(total_sessions) ELSE 0.0 END AS avg_duration_seconds,
       (SELECT CAST(coalesce(sum(total_visits), 0) AS BIGINT) FROM pe) AS page_views
FROM sm
"""
)

SESSION_TRENDS_SQL = (
    "WITH "
    + DAILY_TABLES_SQL
    + """
SELECT date, total_sessions, avg_page_views, avg_clicks, unique_users, avg_duration_seconds
FROM session_metrics, as_of WHERE date BETWEEN as_of.d - 29 AND as_of.d ORDER BY date
"""
)

TOP_PAGES_SQL = (
    "WITH "
    + DAILY_TABLES_SQL
    + """
SELECT page_path, CAST(sum(total_visits) AS BIGINT) AS total_visits
FROM page_engagement, as_of WHERE date BETWEEN as_of.d - 6 AND as_of.d
GROUP BY page_path ORDER BY total_visits DESC, page_path LIMIT 10
"""
)

TOP_BUTTONS_SQL = (
    "WITH "
    + DAILY_TABLES_SQL
    + """
SELECT button_id, CAST(sum(clicks) AS BIGINT) AS clicks
FROM click_through_rates, as_of WHERE date BETWEEN as_of.d - 6 AND as_of.d AND button_id IS NOT NULL
GROUP BY button_id ORDER BY clicks DESC, button_id LIMIT 10
"""
)

CTR_DETAILS_SQL = (
    "WITH "
    + DAILY_TABLES_SQL
    + """
, r AS (SELECT page_path, button_id, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(views) AS BIGINT) AS views
        FROM click_through_rates, as_of WHERE date BETWEEN as_of.d - 6 AND as_of.d
        GROUP BY page_path, button_id)
SELECT page_path, button_id, clicks, views,
       CASE WHEN views > 0 THEN (clicks::DOUBLE / views::DOUBLE) * 100.0 ELSE 0.0 END AS ctr
FROM r ORDER BY clicks DESC, page_path NULLS LAST, button_id NULLS LAST
"""
)


def share_of_total(df: DataFrame, col: str, name: str = "pct") -> DataFrame:
    """Add `name`: each row's `col` as a percentage of the column's total (0 when the total is 0)."""
    total = df.select(F.sum(col)).scalar()
    return df.withColumn(name, share_percent(F.col(col), F.coalesce(total, F.lit(0))))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named frame, counted by Spark in one job per frame."""
    items = list(frames.items())
    first_name, first = items[0]
    out = first.select(F.lit(first_name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    for name, df in items[1:]:
        out = out.unionByName(df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return out

HOURLY_TRAFFIC_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour, count(*) AS events,
       CAST(count_if(event_type = 'page_visited') AS BIGINT) AS visits,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM events GROUP BY 1
"""
)
