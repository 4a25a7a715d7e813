"""How visitors move through the site and come back: entry and exit pages, and weekly cohorts of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteflow.functions.events import is_visit, share_percent
from siteflow.operators.sessions import event_order


def entry_exit_pages(ev: DataFrame) -> DataFrame:
    """Per page: visits, and the sessions that enter, leave or bounce there, with their rates in percent.

    Visits are rows typed exactly 'page_visited' with a session and a page; those equal in session, time, id
    and page are one. A session enters at its first visit and leaves at its last, by (time, id, page), nulls
    last; it bounces when they are the same visit. `bounce_pct` is of entries, `exit_pct` of views.
    """
    visits = ev.where(is_visit("event_type") & F.col("page_path").isNotNull() & F.col("session_id").isNotNull())
    # Both branches below read the same shuffled rows, so the log is scanned once.
    once = visits.select("session_id", "event_time", "event_id", "page_path").distinct()
    at = F.struct(event_order().alias("order"), "page_path")
    ends = once.groupBy("session_id").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    bounced = (F.col("first") == F.col("last")).cast("int")
    row = lambda page, entry, out, bounce: F.struct(
        F.col(page).alias("page_path"), F.lit(entry).alias("entry"), F.lit(out).alias("exit"), bounce.alias("bounce")
    )
    edges = ends.select(F.inline(F.array(row("first.page_path", 1, 0, bounced), row("last.page_path", 0, 1, F.lit(0)))))
    by_page = edges.groupBy("page_path").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces")
    )
    views = once.groupBy("page_path").agg(F.count(F.lit(1)).alias("views"))
    counts = views.join(by_page, "page_path", "left").na.fill(0, ["entries", "exits", "bounces"])
    return counts.select(
        "page_path",
        "views",
        "entries",
        "exits",
        "bounces",
        share_percent("bounces", "entries").alias("bounce_pct"),
        share_percent("exits", "views").alias("exit_pct"),
    )


def user_retention(ev: DataFrame) -> DataFrame:
    """Of the users first seen in each week, how many are active in that and each later week.

    Weeks start on Monday, UTC. An empty user id is a user, a null one is none. Each task reduces its rows to
    the weeks of each user before the shuffle. Weeks in which nobody of a cohort is active have no row.
    """
    week = F.date_sub("date", F.weekday("date"))
    weeks = ev.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = active.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first week.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        "weeks_later",
        cohort.alias("cohort_users"),
        "active_users",
        share_percent(F.col("active_users"), cohort).alias("retention_pct"),
    )
