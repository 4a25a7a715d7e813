"""Session and user level operators: measured time on page, per-session and per-user tables,
measured session metrics, true active users, session status and lifecycle checks, journey mix.

Ordering "by (time, event_id), nulls last" is expressed as the struct key `event_order`, so the
first and last event of a group are partial aggregates (`min_by` / `max_by`), combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteflow.functions.events import (
    PAGE_CLOSED,
    PAGE_VISITED,
    SESSION_CREATED,
    SESSION_ENDED,
    is_click,
    is_type,
    is_visit,
    share_percent,
)
from siteflow.functions.time import seconds_between, utc_date
from siteflow.operators.routing import events_route, page_events
from siteflow.sources.log import CANONICAL_EVENTS_SQL
from siteflow.sources.workspace import stage


def event_order() -> Column:
    """Sort key of events within a group: time, then event id with null ids last."""
    return F.struct(F.col("event_time"), F.col("event_id").isNull(), F.col("event_id"))


def next_in_group(rows: DataFrame, group: list[str], values: list[str], slot_seconds: int = 3600) -> DataFrame:
    """Add `_next`, a struct of `values` from the next row of the same group in (time, id) order
    (null ids last, null group keys equal), or null for a group's last row.

    Each group is cut into time slots of `slot_seconds`, so even a group holding a large share of
    all rows spreads over many tasks: the next row is found inside the slot with a window, and a
    slot's last row takes the first row of the group's next non-empty slot, found with a window
    over one summary row per slot (joined back on group and slot).
    """
    slotted = rows.withColumn("_slot", F.floor(F.unix_micros("event_time") / F.lit(slot_seconds * 1_000_000)))
    value = F.struct(*values)
    in_slot = Window.partitionBy(*group, "_slot").orderBy(F.col("event_time").asc(), F.col("event_id").asc_nulls_last())
    paired = slotted.withColumn("_next", F.lead(value).over(in_slot)).withColumn("_rank", F.row_number().over(in_slot))
    firsts = paired.where(F.col("_rank") == 1).select(*group, "_slot", value.alias("_first"))
    carry = firsts.select(*group, "_slot", F.lead("_first").over(Window.partitionBy(*group).orderBy("_slot")).alias("_carry"))
    same_slot = [F.col(f"t.{k}").eqNullSafe(F.col(f"c.{k}")) for k in group] + [F.col("t._slot") == F.col("c._slot")]
    joined = paired.alias("t").join(carry.alias("c"), same_slot, "left")
    keep = [F.col(f"t.{c}") for c in paired.columns if c not in ("_next", "_slot", "_rank")]
    return joined.select(*keep, F.coalesce(F.col("t._next"), F.col("c._carry")).alias("_next"))


def page_dwell(ev: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Pair each visit with the next page row of the same session and page, if that row is a close.

    One row per visit (repeats included) with `closed_at` and whole `dwell_seconds`, both null when
    the next page row is not a close or there is none. Stray closes give no row. A null session is
    one group. The pairing is `next_in_group`, which spreads a hot session-page over many tasks.
    """
    rows = page_events(events_route(ev)).select(
        "event_id", "user_id", "session_id", "page_path", "event_type", "event_time"
    )
    nxt = next_in_group(rows, ["session_id", "page_path"], ["event_type", "event_time"], slot_seconds).where(
        F.col("event_type") == F.lit(PAGE_VISITED)
    )
    closed = F.coalesce(F.col("_next.event_type") == F.lit(PAGE_CLOSED), F.lit(False))
    return nxt.select(
        "event_id",
        "user_id",
        "session_id",
        "page_path",
        F.col("event_time").alias("visited_at"),
        F.when(closed, F.col("_next.event_time")).alias("closed_at"),
        F.when(closed, seconds_between("event_time", "_next.event_time")).alias("dwell_seconds"),
    )


def page_transitions(ev: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """How often a session's visit to one page is followed by a visit to another page.

    Visits are rows typed exactly 'page_visited' with a page, in a non-null session, in (time, id)
    order; each visit and the session's next visit form one transition (repeats included, a page
    may follow itself). One row per (from_page, to_page) with its count and distinct sessions.
    """
    visits = ev.where(is_visit("event_type") & F.col("page_path").isNotNull() & F.col("session_id").isNotNull()).select(
        "event_id", "session_id", "page_path", "event_time"
    )
    nxt = next_in_group(visits, ["session_id"], ["page_path"], slot_seconds).where(F.col("_next").isNotNull())
    pairs = nxt.groupBy(F.col("page_path").alias("from_page"), F.col("_next.page_path").alias("to_page"), "session_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy("from_page", "to_page").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def page_engagement_measured(ev: DataFrame) -> DataFrame:
    """Daily page engagement with measured time on page, each visit on the UTC day it began.

    Unclosed visits count as visits but stay out of the times; with no closed visit both times are 0.
    """
    dwell = page_dwell(ev).withColumn("date", utc_date("visited_at"))
    per_pair = dwell.groupBy("date", "page_path", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("dwell_seconds").alias("dwell_sum"),
        F.count("dwell_seconds").alias("dwell_n"),
    )
    out = per_pair.groupBy("date", "page_path").agg(
        F.sum("n").alias("total_visits"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.sum("dwell_sum").alias("_sum"),
        F.sum("dwell_n").alias("_n"),
    )
    return out.select(
        "date",
        "page_path",
        "total_visits",
        "unique_users",
        "unique_sessions",
        F.coalesce(F.col("_sum"), F.lit(0)).cast("long").alias("total_time_seconds"),
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).otherwise(F.lit(0.0)).alias("avg_time_seconds"),
    )


def sessions_table(ev: DataFrame) -> DataFrame:
    """One row per non-null session across days: first event's user, bounds, duration, views, clicks."""
    agg = (
        ev.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min_by("user_id", event_order()).alias("user_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count_if(is_visit("event_type")).alias("page_views"),
            F.count_if(is_click("event_type")).alias("clicks"),
        )
    )
    return agg.select(
        "session_id",
        "user_id",
        "started_at",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
        "page_views",
        "clicks",
    )


def users_table(ev: DataFrame) -> DataFrame:
    """One row per non-null user: first and last time seen and distinct sessions."""
    return (
        ev.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
            F.count_distinct("session_id").alias("total_sessions"),
        )
    )


def session_metrics_measured(sessions: DataFrame) -> DataFrame:
    """Daily session metrics from `sessions_table` rows, each session once on its UTC start day."""
    return (
        sessions.withColumn("date", utc_date("started_at"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.avg("page_views").alias("avg_page_views"),
            F.avg("clicks").alias("avg_clicks"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
        )
    )


def active_users(ev: DataFrame, days: int = 1) -> DataFrame:
    """Distinct non-null users active in the `days` days ending on each date that has events.

    Each distinct (date, user) pair is spread over the `days` dates whose window contains it; only
    dates that have events are kept. Dates with events but no users give 0.
    """
    dates = ev.select("date").distinct()
    pairs = ev.where(F.col("user_id").isNotNull()).select("date", "user_id").distinct()
    if days > 1:
        pairs = pairs.select(
            F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), days - 1))).alias("date"), "user_id"
        )
    counts = pairs.groupBy("date").agg(F.count_distinct("user_id").alias("active_users"))
    return dates.join(counts, "date", "left").select(
        "date", F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users")
    )


def session_status_counts(log: DataFrame) -> DataFrame:
    """Sessions created and not ended (active) and sessions ended (completed), over all log rows."""
    per_session = (
        log.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.bool_or(is_type("event_type", SESSION_CREATED)).alias("created"),
            F.bool_or(is_type("event_type", SESSION_ENDED)).alias("ended"),
        )
    )
    return per_session.agg(
        F.count_if(F.col("created") & ~F.col("ended")).alias("active_sessions"),
        F.count_if(F.col("ended")).alias("completed_sessions"),
    )


def session_lifecycle_audit(ev: DataFrame) -> DataFrame:
    """Per non-null session: opens with a start marker, ends with an end marker, and closes every visit."""
    bounds = (
        ev.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min_by("event_type", event_order()).alias("_first"),
            F.max_by("event_type", event_order()).alias("_last"),
        )
    )
    unclosed = (
        page_dwell(ev)
        .where(F.col("session_id").isNotNull() & F.col("dwell_seconds").isNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("unclosed_visits"))
    )
    out = bounds.join(unclosed, "session_id", "left").select(
        "session_id",
        is_type("_first", SESSION_CREATED).alias("starts_ok"),
        is_type("_last", SESSION_ENDED).alias("ends_ok"),
        F.coalesce(F.col("unclosed_visits"), F.lit(0)).cast("long").alias("unclosed_visits"),
    )
    return out.withColumn(
        "complete", F.col("starts_ok") & F.col("ends_ok") & (F.col("unclosed_visits") == F.lit(0))
    )


def journey_paths(journeys: DataFrame) -> DataFrame:
    """Each journey's pages in step order: (journey, pages, steps, first_page)."""
    grouped = journeys.dropDuplicates(["journey", "step"]).groupBy("journey").agg(
        F.array_sort(F.collect_list(F.struct("step", "page_path"))).alias("_steps")
    )
    return grouped.select(
        "journey",
        F.transform("_steps", lambda s: s["page_path"]).alias("pages"),
        F.size("_steps").alias("steps"),
        F.col("_steps")[0]["page_path"].alias("first_page"),
    )


def journey_mix(ev: DataFrame, journeys: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Share of sessions whose first visited pages follow each journey; the rest count as 'other'.

    Only each session's first `max_steps` visits matter (the longest journey), so a ranked window
    with a row limit keeps at most that many rows per session; Spark applies the limit before the
    shuffle, so a hot session never ships its whole history. Sessions meet journeys through an
    equi-join on the first page. Several matches go to the longest journey, then the smallest name.
    """
    paths = journey_paths(journeys)
    if max_steps is None:
        max_steps = int(paths.agg(F.max("steps")).first()[0] or 0)
    sessions = ev.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    visits = ev.where(
        is_visit("event_type") & F.col("page_path").isNotNull() & F.col("session_id").isNotNull()
    )
    w = Window.partitionBy("session_id").orderBy(F.col("event_time").asc(), F.col("event_id").asc_nulls_last())
    first_visits = visits.select("session_id", "page_path", F.row_number().over(w).alias("rn")).where(
        F.col("rn") <= F.lit(max(max_steps, 1))
    )
    session_paths = first_visits.groupBy("session_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "page_path"))), lambda s: s["page_path"]).alias(
            "path"
        )
    )
    candidates = session_paths.join(
        paths, session_paths["path"][0] == paths["first_page"], "inner"
    ).where(F.slice("path", 1, F.col("steps")) == F.col("pages"))
    winners = candidates.groupBy("session_id").agg(
        F.min(F.struct((-F.col("steps")).alias("k"), F.col("journey").alias("journey")))["journey"].alias("journey")
    )
    labelled = sessions.join(winners, "session_id", "left").select(
        F.coalesce(F.col("journey"), F.lit("other")).alias("journey")
    )
    counts = labelled.groupBy("journey").agg(F.count(F.lit(1)).alias("sessions"))
    names = paths.select("journey").union(counts.sparkSession.range(1).select(F.lit("other").alias("journey")))
    total = counts.select(F.sum("sessions")).scalar()
    return names.distinct().join(counts, "journey", "left").select(
        "journey",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        share_percent(F.coalesce(F.col("sessions"), F.lit(0)), total).alias("pct"),
    )


# ---- Reference SQL (DuckDB), stating the results above over the raw log view `event_log` ----

_PAGE_DWELL = """
page_rows AS (
  SELECT * FROM events
  WHERE NOT coalesce(contains(lower(event_type), 'session'), false)
    AND event_type IN ('page_visited', 'page_closed') AND page_path IS NOT NULL),
paired AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time
  FROM page_rows
  WINDOW w AS (PARTITION BY session_id, page_path ORDER BY event_time, event_id NULLS LAST)),
page_dwell AS (
  SELECT event_id, user_id, session_id, page_path, event_time AS visited_at,
         CASE WHEN next_type = 'page_closed' THEN next_time END AS closed_at,
         CASE WHEN next_type = 'page_closed'
              THEN CAST(trunc((epoch_us(next_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) END AS dwell_seconds
  FROM paired WHERE event_type = 'page_visited')
"""

# Reference SQL: measured time on page per visit.
PAGE_DWELL_SQL = "WITH " + CANONICAL_EVENTS_SQL + ", " + _PAGE_DWELL + "SELECT * FROM page_dwell"

# Reference SQL: daily page engagement with measured times.
PAGE_ENGAGEMENT_MEASURED_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + ", "
    + _PAGE_DWELL
    + """
SELECT CAST(timezone('UTC', visited_at) AS DATE) AS date, page_path, count(*) AS total_visits,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       CAST(coalesce(sum(dwell_seconds), 0) AS BIGINT) AS total_time_seconds,
       coalesce(avg(dwell_seconds), 0.0)::DOUBLE AS avg_time_seconds
FROM page_dwell GROUP BY 1, 2
"""
)

_SESSIONS = """
sessions AS (
  SELECT session_id, first(user_id ORDER BY event_time, event_id NULLS LAST) AS user_id,
         min(event_time) AS started_at, max(event_time) AS ended_at,
         CAST(trunc((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0) AS BIGINT) AS duration_seconds,
         CAST(count_if(event_type = 'page_visited') AS BIGINT) AS page_views,
         CAST(count_if(contains(event_type, 'click')) AS BIGINT) AS clicks
  FROM events WHERE session_id IS NOT NULL GROUP BY session_id)
"""

# Reference SQL: one row per session.
SESSIONS_TABLE_SQL = "WITH " + CANONICAL_EVENTS_SQL + ", " + _SESSIONS + "SELECT * FROM sessions"

# Reference SQL: one row per user.
USERS_TABLE_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + """
SELECT user_id, min(event_time) AS first_seen_at, max(event_time) AS last_seen_at,
       count(DISTINCT session_id) AS total_sessions
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
"""
)

# Reference SQL: daily session metrics with measured durations, sessions on their start day.
SESSION_METRICS_MEASURED_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + ", "
    + _SESSIONS
    + """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS date, count(*) AS total_sessions,
       avg(page_views) AS avg_page_views, avg(clicks) AS avg_clicks,
       count(DISTINCT user_id) AS unique_users, avg(duration_seconds) AS avg_duration_seconds
FROM sessions GROUP BY 1
"""
)


def active_users_sql(days: int) -> str:
    """Reference SQL: distinct users in the `days` days ending on each date with events."""
    return (
        "WITH "
        + CANONICAL_EVENTS_SQL
        + f"""
, dates AS (SELECT DISTINCT date FROM events),
pairs AS (SELECT DISTINCT date, user_id FROM events WHERE user_id IS NOT NULL)
SELECT d.date, count(DISTINCT p.user_id) AS active_users
FROM dates d LEFT JOIN pairs p ON p.date BETWEEN d.date - {days - 1} AND d.date
GROUP BY d.date
"""
    )


DAILY_ACTIVE_USERS_SQL = active_users_sql(1)
WEEKLY_ACTIVE_USERS_SQL = active_users_sql(7)

# Reference SQL: active and completed sessions over all log rows.
SESSION_STATUS_COUNTS_SQL = """
WITH s AS (
  SELECT session_id, bool_or(coalesce(event_type = 'session_created', false)) AS created,
         bool_or(coalesce(event_type = 'session_ended', false)) AS ended
  FROM event_log WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT CAST(count_if(created AND NOT ended) AS BIGINT) AS active_sessions,
       CAST(count_if(ended) AS BIGINT) AS completed_sessions
FROM s
"""

# Reference SQL: lifecycle audit per session.
SESSION_LIFECYCLE_AUDIT_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + ", "
    + _PAGE_DWELL
    + """
, b AS (
  SELECT session_id,
         first(event_type ORDER BY event_time, event_id NULLS LAST) AS first_type,
         last(event_type ORDER BY event_time, event_id NULLS LAST) AS last_type
  FROM events WHERE session_id IS NOT NULL GROUP BY session_id),
u AS (SELECT session_id, count(*) AS n FROM page_dwell
      WHERE session_id IS NOT NULL AND dwell_seconds IS NULL GROUP BY session_id)
SELECT b.session_id, coalesce(first_type = 'session_created', false) AS starts_ok,
       coalesce(last_type = 'session_ended', false) AS ends_ok,
       CAST(coalesce(u.n, 0) AS BIGINT) AS unclosed_visits,
       coalesce(first_type = 'session_created', false) AND coalesce(last_type = 'session_ended', false)
         AND coalesce(u.n, 0) = 0 AS complete
FROM b LEFT JOIN u USING (session_id)
"""
)

# Reference SQL: journey mix over the log and the `journeys` view.
JOURNEY_MIX_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + """
, j AS (SELECT journey, list(page_path ORDER BY step) AS pages, count(*) AS steps
        FROM (SELECT DISTINCT journey, step, page_path FROM journeys) GROUP BY journey),
s AS (SELECT DISTINCT session_id FROM events WHERE session_id IS NOT NULL),
p AS (SELECT session_id, list(page_path ORDER BY event_time, event_id NULLS LAST) AS path
      FROM events WHERE event_type = 'page_visited' AND page_path IS NOT NULL AND session_id IS NOT NULL
      GROUP BY session_id),
m AS (SELECT p.session_id, j.journey, j.steps FROM p JOIN j ON p.path[1:j.steps] = j.pages),
w AS (SELECT session_id, arg_min(journey, (-steps, journey)) AS journey FROM m GROUP BY session_id),
l AS (SELECT coalesce(w.journey, 'other') AS journey FROM s LEFT JOIN w USING (session_id)),
c AS (SELECT journey, count(*) AS sessions FROM l GROUP BY journey),
names AS (SELECT journey FROM j UNION SELECT 'other')
SELECT names.journey, CAST(coalesce(c.sessions, 0) AS BIGINT) AS sessions,
       CASE WHEN (SELECT count(*) FROM s) > 0
            THEN coalesce(c.sessions, 0)::DOUBLE / (SELECT count(*) FROM s)::DOUBLE * 100.0 ELSE 0.0 END AS pct
FROM names LEFT JOIN c USING (journey)
"""
)

# Reference SQL: page-to-page transitions within sessions.
PAGE_TRANSITIONS_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + """
, v AS (SELECT session_id, page_path AS from_page,
               lead(page_path) OVER (PARTITION BY session_id ORDER BY event_time, event_id NULLS LAST) AS to_page
        FROM events WHERE event_type = 'page_visited' AND page_path IS NOT NULL AND session_id IS NOT NULL)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM v WHERE to_page IS NOT NULL GROUP BY from_page, to_page
"""
)


def _steps_reached(ev: DataFrame, steps: DataFrame) -> DataFrame:
    """`session_id`, `journey` and how many `steps` of the journey each session reached, if any.

    Step k is reached at the session's earliest visit to page k that comes after the visit that reached step
    k-1, in (time, id, page) order; visits equal in all three are one. Visits to journey pages are written to
    the shared folder once; each step joins its visits to how far each session has come and keeps the
    earliest. Joins and aggregations share the keys (session, journey).
    """
    max_steps = int(steps.agg(F.max("step")).first()[0] or 0)
    visits = ev.where(
        is_visit("event_type") & F.col("page_path").isNotNull() & F.col("session_id").isNotNull()
    ).select("session_id", "page_path", F.struct(event_order().alias("order"), "page_path").alias("at"))
    found = visits.join(steps, "page_path").select("session_id", "journey", "step", "at")
    found = stage(ev.sparkSession, found, "funnel-visits")

    reached = (
        found.where(F.col("step") == 1)
        .groupBy("session_id", "journey")
        .agg(F.min("at").alias("last_at"))
        .withColumn("steps", F.lit(1))
    )
    for k in range(2, max_steps + 1):
        step_visits = found.where(F.col("step") == k).select("session_id", "journey", "at")
        # A session that missed a step has no `last_at`, so no later visit counts for it.
        reached = (
            reached.join(step_visits, ["session_id", "journey"], "left")
            .groupBy("session_id", "journey")
            .agg(F.min(F.when(F.col("at") > F.col("last_at"), F.col("at"))).alias("last_at"), F.max("steps").alias("steps"))
            .withColumn("steps", F.col("steps") + F.col("last_at").isNotNull().cast("int"))
        )
    return reached.select("session_id", "journey", "steps")


def _journey_steps(journeys: DataFrame) -> DataFrame:
    return journeys.select("journey", "step", "page_path").dropDuplicates(["journey", "step"])


def session_funnel(ev: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per journey and step: sessions that visited the journey's pages in step order (other pages
    may come between), conversion from step 1 in percent, and drop-off from the previous step."""
    steps = _journey_steps(journeys)
    counts = (
        _steps_reached(ev, steps)
        .select("journey", F.explode(F.sequence(F.lit(1), F.col("steps"))).alias("step"))
        .groupBy("journey", "step")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    table = steps.join(counts, ["journey", "step"], "left").withColumn("sessions", F.coalesce("sessions", F.lit(0)))
    in_order = Window.partitionBy("journey").orderBy("step")
    return table.select(
        "journey",
        "step",
        "page_path",
        "sessions",
        share_percent(F.col("sessions"), F.first("sessions").over(in_order)).alias("conversion_pct"),
        F.coalesce(F.lag("sessions").over(in_order) - F.col("sessions"), F.lit(0)).cast("long").alias("drop_off"),
    )


def daily_session_funnel(ev: DataFrame, journeys: DataFrame) -> DataFrame:
    """The journey funnel for each UTC day on which sessions start, steps that none reach included.

    A session starts with its earliest event of any type. `conversion_pct` is the share of the day's sessions
    at the journey's first step, `drop_off_pct` the share of those at the previous step that went no further;
    both are 0 without such sessions. `journeys` is the site's short list of known paths.
    """
    steps = _journey_steps(journeys)
    starts = (
        ev.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(utc_date(F.min("event_time")).alias("date"))
    )
    starts = stage(ev.sparkSession, starts, "session-starts")
    counts = (
        _steps_reached(ev, steps)
        .join(starts, "session_id")
        .select("date", "journey", F.explode(F.sequence(F.lit(1), F.col("steps"))).alias("step"))
        .groupBy("date", "journey", "step")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = [F.struct(F.lit(r["journey"]).alias("journey"), F.lit(r["step"]).alias("step")) for r in steps.collect()]
    at = F.explode(F.array(*known).cast("array<struct<journey: string, step: int>>")).alias("at")
    every = starts.select("date").distinct().select("date", at).select("date", "at.*")
    table = every.join(counts, ["date", "journey", "step"], "left").withColumn("sessions", F.coalesce("n", F.lit(0)))
    in_order = Window.partitionBy("date", "journey").orderBy("step")
    previous = F.lag("sessions").over(in_order)
    return table.select(
        "date",
        "journey",
        "step",
        "sessions",
        share_percent(F.col("sessions"), F.first("sessions").over(in_order)).alias("conversion_pct"),
        F.coalesce(share_percent(previous - F.col("sessions"), previous), F.lit(0.0)).alias("drop_off_pct"),
    )
