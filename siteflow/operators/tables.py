"""Table operations: deduplication, constraint checks, conforming to stored layouts, lookups,
orphans and cascading deletes, and key-based merges into stored tables.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteflow.functions.ids import key_id
from siteflow.functions.time import parse_event_time, utc_date
from siteflow.schema import EVENT_MAX_LENGTHS, LOG_COLUMNS, PAGE_ENGAGEMENT_SCHEMA
from siteflow.sources.log import CANONICAL_EVENTS_SQL


def dedupe_events(ev: DataFrame, keep_date: bool = False) -> DataFrame:
    """One row per non-null event_id: the copy with the earliest time (other columns break ties).

    The choice is a `min` over a struct, a partial aggregate: redeliveries of one id are combined
    map-side, so even an id repeated across a third of the input never gathers in one task.
    """
    rest = [c for c in LOG_COLUMNS if c not in ("event_id", "event_time")]
    picked = (
        ev.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct("event_time", *rest)).alias("_row"))
    )
    cols = [F.col("event_id")] + [F.col(f"_row.{c}").alias(c) for c in LOG_COLUMNS if c != "event_id"]
    out = picked.select(*cols)
    return out.withColumn("date", utc_date("event_time")) if keep_date else out


def check_constraints(log: DataFrame) -> DataFrame:
    """Rows of the raw log that would break each rule of the raw-events table, zero counts included.

    Rules: not_null on event_id, event_type and event_time (a time that is not ISO-8601 counts),
    max_length in characters per column, and primary_key on event_id (rows beyond the first per id).
    All counts come from one aggregation pass.
    """
    checks: list[tuple[str, str, Column]] = [
        ("not_null", "event_id", F.count_if(F.col("event_id").isNull())),
        ("not_null", "event_type", F.count_if(F.col("event_type").isNull())),
        ("not_null", "event_time", F.count_if(parse_event_time("event_time").isNull())),
    ]
    for c, limit in EVENT_MAX_LENGTHS.items():
        checks.append(("max_length", c, F.count_if(F.char_length(c) > F.lit(limit))))
    checks.append(("primary_key", "event_id", F.count("event_id") - F.count_distinct("event_id")))
    row = log.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = ", ".join(f"'{rule}', '{col}', c{i}" for i, (rule, col, _) in enumerate(checks))
    return row.selectExpr(f"stack({len(checks)}, {stacked}) AS (rule, column, violations)")


def offending_rows(log: DataFrame) -> DataFrame:
    """Rows of the raw log that break a rule of their own, with the names of the rules in `broken`.

    Rows that break the primary key repeat an id; `repeated_ids` finds those.
    """
    rules = {
        "not_null(event_id)": F.col("event_id").isNull(),
        "not_null(event_type)": F.col("event_type").isNull(),
        "not_null(event_time)": parse_event_time("event_time").isNull(),
    }
    for c, limit in EVENT_MAX_LENGTHS.items():
        rules[f"max_length({c})"] = F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))
    broken = F.filter(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]), lambda r: r.isNotNull())
    return log.withColumn("broken", broken).where(F.size("broken") > 0)


def repeated_ids(log: DataFrame) -> DataFrame:
    """Rows of the raw log beyond the first of their event id: each distinct row once, with its number of `copies`.

    Of the rows that share an id, the first by text order of their time stays. Copies are counted before the
    shuffle, so an id that is repeated very often costs no more than others.
    """
    rest = [c for c in LOG_COLUMNS if c not in ("event_id", "event_time")]
    order = F.struct(F.col("event_time").isNull(), "event_time", *rest)
    rows = log.where(F.col("event_id").isNotNull()).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    firsts = (
        rows.groupBy(F.col("event_id").alias("of_id"))
        .agg(F.min(order).alias("first"), F.sum("copies").alias("total"))
        .where("total > 1")
    )
    beyond = F.col("copies") - F.when(order.eqNullSafe(F.col("first")), 1).otherwise(0)
    return (
        rows.join(firsts, F.col("event_id") == F.col("of_id")).withColumn("copies", beyond).where("copies > 0")
    ).select(*LOG_COLUMNS, "copies")


def conform_page_engagement(pe: DataFrame, now: datetime) -> DataFrame:
    """Fresh page engagement in stored layout: int counts, a key-derived id, audit times = `now`."""
    return conform_table(pe, PAGE_ENGAGEMENT_SCHEMA, ["date", "page_path"], now)


def _all_equal(wanted: dict[str, str | None]) -> Column:
    given = [F.col(name) == F.lit(value) for name, value in wanted.items() if value is not None]
    return reduce(lambda a, b: a & b, given, F.lit(True))


def find_events(
    ev: DataFrame,
    start: datetime,
    end: datetime,
    user_id: str | None = None,
    session_id: str | None = None,
    event_type: str | None = None,
) -> DataFrame:
    """Events with start <= time < end, of one user, session or exact type where given.

    The day bound lets a date-partitioned table prune.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    rows = ev.where(
        _all_equal({"user_id": user_id, "session_id": session_id, "event_type": event_type})
        & F.col("date").between(utc_date(lo), utc_date(hi))
        & (F.col("event_time") >= lo)
        & (F.col("event_time") < hi)
    )
    return rows.select(*LOG_COLUMNS)


def find_sessions(sessions: DataFrame, start: datetime, end: datetime, user_id: str | None = None) -> DataFrame:
    """Stored sessions that started with start <= started_at < end, of one user where given."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return sessions.where(_all_equal({"user_id": user_id}) & (F.col("started_at") >= lo) & (F.col("started_at") < hi))


def orphan_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions whose non-null user is absent from the users table."""
    known = users.select("user_id")
    return sessions.where(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti").select(*sessions.columns)


def delete_users(users: DataFrame, sessions: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove users in `ids` (column user_id) and, by cascade, their sessions. Sessions of other or
    null users stay; raw events are not touched."""
    gone = ids.select("user_id").distinct()
    kept_users = users.join(gone, "user_id", "left_anti").select(*users.columns)
    kept_sessions = sessions.join(gone, sessions["user_id"] == gone["user_id"], "left_anti").select(*sessions.columns)
    return kept_users, kept_sessions


# ---- Reference SQL (DuckDB) over views named after the input tables ----

_DEDUPED = """
deduped AS (
  SELECT event_id,
         first(event_time ORDER BY event_time, event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
               page_path NULLS FIRST, button_id NULLS FIRST, props NULLS FIRST) AS event_time,
         first(event_type ORDER BY event_time, event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
               page_path NULLS FIRST, button_id NULLS FIRST, props NULLS FIRST) AS event_type,
         first(user_id ORDER BY event_time, event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
               page_path NULLS FIRST, button_id NULLS FIRST, props NULLS FIRST) AS user_id,
         first(session_id ORDER BY event_time, event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
               page_path NULLS FIRST, button_id NULLS FIRST, props NULLS FIRST) AS session_id,
         first(page_path ORDER BY event_time, event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
               page_path NULLS FIRST, button_id NULLS FIRST, props NULLS FIRST) AS page_path,
         first(button_id ORDER BY event_time, event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
               page_path NULLS FIRST, button_id NULLS FIRST, props NULLS FIRST) AS button_id,
         first(props ORDER BY event_time, event_type NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
               page_path NULLS FIRST, button_id NULLS FIRST, props NULLS FIRST) AS props
  FROM events WHERE event_id IS NOT NULL GROUP BY event_id)
"""

# Reference SQL: one row per event id, the earliest copy.
DEDUPE_EVENTS_SQL = "WITH " + CANONICAL_EVENTS_SQL + ", " + _DEDUPED + "SELECT * FROM deduped"

# Reference SQL: the archive after archiving the log.
ARCHIVE_EVENTS_SQL = (
    "WITH " + CANONICAL_EVENTS_SQL + ", " + _DEDUPED
    + "SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS date FROM deduped"
)

_ISO = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'"

# Reference SQL: rule violations of the raw log.
CHECK_CONSTRAINTS_SQL = f"""
WITH c AS (
  SELECT count_if(event_id IS NULL) AS a, count_if(event_type IS NULL) AS b,
         count_if(event_time IS NULL OR NOT regexp_full_match(event_time, {_ISO})
                  OR TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN event_time
                                   ELSE event_time || '+00:00' END AS TIMESTAMPTZ) IS NULL) AS t,
         count_if(length(event_id) > 255) AS l1, count_if(length(event_type) > 100) AS l2,
         count_if(length(user_id) > 255) AS l3, count_if(length(session_id) > 255) AS l4,
         count_if(length(page_path) > 500) AS l5, count_if(length(button_id) > 255) AS l6,
         count(event_id) - count(DISTINCT event_id) AS pk
  FROM event_log)
SELECT * FROM (
  SELECT 'not_null' AS rule, 'event_id' AS "column", CAST(a AS BIGINT) AS violations FROM c
  UNION ALL SELECT 'not_null', 'event_type', CAST(b AS BIGINT) FROM c
  UNION ALL SELECT 'not_null', 'event_time', CAST(t AS BIGINT) FROM c
  UNION ALL SELECT 'max_length', 'event_id', CAST(l1 AS BIGINT) FROM c
  UNION ALL SELECT 'max_length', 'event_type', CAST(l2 AS BIGINT) FROM c
  UNION ALL SELECT 'max_length', 'user_id', CAST(l3 AS BIGINT) FROM c
  UNION ALL SELECT 'max_length', 'session_id', CAST(l4 AS BIGINT) FROM c
  UNION ALL SELECT 'max_length', 'page_path', CAST(l5 AS BIGINT) FROM c
  UNION ALL SELECT 'max_length', 'button_id', CAST(l6 AS BIGINT) FROM c
  UNION ALL SELECT 'primary_key', 'event_id', CAST(pk AS BIGINT) FROM c)
"""

# Reference SQL: the probe user's events from 2024-05-10 up to 2024-05-12 (UTC).
FIND_EVENTS_SQL = (
    "WITH "
    + CANONICAL_EVENTS_SQL
    + """
SELECT event_id, event_time, event_type, user_id, session_id, page_path, button_id, props FROM events
WHERE user_id = 'user_uptime_probe'
  AND event_time >= TIMESTAMPTZ '2024-05-10 00:00:00+00:00' AND event_time < TIMESTAMPTZ '2024-05-12 00:00:00+00:00'
"""
)

# Reference SQL: the probe user's stored sessions that started in April 2024 (UTC).
FIND_SESSIONS_SQL = """
SELECT * FROM stored_sessions
WHERE user_id = 'user_uptime_probe'
  AND started_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00:00' AND started_at < TIMESTAMPTZ '2024-05-01 00:00:00+00:00'
"""

# Reference SQL: stored sessions whose non-null user is not a stored user.
ORPHAN_SESSIONS_SQL = """
SELECT s.* FROM stored_sessions s
WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_users u WHERE u.user_id = s.user_id)
"""

# Reference SQL: stored sessions left after deleting the probe user.
DELETE_USERS_SQL = """
SELECT * FROM stored_sessions WHERE user_id IS NULL OR user_id <> 'user_uptime_probe'
"""

# Reference SQL: stored page engagement from 2024-05-01 through 2024-05-07.
READ_METRIC_RANGE_SQL = """
SELECT * FROM stored_page_engagement WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-07'
"""

# Reference SQL: a CTE `events` holding the archive's rows (one per event id, earliest copy) in
# place of every log row, for SQL that states results over the archive.
ARCHIVED_EVENTS_SQL = (
    CANONICAL_EVENTS_SQL.replace("events AS (", "log_events AS (", 1)
    + ", "
    + _DEDUPED.replace("FROM events WHERE", "FROM log_events WHERE")
    + ", events AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS date FROM deduped)\n"
)


def over_archive(sql: str) -> str:
    """Reference SQL stated over the raw log, restated over the archive's rows."""
    return sql.replace(CANONICAL_EVENTS_SQL, ARCHIVED_EVENTS_SQL, 1)


def conform_table(df: DataFrame, schema, keys: list[str], now: datetime) -> DataFrame:
    """Shape fresh rows to a stored layout: stored column order and types, absent measures 0, a
    key-derived `id` and audit times `now` where the layout has them."""
    ts = F.lit(now).cast("timestamp")
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name == "id":
            cols.append(key_id(*keys).alias("id"))
        elif field.name in ("created_at", "updated_at"):
            cols.append(ts.alias(field.name))
        elif field.name in present and field.name in keys:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in present:
            cols.append(F.coalesce(F.col(field.name).cast(field.dataType), F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
    return df.select(*cols)
