"""The stored table of session timelines, laid out so that three kinds of lookup each read only part of it.

Its folders are split by the week in which sessions start, by event type (rare types share one folder) and by
a hash of the session id. A lookup by any one of them skips the folders that cannot hold its rows; inside the
files, rows are sorted by session start and id, so Parquet's statistics skip most of what is left.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.events import BUTTON_CLICKED, PAGE_CLOSED, PAGE_VISITED, SESSION_CREATED, SESSION_ENDED
from siteflow.functions.time import utc_date

#: Folders that sessions are spread over within a week and type.
SESSION_BUCKETS = 4
_FREQUENT = [SESSION_CREATED, PAGE_VISITED, BUTTON_CLICKED, PAGE_CLOSED, SESSION_ENDED]
_COLUMNS = (
    "session_id STRING, position BIGINT, started_at TIMESTAMP, event_id STRING, event_time TIMESTAMP, "
    "event_type STRING, user_id STRING, page_path STRING, button_id STRING, current_page STRING, "
    "seconds_since_previous BIGINT"
)
_FOLDERS = ["start_week", "type_group", "session_bucket"]


def week_of(time: Column | str) -> Column:
    """The Monday, in UTC, of the week that holds an instant."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))


def _type_group(event_type: Column) -> Column:
    return F.when(event_type.isin(_FREQUENT), event_type).otherwise("other")


def _session_bucket(session_id: Column) -> Column:
    return F.pmod(F.xxhash64(session_id), F.lit(SESSION_BUCKETS)).cast("int")


def write_timelines(timelines: DataFrame, path: str) -> None:
    """Write timelines as a new table at `path` (fails if it exists)."""
    keyed = timelines.withColumns(
        {
            "start_week": week_of("started_at"),
            "type_group": _type_group(F.col("event_type")),
            "session_bucket": _session_bucket(F.col("session_id")),
        }
    )
    laid_out = keyed.hint("rebalance", *_FOLDERS).sortWithinPartitions(*_FOLDERS, "started_at", "session_id", "position")
    laid_out.write.partitionBy(*_FOLDERS).parquet(path)


def find_timelines(
    spark: SparkSession,
    path: str,
    session_id: str | None = None,
    event_type: str | None = None,
    started_from: datetime | None = None,
    started_before: datetime | None = None,
) -> DataFrame:
    """Stored timeline rows of a session, of an event type, or of sessions that start in a time span.

    Conditions that are given all have to hold; without any, the whole table is returned.
    """
    schema = f"{_COLUMNS}, start_week DATE, type_group STRING, session_bucket INT"
    rows = spark.read.schema(schema).parquet(path)
    if session_id is not None:
        rows = rows.where((F.col("session_id") == session_id) & (F.col("session_bucket") == _session_bucket(F.lit(session_id))))
    if event_type is not None:
        rows = rows.where((F.col("event_type") == event_type) & (F.col("type_group") == _type_group(F.lit(event_type))))
    if started_from is not None:
        start = F.lit(started_from).cast("timestamp")
        rows = rows.where((F.col("started_at") >= start) & (F.col("start_week") >= week_of(start)))
    if started_before is not None:
        end = F.lit(started_before).cast("timestamp")
        rows = rows.where((F.col("started_at") < end) & (F.col("start_week") <= week_of(end)))
    return rows.drop(*_FOLDERS)
