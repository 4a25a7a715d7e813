"""Schemas shared by every job: the raw log line, the canonical event and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields of a logged event, in log order.
LOG_COLUMNS = [
    "event_id",
    "event_time",
    "event_type",
    "user_id",
    "session_id",
    "page_path",
    "button_id",
    "props",
]

# A log line as stored: every field is text, `props` holds JSON object text.
LOG_SCHEMA = StructType([StructField(c, StringType()) for c in LOG_COLUMNS])

# The canonical event: the log line with `event_time` as an instant.
EVENT_SCHEMA = StructType(
    [StructField(c, TimestampType() if c == "event_time" else StringType()) for c in LOG_COLUMNS]
)

# The raw-event archive: canonical events plus their UTC day, partitioned by `date`.
ARCHIVE_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("date", DateType())])

# The six fields a client may post to the intake endpoint.
PAYLOAD_COLUMNS = ["event_type", "user_id", "session_id", "page_path", "button_id", "props"]

# A record of the event topic, as a stream consumer receives it.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Stored warehouse tables, in stored column order.
def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


_ID = ("id", LongType())
_CREATED = ("created_at", TimestampType())
_UPDATED = ("updated_at", TimestampType())

PAGE_ENGAGEMENT_SCHEMA = _struct(
    _ID,
    ("date", DateType()),
    ("page_path", StringType()),
    ("total_visits", IntegerType()),
    ("total_time_seconds", LongType()),
    ("avg_time_seconds", DoubleType()),
    ("unique_users", IntegerType()),
    ("unique_sessions", IntegerType()),
    _CREATED,
    _UPDATED,
)
SESSION_METRICS_SCHEMA = _struct(
    _ID,
    ("date", DateType()),
    ("total_sessions", IntegerType()),
    ("avg_duration_seconds", DoubleType()),
    ("avg_page_views", DoubleType()),
    ("avg_clicks", DoubleType()),
    ("unique_users", IntegerType()),
    _CREATED,
    _UPDATED,
)
CLICK_RATES_SCHEMA = _struct(
    _ID,
    ("date", DateType()),
    ("page_path", StringType()),
    ("button_id", StringType()),
    ("views", IntegerType()),
    ("clicks", IntegerType()),
    ("ctr", DoubleType()),
    _CREATED,
    _UPDATED,
)
USERS_SCHEMA = _struct(
    ("user_id", StringType()),
    ("first_seen_at", TimestampType()),
    ("last_seen_at", TimestampType()),
    ("total_sessions", IntegerType()),
    _CREATED,
)
SESSIONS_SCHEMA = _struct(
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("duration_seconds", IntegerType()),
    ("page_views", IntegerType()),
    ("clicks", IntegerType()),
    _CREATED,
)

# Column limits of the raw-events table, in characters.
EVENT_MAX_LENGTHS = {
    "event_id": 255,
    "event_type": 100,
    "user_id": 255,
    "session_id": 255,
    "page_path": 500,
    "button_id": 255,
}
