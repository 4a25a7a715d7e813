"""The event log: JSON Lines files split by route, read with a fixed schema into canonical events."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.events import route_of
from siteflow.functions.json import encode_event
from siteflow.functions.time import parse_event_time, utc_date
from siteflow.schema import ARCHIVE_SCHEMA, LOG_COLUMNS, LOG_SCHEMA

UNUSABLE_TIME = "event_time is missing or not an ISO-8601 time"


def read_log(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Scan JSON Lines log files under `path` with the fixed log schema (no inference).

    `pattern` is a file-name glob such as '*.jsonl'; leave it out for a route-partitioned log,
    whose `route` directories then appear as a column.
    """
    reader = spark.read.schema(LOG_SCHEMA).option("mode", "PERMISSIVE")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.json(path)


def read_log_or_empty(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """As `read_log`, but a missing path gives an empty typed frame instead of an error."""
    try:
        return read_log(spark, path, pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a columnar copy of the log (Parquet) with the fixed log schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add `_ts`, the parsed event time (null when unusable)."""
    return raw.withColumn("_ts", parse_event_time("event_time"))


def to_events(raw: DataFrame) -> DataFrame:
    """Canonical events: log rows with a usable time, `event_time` as an instant, plus the UTC `date`.

    Rows keep every other value unchanged and repeats stay; rows without a usable time are left out
    (see `unusable_time_rows` for the quarantine).
    """
    timed = with_event_time(raw).where(F.col("_ts").isNotNull())
    cols = [F.col("_ts").alias("event_time") if c == "event_time" else F.col(c) for c in LOG_COLUMNS]
    return timed.select(*cols, utc_date("_ts").alias("date"))


def unusable_time_rows(raw: DataFrame) -> DataFrame:
    """The quarantine of `to_events`: log rows whose time is missing or unusable, with a reason."""
    return (
        with_event_time(raw)
        .where(F.col("_ts").isNull())
        .select(*LOG_COLUMNS, F.lit(UNUSABLE_TIME).alias("reject_reason"))
    )


def empty_events(spark: SparkSession) -> DataFrame:
    """An empty frame with the canonical event columns."""
    return spark.createDataFrame([], ARCHIVE_SCHEMA)


def write_log(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write events as JSON Lines under `path`, one folder per route; `mode` as in Spark's writers.

    Every field is written, nulls included, and `props` as a nested object. Each task writes at most
    one file per route, so the write needs no shuffle.
    """
    lines = events.select(route_of("event_type").alias("route"), encode_event().alias("value"))
    lines.write.mode(mode).partitionBy("route").text(path)


# Reference SQL (DuckDB) for canonical events over a view `event_log` of raw log rows: the same
# time rule as `parse_event_time`, then the UTC day. Other SQL in the package builds on it.
CANONICAL_EVENTS_SQL = r"""
events AS (
  SELECT event_id, ts AS event_time, event_type, user_id, session_id, page_path, button_id, props,
         CAST(timezone('UTC', ts) AS DATE) AS date
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(event_time,
                 '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
           THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                              ELSE event_time || '+00:00' END AS TIMESTAMPTZ)
      END AS ts
    FROM event_log) t
  WHERE ts IS NOT NULL)
"""

# Reference SQL: canonical events with their day.
READ_EVENT_LOG_SQL = "WITH " + CANONICAL_EVENTS_SQL + "SELECT * FROM events"


def union_logs(*frames: DataFrame) -> DataFrame:
    """UNION ALL of several logs; columns merge by name (missing ones become null), repeats stay."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
