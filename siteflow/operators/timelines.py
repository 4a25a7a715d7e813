"""Session timelines: every event of a session in order, with the page that was open and the time since the last one.

Sessions can hold any number of events. All rows are sorted into ranges by session and time; positions, pages
and times are worked out inside each range, and the few sessions that continue in the next range take over
what came before. So one session that makes up much of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteflow.functions.events import is_visit
from siteflow.functions.time import seconds_between
from siteflow.schema import LOG_COLUMNS
from siteflow.sources.log import with_event_time
from siteflow.sources.workspace import stage

# Order within a session, after the time.
_TIES = ["event_id", "event_type", "user_id", "page_path", "button_id"]


def session_timelines(log: DataFrame) -> DataFrame:
    """One row per distinct log row with a session and a usable time, at its `position` (from 1) in the session.

    Rows are ordered by time, event id, type, user, page and button, nulls last. `started_at` is the session's
    earliest time, `seconds_since_previous` the whole seconds since the row before (null at the first), and
    `current_page` the page of the latest visit up to this row (null before the first).
    """
    rows = with_event_time(log).where(F.col("_ts").isNotNull() & F.col("session_id").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in ["_ts", *_TIES, "event_time", "props"]]
    ranged = rows.repartitionByRange("session_id", *order).withColumn("_range", F.spark_partition_id())
    in_range = Window.partitionBy("session_id", "_range").orderBy(*order)
    # Equal rows are neighbours in this order.
    whole = F.struct(*LOG_COLUMNS)
    once = ranged.withColumn("_repeats", whole.eqNullSafe(F.lag(whole).over(in_range))).where("NOT _repeats")
    page = F.when(is_visit("event_type"), F.col("page_path"))
    local = stage(
        log.sparkSession,
        once.select(
            *[c for c in LOG_COLUMNS if c not in ("event_time", "props")],
            F.col("_ts").alias("event_time"),
            "_range",
            F.row_number().over(in_range).alias("_place"),
            F.lag("_ts").over(in_range).alias("_previous"),
            F.last(page, ignorenulls=True).over(in_range).alias("_page"),
            F.first("_ts").over(in_range).alias("_start"),
        ),
        "timeline-ranges",
    )
    before = _carried_over(local)
    joined = local.join(F.broadcast(before), ["session_id", "_range"], "left")
    previous = F.coalesce("_previous", "previous_time")
    return joined.select(
        "session_id",
        (F.col("_place") + F.coalesce("rows_before", F.lit(0))).cast("bigint").alias("position"),
        F.coalesce("first_time", "_start").alias("started_at"),
        "event_id",
        "event_time",
        "event_type",
        "user_id",
        "page_path",
        "button_id",
        F.coalesce("_page", "page_before").alias("current_page"),
        seconds_between(previous, "event_time").alias("seconds_since_previous"),
    )


def _carried_over(local: DataFrame) -> DataFrame:
    """What sessions that span several ranges bring into each of them.

    Only the first and last session of a range can span more than that range, so there are at most two rows
    for each range.
    """
    parts = local.groupBy("session_id", "_range").agg(
        F.max("_place").alias("n"),
        F.max("event_time").alias("last_time"),
        F.min("_start").alias("start"),
        F.max_by("_page", "_place").alias("last_page"),
    )
    session = Window.partitionBy("session_id")
    earlier = session.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_ranges", F.count(F.lit(1)).over(session))
        .where("_ranges > 1")
        .select(
            "session_id",
            "_range",
            F.sum("n").over(earlier).alias("rows_before"),
            F.max("last_time").over(earlier).alias("previous_time"),
            F.last("last_page", ignorenulls=True).over(earlier).alias("page_before"),
            F.min("start").over(session).alias("first_time"),
        )
    )
