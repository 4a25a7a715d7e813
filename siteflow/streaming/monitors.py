"""Live monitors over the event stream: per-type counts, open sessions, and redelivery removal.

None of them loses an event that arrives late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteflow.functions.events import SESSION_ENDED, is_type, is_visit
from siteflow.sources.workspace import path_exists


def stream_type_counts(log_stream: DataFrame, path: str, checkpoint: str, every: str | None = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Cumulative rows per exact event type (null its own group), rewritten as a complete table on
    every trigger. The counts live in the checkpointed state, so a restart continues them."""
    counts = log_stream.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_type_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete per-type counts."""
    return spark.read.schema("event_type STRING, events BIGINT").parquet(path)


_TRACKED = (
    "session_id STRING, user STRUCT<at: TIMESTAMP, value: STRING>, page STRUCT<at: TIMESTAMP, value: STRING>, "
    "pages_visited BIGINT, last_event_time TIMESTAMP, ended BOOLEAN, batch BIGINT, slot INT"
)


def _latest_value(column: str):
    value = F.struct(F.col("event_time").alias("at"), F.col(column).alias("value"))
    return F.when(F.col(column).isNotNull(), value)


def track_sessions(batch: DataFrame, batch_id: int, path: str, timeout: str = "30 minutes") -> None:
    """Bring the open-sessions table at `path` up to date with one micro-batch of canonical events.

    Events and the stored sessions go through one aggregation by session, combined before the shuffle, so
    neither their order nor a hot session matters. A session is forgotten when `timeout` has passed, in event
    time, between its last event and the newest event of all; until then an ended one is remembered, so that
    its late events don't open it again. Two snapshots are kept in turn, which lets a batch be replayed.
    """
    spark = batch.sparkSession
    rows = batch.where(F.col("session_id").isNotNull()).select(
        "session_id",
        _latest_value("user_id").alias("user"),
        _latest_value("page_path").alias("page"),
        is_visit("event_type").cast("long").alias("pages_visited"),
        F.col("event_time").alias("last_event_time"),
        is_type("event_type", SESSION_ENDED).alias("ended"),
    )
    if path_exists(spark, path):
        stored = spark.read.schema(_TRACKED).parquet(path)
        stored = stored.where((F.col("slot") == (batch_id + 1) % 2) & (F.col("batch") == batch_id - 1))
        rows = rows.unionByName(stored.select(*rows.columns))
    newest = rows.select(F.max("last_event_time")).scalar()
    # The row without a session carries the newest time on, and marks the snapshot when no session is open.
    clock = spark.range(1).select(F.lit(None).cast("string").alias("session_id"), newest.alias("last_event_time"))
    tracked = (
        rows.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max("user").alias("user"),
            F.max("page").alias("page"),
            F.sum("pages_visited").alias("pages_visited"),
            F.max("last_event_time").alias("last_event_time"),
            F.bool_or("ended").alias("ended"),
        )
        .where(F.col("last_event_time") >= newest - F.expr(f"INTERVAL {timeout}"))
        .unionByName(clock, allowMissingColumns=True)
    )
    tracked.withColumns({"batch": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)}).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("slot").parquet(path)


def live_sessions(
    events_stream: DataFrame, path: str, checkpoint: str, timeout: str = "30 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the table of open sessions at `path` current from a stream of canonical events."""
    writer = events_stream.writeStream.foreachBatch(lambda df, bid: track_sessions(df, bid, path, timeout)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_live_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Open sessions now: user and page last seen, pages visited and time of the last event."""
    stored = spark.read.schema(_TRACKED).parquet(path)
    latest = stored.where(F.col("batch") == stored.select(F.max("batch")).scalar())
    return latest.where(F.col("session_id").isNotNull() & ~F.col("ended")).select(
        "session_id",
        F.col("user.value").alias("user_id"),
        F.col("page.value").alias("current_page"),
        "pages_visited",
        "last_event_time",
    )


def dedupe_stream(events_stream: DataFrame, within: str = "1 hour") -> DataFrame:
    """Drop redelivered events (same event id) that arrive within `within` of the first copy.

    The window runs on arrival time, not event time: an event is never too late to be kept, however old it is.
    """
    arriving = events_stream.where(F.col("event_id").isNotNull()).withColumn("_arrived", F.current_timestamp())
    return arriving.withWatermark("_arrived", within).dropDuplicatesWithinWatermark(["event_id"]).drop("_arrived")
