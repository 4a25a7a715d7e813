"""Topic to log: decode each micro-batch, append good events as JSON Lines by route, set bad
records aside with their raw bytes, and keep running totals of both.

Every micro-batch writes only folders named after its batch id and overwrites exactly those
(dynamic partition overwrite), so a batch replayed after a failure replaces its own output instead
of adding to it: together with the checkpointed source position this gives exactly-once logs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from siteflow.functions.events import route_of
from siteflow.functions.json import encode_event
from siteflow.operators.topic import decode_topic_records
from siteflow.schema import LOG_COLUMNS, LOG_SCHEMA

POSITION = ["partition", "offset"]
LOGGED_SCHEMA = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType())] + LOG_SCHEMA.fields
)


def _overwrite_batch(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).format(fmt).save(path)


def log_batch(batch: DataFrame, batch_id: int, log_path: str, rejects_path: str, counters_path: str) -> None:
    """Decode one micro-batch of topic records and write its log lines, rejects and counts."""
    decoded = decode_topic_records(batch, keep=["key", "value"]).withColumn("batch", F.lit(batch_id))
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = decoded.where(F.col("accepted"))
        lines = good.select(
            route_of("event_type").alias("route"), "batch", encode_event(POSITION + LOG_COLUMNS).alias("value")
        )
        _overwrite_batch(lines, log_path, ["route", "batch"], "text")
        bad = decoded.where(~F.col("accepted")).select("partition", "offset", "key", "value", "reject_reason", "batch")
        _overwrite_batch(bad, rejects_path, ["batch"])
        counts = decoded.groupBy("batch").agg(
            F.count_if(F.col("accepted")).alias("logged"), F.count_if(~F.col("accepted")).alias("rejected")
        )
        _overwrite_batch(counts, counters_path, ["batch"])
    finally:
        decoded.unpersist()


def stream_to_log(
    records: DataFrame,
    log_path: str,
    rejects_path: str,
    counters_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the topic-to-log stream. `trigger` is a `DataStreamWriter.trigger` keyword set, such as
    {"processingTime": "5 seconds"} or {"availableNow": True}; restarting with the same checkpoint
    resumes from the stored position."""
    writer = (
        records.writeStream.foreachBatch(lambda df, bid: log_batch(df, bid, log_path, rejects_path, counters_path))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_logged(spark: SparkSession, log_path: str) -> DataFrame:
    """The log a topic-to-log stream wrote: topic position, route and the event fields."""
    rows = spark.read.schema(LOGGED_SCHEMA).json(log_path)
    return rows.select(*POSITION, "route", *LOG_COLUMNS)


def read_counters(spark: SparkSession, counters_path: str) -> DataFrame:
    """Running totals of logged and rejected records over every batch so far."""
    counts = spark.read.schema("logged BIGINT, rejected BIGINT, batch BIGINT").parquet(counters_path)
    return counts.agg(
        F.coalesce(F.sum("logged"), F.lit(0)).cast("long").alias("logged"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )
