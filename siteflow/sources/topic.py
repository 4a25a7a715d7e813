"""The event topic: Kafka source and sink, plus a folder of topic-shaped records for hosts without a broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.schema import TOPIC_SCHEMA


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Subscribe to `topic` as a stream, from the earliest offset when the checkpoint has none.

    The stream fails if the broker has dropped records that it has not read yet.
    `max_offsets` bounds each micro-batch so a backlog is consumed in steps of known size.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) records to `topic`; Kafka's partitioner sends equal keys to one partition."""
    records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def write_topic_files(records: DataFrame, path: str, topic: str, partitions: int = 6) -> None:
    """Append (key, value) records to a folder in topic-record shape, partition chosen by key hash.

    Equal keys always land in the same partition; keyless records go to partition 0.
    """
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    records.select(
        "key", "value", F.lit(topic).alias("topic"), part.alias("partition"), F.current_timestamp().alias("timestamp")
    ).write.mode("append").partitionBy("partition").parquet(path)


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records stored by `write_topic_files`."""
    return spark.read.parquet(path)


def topic_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream topic-shaped records from Parquet files in a folder, optionally a few files per batch."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
