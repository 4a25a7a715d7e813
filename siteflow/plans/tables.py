"""Loading the input tables of a data folder: the log, topic records, intake requests and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteflow.schema import LOG_SCHEMA
from siteflow.sources.log import to_events
from siteflow.sources.workspace import path_exists

_DDL = {
    "event_log": LOG_SCHEMA,
    "api_requests": "request_id BIGINT, received_at TIMESTAMP, body STRING",
    "topic_records": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
        "timestampType INT"
    ),
    "journeys": "journey STRING, weight DOUBLE, step INT, page_path STRING",
}


def table_path(base: str, name: str) -> str:
    """Path of table `name` in folder `base`."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` from folder `base`, with its fixed schema where one is declared."""
    reader = spark.read
    if name in _DDL:
        reader = reader.schema(_DDL[name])
    return reader.parquet(table_path(base, name))


def log_rows(spark: SparkSession, base: str) -> DataFrame:
    """The raw event log of folder `base`; without one, an empty log with the same columns."""
    path = table_path(base, "event_log")
    return load(spark, base, "event_log") if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def events(spark: SparkSession, base: str) -> DataFrame:
    """Canonical events (rows with a usable time, plus `date`) of folder `base`."""
    return to_events(log_rows(spark, base))
