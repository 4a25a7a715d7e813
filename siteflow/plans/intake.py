"""The intake job: check posted bodies once, quarantine rejects, stamp and publish accepted events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from siteflow.operators import intake, topic
from siteflow.sources.topic import write_topic_files
from siteflow.sources.workspace import stage


def checked_requests(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Every request checked and normalised in one pass, staged in the shared folder."""
    return stage(spark, intake.check_payloads(requests), "checked-requests")


def run_intake(
    spark: SparkSession,
    requests: DataFrame,
    quarantine_path: str,
    topic_path: str,
    receipts_path: str,
    salt: str | None = None,
) -> DataFrame:
    """Quarantine rejected requests, publish accepted events keyed by session, write a receipt for each.

    Returns the accepted events. The salt fixes this run's event ids, so the returned frame, the published
    records and the receipts agree.
    """
    salt = salt or uuid.uuid4().hex
    checked = checked_requests(spark, requests)
    intake.quarantine(checked).write.mode("append").parquet(quarantine_path)
    accepted = intake.accepted_events(checked, salt)
    write_topic_files(topic.encode_topic_records(accepted), topic_path, intake.TOPIC)
    intake.ingest_receipts(accepted).write.mode("append").parquet(receipts_path)
    return accepted
