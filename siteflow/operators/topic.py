"""Topic records: events encoded as keyed JSON messages, and received records decoded back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from siteflow.functions.events import route_of
from siteflow.functions.json import (
    encode_event,
    utf8_bytes,
    utf8_text,
    with_field_kinds,
    with_object,
    with_sent_fields,
)
from siteflow.functions.time import iso_utc
from siteflow.schema import LOG_COLUMNS


def encode_topic_records(log: DataFrame) -> DataFrame:
    """One record per event: key = UTF-8 session id (null without one), value = UTF-8 JSON of the event.

    Every field is written (nulls as JSON null), `props` as the nested object its text holds.
    A time that is an instant is written in UTC with microseconds; a text stays as it is.
    Keying by session keeps a session's events in one topic partition.
    """
    if log.schema["event_time"].dataType == TimestampType():
        log = log.withColumn("event_time", iso_utc("event_time"))
    return log.select(utf8_bytes("session_id").alias("key"), utf8_bytes(encode_event()).alias("value"))


def decode_topic_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode received records; flag the ones a log consumer must skip.

    A record passes when its value is non-null, valid UTF-8, one JSON object, and its event_type is
    absent or a string. Fields come out as text (strings as they are, other values as JSON text),
    `props` as JSON text; rejected rows have null fields and a reason. `keep` names input columns
    to carry along (such as the raw `key` and `value` for a side table of rejects).

    The value is parsed once to judge it, and once more, if it passes, to copy its fields as they were sent.
    """
    extra = list(keep or [])
    base = records.select("partition", "offset", "value", *[c for c in extra if c != "value"])
    base = base.withColumn("_text", utf8_text("value"))
    parsed = with_field_kinds(with_object(base, "_text", "_obj"), "_obj", ["event_type"])
    reason = (
        F.when(F.col("value").isNull(), F.lit("value is null"))
        .when(F.col("_text").isNull(), F.lit("value is not UTF-8"))
        .when(F.col("_obj").isNull(), F.lit("value is not a JSON object"))
        .when(~F.col("_kind_event_type").isin("absent", "string"), F.lit("event_type is not a string"))
    )
    checked = parsed.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    sent = with_sent_fields(checked, "_text", LOG_COLUMNS, "_sent", F.col("accepted"))
    return sent.select(
        "partition", "offset", "accepted", "reject_reason", *[f"_sent.{c}" for c in LOG_COLUMNS], *[F.col(c) for c in extra]
    )


def log_lines(decoded: DataFrame) -> DataFrame:
    """Accepted decoded records as log rows with their route, keeping their topic position."""
    return decoded.where(F.col("accepted")).select(
        "partition", "offset", route_of("event_type").alias("route"), *LOG_COLUMNS
    )
