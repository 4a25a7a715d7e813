"""Intake: validate posted bodies, keep the six payload fields, stamp ids and times, and answer.

Validation runs on Spark's variant type, so each field's JSON kind is checked exactly (the number 5
is not a string) without a per-row Python parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteflow.functions.ids import uuid4_from
from siteflow.functions.json import sent_json, variant_field, with_field_kinds, with_object
from siteflow.schema import PAYLOAD_COLUMNS

TOPIC = "web_events"
QUEUED_MESSAGE = f"Event successfully queued to {TOPIC}"

_REQUIRED = ["event_type", "user_id", "session_id"]
_OPTIONAL_STRINGS = ["page_path", "button_id"]


def _with_checks(requests: DataFrame, body: str) -> DataFrame:
    """Add `_obj` (the parsed body), one `_kind_<field>` per payload field and `reject_reason`."""
    parsed = with_field_kinds(with_object(requests, body, "_obj"), "_obj", PAYLOAD_COLUMNS)
    kind = {c: F.col(f"_kind_{c}") for c in PAYLOAD_COLUMNS}
    reason = F.when(F.col("_obj").isNull(), F.lit("body is not a JSON object"))
    for c in _REQUIRED:
        reason = reason.when(kind[c] == F.lit("absent"), F.lit(f"{c} is required")).when(
            kind[c] != F.lit("string"), F.lit(f"{c} must be a string")
        )
    for c in _OPTIONAL_STRINGS:
        reason = reason.when(~kind[c].isin("absent", "null", "string"), F.lit(f"{c} must be a string or null"))
    reason = reason.when(~kind["props"].isin("absent", "null", "object"), F.lit("props must be an object or null"))
    return parsed.withColumn("reject_reason", reason)


def _helpers(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "_obj" or c.startswith("_kind_")]


def check_payloads(requests: DataFrame, body: str = "body") -> DataFrame:
    """Every request with `accepted`, `reject_reason` and the six payload fields (null when rejected).

    A body passes when it is one JSON object whose event_type, user_id and session_id are strings
    (empty allowed), whose page_path and button_id are absent, null or strings, and whose props is
    absent, null or an object. Other keys are ignored. Absent page or button becomes null; absent
    props becomes '{}', explicit null stays null, an object is kept as JSON text with its nesting
    and value types. The body is parsed once per request.

    Filters on the result are pushed into the parsing expressions by the optimizer, so a job that
    splits accepted from rejected rows should stage this result first (`sources.workspace.stage`).
    """
    checked = _with_checks(requests, body).withColumn("accepted", F.col("reject_reason").isNull())
    obj, ok = F.col("_obj"), F.col("accepted")
    fields = {c: F.try_variant_get(variant_field(obj, c), "$", "string") for c in PAYLOAD_COLUMNS if c != "props"}
    fields["props"] = F.when(F.col("_kind_props") == F.lit("absent"), F.lit("{}")).otherwise(
        sent_json(body, "props", variant_field(obj, "props"))
    )
    out = checked.withColumns({c: F.when(ok, fields[c]) for c in PAYLOAD_COLUMNS})
    return out.drop(*_helpers(checked))


def validate_payloads(requests: DataFrame, body: str = "body") -> DataFrame:
    """Every request with `accepted` and, when rejected, a short `reject_reason` (see `check_payloads`)."""
    checked = _with_checks(requests, body)
    return checked.withColumn("accepted", F.col("reject_reason").isNull()).drop(*_helpers(checked))


def normalize_payloads(checked: DataFrame, body: str = "body") -> DataFrame:
    """Accepted rows of `check_payloads` reduced to their input keys and the six payload fields."""
    kept = [c for c in checked.columns if c not in (body, "accepted", "reject_reason", *PAYLOAD_COLUMNS)]
    return checked.where(F.col("accepted")).select(*kept, *PAYLOAD_COLUMNS)


def stamp_events(payloads: DataFrame, salt: str, id_source: str, time_source: str) -> DataFrame:
    """Add `event_id` and `event_time`.

    The id is a UUID4 derived from `salt` and the `id_source` column (a unique request number), so a
    retried task stamps the same ids while a new run (new salt) and a retried body (new request)
    get new ones. The time is the `time_source` column, the moment the request was received.
    """
    return payloads.withColumns(
        {"event_id": uuid4_from(salt, id_source), "event_time": F.col(time_source).cast("timestamp")}
    )


def ingest_receipts(stamped: DataFrame, key: str = "request_id") -> DataFrame:
    """One 'queued' receipt per accepted event."""
    return stamped.select(key, F.lit("queued").alias("status"), "event_id", F.lit(QUEUED_MESSAGE).alias("message"))


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected requests with their reason (input columns and `reject_reason`)."""
    return checked.where(~F.col("accepted")).drop("accepted", *[c for c in PAYLOAD_COLUMNS if c in checked.columns])


def accepted_events(checked: DataFrame, salt: str) -> DataFrame:
    """Stamped events, one per accepted row of `check_payloads`, in intake column order."""
    stamped = stamp_events(normalize_payloads(checked), salt, id_source="request_id", time_source="received_at")
    return stamped.select("request_id", "event_id", "event_time", *PAYLOAD_COLUMNS)
