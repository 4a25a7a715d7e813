"""Repeated attempts of a client to post one event, merged into that event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteflow.schema import PAYLOAD_COLUMNS
from siteflow.sources.workspace import stage


def merge_retries(checked: DataFrame, pause_seconds: float = 6, most_attempts: int = 3) -> DataFrame:
    """One row per event among the accepted requests of `check_payloads`, with its number of `attempts`.

    Requests with the same body are attempts at one event while each comes at most `pause_seconds` after the
    one before and there are no more than `most_attempts`; the next one starts a new event. An event has the
    number, time and payload of its first attempt. A request without a time is an event of its own.

    Requests are sorted into ranges by body and time, and a body that continues in the next range takes its
    state along. So one body that makes up much of the table is spread over many tasks.
    """
    accepted = checked.where("accepted").withColumn("_body", F.sha2("body", 256))
    order = [F.col("received_at").asc_nulls_last(), F.col("request_id")]
    ranged = accepted.repartitionByRange("_body", *order).withColumn("_range", F.spark_partition_id())
    in_range = Window.partitionBy("_body", "_range").orderBy(*order)
    placed = ranged.withColumns({"_place": F.row_number().over(in_range), "_previous": F.lag("received_at").over(in_range)})
    apart = ~_soon("_previous", "received_at", pause_seconds)
    # A series is a run of requests without a long pause; here, the place at which the latest one began.
    series = F.max(F.when((F.col("_place") > 1) & apart, F.col("_place"))).over(in_range)
    placed = stage(checked.sparkSession, placed.withColumn("_series", series).drop("_previous", "body"), "attempts")

    before = _carried_over(placed, pause_seconds)
    joined = placed.join(F.broadcast(before), ["_body", "_range"], "left")
    rows_before = F.coalesce("rows_before", F.lit(0))
    began = F.coalesce(F.col("_series") + rows_before, "series_before", F.lit(1))
    nth = F.floor((F.col("_place") + rows_before - began) / most_attempts)
    first = F.min(F.struct(F.col("received_at").isNull(), "received_at", "request_id", *PAYLOAD_COLUMNS)).alias("first")
    events = joined.groupBy("_body", began.alias("began"), nth.alias("nth")).agg(first, F.count(F.lit(1)).alias("attempts"))
    return events.select(
        "first.request_id", F.col("first.received_at").alias("event_time"), "attempts", *[f"first.{c}" for c in PAYLOAD_COLUMNS]
    )


def _soon(earlier: str, later: str, seconds: float):
    """Whether `later` is at most `seconds` after `earlier`; false when either is null."""
    return F.coalesce(F.unix_micros(later) - F.unix_micros(earlier) <= int(seconds * 1_000_000), F.lit(False))


def _carried_over(placed: DataFrame, pause_seconds: float) -> DataFrame:
    """What bodies that span several ranges bring into each: `rows_before` and where the open series began.

    Only the first and last body of a range can span more than that range, so there are at most two rows for
    each range.
    """
    parts = placed.groupBy("_body", "_range").agg(
        F.max("_place").alias("n"),
        F.min_by("received_at", "_place").alias("first_time"),
        F.max_by("received_at", "_place").alias("last_time"),
        F.max("_series").alias("series"),
    )
    body = Window.partitionBy("_body")
    by_range = body.orderBy("_range")
    spanning = parts.withColumn("ranges", F.count(F.lit(1)).over(body)).where("ranges > 1")
    spanning = spanning.withColumns(
        {
            "rows_before": F.coalesce(F.sum("n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "previous_time": F.lag("last_time").over(by_range),
        }
    )
    begins = F.when(~_soon("previous_time", "first_time", pause_seconds), F.col("rows_before") + 1)
    latest = spanning.withColumn("begins", begins).withColumn("latest", F.coalesce(F.col("series") + F.col("rows_before"), "begins"))
    open_series = F.last("latest", ignorenulls=True).over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    return latest.select("_body", "_range", "rows_before", F.coalesce("begins", open_series).alias("series_before"))
