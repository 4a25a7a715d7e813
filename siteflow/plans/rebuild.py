"""Restoring a lost event log and its daily tables from the records that the topic still retains."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.time import parse_event_time, utc_date
from siteflow.operators.tables import conform_table
from siteflow.operators.topic import decode_topic_records, log_lines
from siteflow.plans.refresh import fresh_tables
from siteflow.sources.log import read_log, write_log
from siteflow.sources.warehouse import create_table, read_table
from siteflow.sources.workspace import stage


def rebuild_from_topic(spark: SparkSession, records: DataFrame, folder: str, now: datetime) -> DataFrame:
    """Rebuild the log and the daily tables in `folder`; return each day's totals.

    Writes `log` (JSON Lines by route), one stored table per daily metric, and `rejected` (records that are no
    events, with their raw bytes). `folder` is a new one for each run, so a log that is still in use is never
    touched and a run that failed half way is simply repeated elsewhere. Runs over the same records give the
    same rows, and the same lines in the same order, however often and in whatever order they were received.
    """
    position = ["topic", "partition", "offset"]
    once = records.dropDuplicates(position)
    decoded = stage(spark, decode_topic_records(once, keep=["topic", "key", "value"]), "rebuild-records")
    decoded.where("NOT accepted").select(*position, "key", "value", "reject_reason").write.parquet(f"{folder}/rejected")
    # Ranges of positions, so that each task writes one file for each route.
    lines = log_lines(decoded).repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    write_log(lines, f"{folder}/log", mode="errorifexists")

    log = read_log(spark, f"{folder}/log")
    day = utc_date(parse_event_time("event_time")).alias("date")
    totals = log.select(day).where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("events"))
    for (spec, fresh), total in zip(fresh_tables(spark, log), ["total_visits", "total_sessions", "clicks"]):
        path = f"{folder}/{spec.name}"
        create_table(conform_table(fresh, spec.schema, spec.keys, now), spec, path)
        daily = read_table(spark, spec, path).groupBy("date").agg(F.sum(total).alias(total))
        totals = totals.join(daily, "date", "left").na.fill(0, [total])
    return totals
