"""How many sessions the site serves at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteflow.functions.time import utc_date, utc_day_start


def peak_open_sessions(ev: DataFrame) -> DataFrame:
    """Per UTC day with events: its `sessions`, the most of them open at one moment and the first such moment.

    A session is open from its earliest to its latest event, both included. Sessions open before midnight count
    at 00:00. Starts and ends are counted by instant first. Then they are added up within each minute, and
    what minutes and days bring with them is added from their totals, so no task has to sort a whole log.
    """
    spans = ev.where("session_id IS NOT NULL").groupBy("session_id").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.collect_set("date").alias("dates")
    )
    change = lambda at, opened, closed: F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    # Every day gets its midnight, at which sessions of the day before can still be open.
    midnights = F.transform("dates", lambda day: change(utc_day_start(day), 0, 0))
    changes = F.concat(F.array(change(F.col("start"), 1, 0), change(F.col("end"), 0, 1)), midnights)
    instants = spans.select(F.inline(changes)).groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    instants = instants.withColumns({"date": utc_date("at"), "minute": F.floor(F.unix_micros("at") / 60_000_000)})

    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name, window: F.coalesce(F.sum(name).over(earlier(window)), F.lit(0))
    minutes = instants.groupBy("date", "minute").agg(F.sum("opened").alias("starts"), F.sum(F.col("opened") - F.col("closed")).alias("net"))
    # One row for each day.
    days = minutes.groupBy("date").agg(F.sum("starts").alias("starts"), F.sum("net").alias("net"))
    days = days.select("date", "starts", before("net", Window.orderBy("date")).alias("at_midnight"))
    minutes = minutes.select("date", "minute", before("net", Window.partitionBy("date").orderBy("minute")).alias("since_midnight"))

    within = Window.partitionBy("date", "minute").orderBy("at")
    still_open = F.sum("opened").over(within) - before("closed", within)
    moments = instants.withColumn("open", still_open).join(minutes, ["date", "minute"])
    moments = moments.select("date", (F.col("open") + F.col("since_midnight")).alias("open"), (-F.unix_micros("at")).alias("early"))
    peaks = moments.groupBy("date").agg(F.max(F.struct("open", "early")).alias("peak"))
    return peaks.join(days, "date").select(
        "date",
        (F.col("starts") + F.col("at_midnight")).alias("sessions"),
        (F.col("peak.open") + F.col("at_midnight")).alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.early")).alias("peak_at"),
    )
