"""Page sequences that many sessions follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteflow.functions.events import is_visit, share_percent
from siteflow.sources.workspace import stage


def session_paths(ev: DataFrame) -> DataFrame:
    """`session_id`, `position` (from 1) and `page_path` of every visit, in order of time, event id and page.

    Visits are rows typed exactly 'page_visited' with a session and a page; those equal in session, time, id and
    page are one. All visits are sorted into ranges by session and time, and a session that continues in the next
    range counts on there, so a session of any length is spread over many tasks.
    """
    visits = ev.where(is_visit("event_type") & F.col("page_path").isNotNull() & F.col("session_id").isNotNull())
    once = visits.select("session_id", "event_time", "event_id", "page_path").distinct()
    order = [F.col("event_time"), F.col("event_id").asc_nulls_last(), F.col("page_path")]
    ranged = once.repartitionByRange("session_id", *order).withColumn("range", F.spark_partition_id())
    place = F.row_number().over(Window.partitionBy("session_id", "range").orderBy(*order))
    placed = stage(ev.sparkSession, ranged.select("session_id", "range", "page_path", place.alias("place")), "visit-ranges")
    # Only the first and last session of a range can span more: at most two rows for each range.
    session = Window.partitionBy("session_id")
    before = F.sum("n").over(session.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy("session_id", "range").agg(F.max("place").alias("n")).withColumn("ranges", F.count(F.lit(1)).over(session))
    spanning = parts.withColumn("before", before).where("ranges > 1").select("session_id", "range", "before")
    position = (F.col("place") + F.coalesce("before", F.lit(0))).alias("position")
    return placed.join(F.broadcast(spanning), ["session_id", "range"], "left").select("session_id", position, "page_path")


def frequent_paths(ev: DataFrame, journeys: DataFrame, least_pct: int = 1) -> DataFrame:
    """Sequences of two or more pages that directly follow each other in `least_pct` percent of the sessions.

    Only sessions with visits count, each once, and at least two must have the sequence. `journey` is the known
    journey of exactly these pages. A sequence is frequent only if both of its parts without the last and the
    first page are, so each pass joins neighbouring occurrences of the frequent ones to sequences one page longer.
    """
    spark = ev.sparkSession
    visits = stage(spark, session_paths(ev), "session-paths")
    n_sessions = visits.where("position = 1").count()
    found = visits.select("session_id", "position", F.array("page_path").alias("pages"))
    levels = []
    while True:
        following = found.select("session_id", (F.col("position") - 1).alias("position"), F.element_at("pages", -1).alias("next"))
        longer = found.join(following, ["session_id", "position"])
        longer = stage(spark, longer.select("session_id", "position", F.array_append("pages", F.col("next")).alias("pages")), "sequences")
        counts = longer.select("session_id", "pages").distinct().groupBy("pages").agg(F.count(F.lit(1)).alias("sessions"))
        frequent = counts.where((F.col("sessions") >= 2) & (F.col("sessions") * 100 >= least_pct * n_sessions))
        frequent = stage(spark, frequent, "frequent-sequences")
        levels.append(frequent)
        if frequent.isEmpty():
            break
        found = longer.join(frequent, "pages", "left_semi")
    steps = F.sort_array(F.collect_list(F.struct("step", "page_path")))
    known = journeys.groupBy("journey").agg(steps.getField("page_path").alias("pages")).groupBy("pages").agg(F.min("journey").alias("journey"))
    listed = reduce(DataFrame.union, levels).join(known, "pages", "left")
    return listed.select("pages", "sessions", share_percent(F.col("sessions"), F.lit(n_sessions)).alias("pct"), "journey")
