"""People behind user ids: ids that were seen in one session belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteflow.operators.components import connected_components
from siteflow.sources.workspace import stage


def link_users(log: DataFrame) -> DataFrame:
    """`person_id` and `linked_users` for every user id of the log.

    Two ids that share a session are one person, and so are ids linked through others; `person_id` is the
    smallest of a person's ids and `linked_users` their number. Null and empty users are none, and null or
    empty sessions link nobody. A session's users are each linked with its smallest one, not with each other,
    so the links never outnumber the users' sessions.
    """
    spark = log.sparkSession
    seen = log.where("user_id <> ''").select("user_id", F.nullif("session_id", F.lit("")).alias("session_id"))
    seen = stage(spark, seen.distinct(), "users-of-sessions")
    shared = seen.where("session_id IS NOT NULL").groupBy("session_id").agg(F.min("user_id").alias("a"), F.max("user_id").alias("z"))
    links = seen.join(shared.where("a <> z"), "session_id").where("user_id <> a").select("a", F.col("user_id").alias("b"))
    people = connected_components(spark, links.distinct())
    users = seen.select("user_id").distinct().join(people, F.col("user_id") == F.col("node"), "left")
    users = stage(spark, users.select("user_id", F.coalesce("component", "user_id").alias("person_id")), "people")
    sizes = users.groupBy("person_id").agg(F.count(F.lit(1)).alias("linked_users"))
    return users.join(sizes, "person_id").select("user_id", "person_id", "linked_users")
