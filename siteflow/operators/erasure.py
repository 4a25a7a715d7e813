"""Erasing users from stored rows and from messages that hold them as JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteflow.functions.json import kind_of, parse_object, utf8_text, variant_field


def without_users(rows: DataFrame, user_ids: list[str]) -> DataFrame:
    """The rows whose `user_id` is none of `user_ids`, compared exactly; rows without a user stay."""
    return rows.where(~F.coalesce(F.col("user_id").isin(user_ids), F.lit(False)))


def without_users_in_json(rows: DataFrame, message: str, user_ids: list[str]) -> DataFrame:
    """The rows whose `message` (text or bytes) does not belong to one of `user_ids`.

    A JSON object belongs to its top-level `user_id`. Anything else is erased when an id occurs anywhere in its
    bytes. Null messages stay. Only messages that hold an id's bytes, or an escape that can hide them, are parsed.
    """
    data = F.col(message).cast("binary")
    holds = lambda found: F.contains(data, F.lit(found.encode()))
    named = reduce(Column.__or__, [holds(user) for user in user_ids], F.lit(False))
    parsed = rows.withColumn("_named", named).withColumn("_object", F.when(named | holds("\\"), parse_object(utf8_text(data))))
    user = variant_field(F.col("_object"), "user_id")
    own = (kind_of(user) == "string") & F.try_variant_get(user, "$", "string").isin(user_ids)
    erased = F.when(F.col("_object").isNotNull(), own).otherwise(F.col("_named"))
    return parsed.where(~F.coalesce(erased, F.lit(False))).select(*rows.columns)
