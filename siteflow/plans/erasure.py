"""The erasure job: stored tables rewritten without given users, with a count of what went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.operators.erasure import without_users, without_users_in_json


def erase_users(
    spark: SparkSession, tables: dict[str, DataFrame], messages: dict[str, str], user_ids: list[str], target: str
) -> DataFrame:
    """Writes each of `tables` without `user_ids` to a folder of its name under `target`.

    `messages` names the column that holds each event as JSON, for tables that have one; the others have a
    `user_id`. Returns each table's removed and remaining rows. Running it on the written tables removes nothing.
    """
    counts = []
    for name, rows in tables.items():
        kept = without_users_in_json(rows, messages[name], user_ids) if name in messages else without_users(rows, user_ids)
        kept.write.parquet(f"{target}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{target}/{name}")
        n = F.count(F.lit(1))
        counts.append(rows.agg(n.alias("before"), F.lit(0).cast("bigint").alias("after")).withColumn("table_name", F.lit(name)))
        counts.append(written.agg(F.lit(0).cast("bigint").alias("before"), n.alias("after")).withColumn("table_name", F.lit(name)))
    totals = reduce(DataFrame.union, counts).groupBy("table_name").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return totals.select("table_name", (F.col("before") - F.col("after")).alias("removed_rows"), F.col("after").alias("remaining_rows"))
