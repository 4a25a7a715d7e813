"""Stored warehouse tables as Parquet folders, partitioned so a merge rewrites only what it touches.

Daily metric tables are partitioned by `date`; entity tables (users, sessions) by `bucket`, a hash
of their key. A merge stages its result in the shared folder (cutting lineage from the table it
reads) and then overwrites only the touched partitions, so untouched days and buckets are never
rewritten and a failed run leaves the table as it was before the overwrite step.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from siteflow.operators.merge import conform_to, merge_rows
from siteflow.schema import (
    CLICK_RATES_SCHEMA,
    PAGE_ENGAGEMENT_SCHEMA,
    SESSION_METRICS_SCHEMA,
    SESSIONS_SCHEMA,
    USERS_SCHEMA,
)
from siteflow.sources.workspace import new_work_dir, remove_own_dir, stage


class TableSpec:
    """Layout of a stored table: schema, merge key, partitioning and audit columns."""

    def __init__(self, name: str, schema: StructType, keys: list[str], partition: str, with_id: bool, with_updated: bool, buckets: int = 0):
        self.name = name
        self.schema = schema
        self.keys = keys
        self.partition = partition
        self.with_id = with_id
        self.with_updated = with_updated
        self.buckets = buckets

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition == "bucket":
            return df.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        return df


PAGE_ENGAGEMENT = TableSpec("page_engagement", PAGE_ENGAGEMENT_SCHEMA, ["date", "page_path"], "date", True, True)
SESSION_METRICS = TableSpec("session_metrics", SESSION_METRICS_SCHEMA, ["date"], "date", True, True)
CLICK_THROUGH_RATES = TableSpec(
    "click_through_rates", CLICK_RATES_SCHEMA, ["date", "page_path", "button_id"], "date", True, True
)
USERS = TableSpec("users", USERS_SCHEMA, ["user_id"], "bucket", False, False, buckets=64)
SESSIONS = TableSpec("sessions", SESSIONS_SCHEMA, ["session_id"], "bucket", False, False, buckets=64)


def create_table(rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Write `rows` as a new stored table at `path` (fails if it exists)."""
    rows = spec.with_partition(conform_to(rows, spec.schema))
    rows.hint("rebalance", spec.partition).write.mode("errorifexists").partitionBy(spec.partition).parquet(path)


def read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """A stored table with its fixed schema and column order (an empty table needs no inference)."""
    schema = spec.schema
    if spec.partition == "bucket":
        schema = StructType(schema.fields + [StructField("bucket", IntegerType())])
    return spark.read.schema(schema).parquet(path).select(*spec.schema.fieldNames())


def read_range(spark: SparkSession, spec: TableSpec, path: str, start, end) -> DataFrame:
    """Rows of a daily table with start <= date <= end; only those date partitions are read."""
    return read_table(spark, spec, path).where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def merge_into(spark: SparkSession, fresh: DataFrame, spec: TableSpec, path: str, now: datetime) -> int:
    """Upsert `fresh` rows into the stored table at `path` by the spec's key (null-safe); return their count.

    Only partitions that receive fresh rows are read, restaged and overwritten. Errors raise.
    """
    # Written out once, because the merge uses the rows three times.
    fresh_rows = stage(spark, conform_to(fresh, spec.schema), f"fresh-{spec.name}")
    schema = spec.schema
    if spec.partition == "bucket":
        schema = StructType(schema.fields + [StructField("bucket", IntegerType())])
    current = spark.read.schema(schema).parquet(path)
    # True for every partition; Spark prunes a scan by a join only when the other side has a filter.
    least = F.lit(0) if spec.partition == "bucket" else F.lit("0001-01-01").cast("date")
    touched = spec.with_partition(fresh_rows).select(spec.partition).distinct().where(F.col(spec.partition) >= least)
    current_touched = current.join(touched, spec.partition, "left_semi").select(*spec.schema.fieldNames())
    merged = merge_rows(current_touched, fresh_rows, spec.keys, now, spec.with_id, spec.with_updated)
    staging = new_work_dir(spark, f"stage-{spec.name}")
    spec.with_partition(merged).write.parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    # Rebalancing keeps a partition in few files and splits a large one over several tasks.
    staged.hint("rebalance", spec.partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        spec.partition
    ).parquet(path)
    remove_own_dir(spark, staging)
    return fresh_rows.count()
