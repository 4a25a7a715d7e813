"""Restating derived tables from a stream, so that a micro-batch replayed after a crash gives the same tables.

Daily tables are partitioned by `date`. Each touched day is overwritten with its fresh rows and one
placeholder row, which clears a day that has no rows left; readers drop placeholders.

The sessions table is only ever added to: every micro-batch writes the new versions of the sessions it
touched into partitions of its own, by batch id and the session's start day. Readers take a session's latest
version. A session that leaves a start day gets an entry there that says so. One table belongs to one
stream checkpoint, because batch ids order the versions.

Every `MERGE_EVERY` batches a new folder is begun, with one merged version of each session so far. Readers and
later batches use the newest folder whose merged versions are complete, so what they list and read does not grow
with the number of batches, and readers of the folder before can finish. Older folders may be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from siteflow.functions.time import utc_date
from siteflow.sources.archive import on_days
from siteflow.sources.workspace import folders_in, path_exists

PLACEHOLDER = "placeholder"
#: Micro-batches after which the versions of each session are merged into one.
MERGE_EVERY = 50


def _overwrite_touched(rows: DataFrame, path: str, *partition_by: str) -> None:
    # Rebalancing keeps a day in few files and still splits a large day over several tasks.
    rows.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def restate_daily(fresh: DataFrame, days: DataFrame, path: str) -> None:
    """Overwrite the `days` partitions (column `date`) of the daily table at `path` with `fresh`.

    `fresh` must hold every row of those days and must not be computed from this table, so the
    overwrite can write it directly.
    """
    holders = days.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fresh.schema if f.name != "date"],
        "date",
        F.lit(True).alias(PLACEHOLDER),
    )
    _overwrite_touched(fresh.withColumn(PLACEHOLDER, F.lit(False)).unionByName(holders), path, "date")


def read_daily(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A restated daily table without placeholders, in `schema` column order (empty if never written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType(schema.fields + [StructField(PLACEHOLDER, BooleanType())])).parquet(path)
    return rows.where(~F.col(PLACEHOLDER)).select(*schema.fieldNames())


def _folder(path: str, batch_id: int) -> str:
    """The folder that holds the versions of a batch."""
    return f"{path}/from-{batch_id // MERGE_EVERY * MERGE_EVERY:012d}"


def _newest_folder(spark: SparkSession, path: str) -> str | None:
    found = [f"{path}/{name}" for name in reversed(folders_in(spark, path))]
    return next((folder for folder in found if folder == _folder(path, 0) or _is_merged(spark, folder)), None)


def _is_merged(spark: SparkSession, folder: str) -> bool:
    # Spark leaves this mark when the write of the merged versions ends; overwriting partitions leaves none.
    return path_exists(spark, f"{folder}/_SUCCESS")


def _versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    extra = [StructField("live", BooleanType()), StructField("batch", LongType()), StructField("date", DateType())]
    stored = StructType(schema.fields + extra)
    folder = _newest_folder(spark, path)
    return spark.read.schema(stored).parquet(folder) if folder else spark.createDataFrame([], stored)


def merge_session_versions(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> None:
    """Begin a new folder with the latest version of each session, if `batch_id` is the first to need it."""
    folder = _folder(path, batch_id)
    if batch_id < MERGE_EVERY or _is_merged(spark, folder):
        return
    latest = read_sessions(spark, path, schema).withColumns(
        {"live": F.lit(True), "date": utc_date("started_at"), "batch": F.lit(batch_id // MERGE_EVERY * MERGE_EVERY - 1)}
    )
    # What a write that died has left is the same versions again, of which readers take one.
    latest.hint("rebalance", "date").write.mode("append").partitionBy("batch", "date").parquet(folder)


def add_session_versions(fresh: DataFrame, before: DataFrame, batch_id: int, path: str) -> None:
    """Add the `fresh` rows of the touched sessions as versions of batch `batch_id`.

    `before` holds (session_id, date) of their versions before this batch. Each gets an entry that ends it,
    which a fresh version on the same start day outranks.
    """
    rows = fresh.withColumns({"live": F.lit(True), "date": utc_date("started_at")})
    ended = before.select(
        "session_id",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fresh.schema if f.name != "session_id"],
        F.lit(False).alias("live"),
        "date",
    )
    versions = rows.unionByName(ended).withColumn("batch", F.lit(batch_id).cast("long"))
    _overwrite_touched(versions, _folder(path, batch_id), "batch", "date")


def version_days(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """Start days, old and new, of the sessions that batch `batch_id` touched."""
    return _versions(spark, path, schema).where(F.col("batch") == F.lit(batch_id)).select("date").distinct()


def read_sessions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days: DataFrame | None = None,
    keys: DataFrame | None = None,
    before_batch: int | None = None,
) -> DataFrame:
    """The latest version of each session, in `schema` column order.

    `days` (column `date`) limits the read to sessions that start on those days, `keys` to the given session
    ids, and `before_batch` to what was stored before that batch.
    """
    rows = _versions(spark, path, schema)
    if before_batch is not None:
        rows = rows.where(F.col("batch") < F.lit(before_batch))
    if days is not None:
        rows = on_days(rows, days)
    if keys is not None:
        rows = rows.join(keys.select("session_id"), "session_id", "left_semi")
    values = [c for c in schema.fieldNames() if c != "session_id"]
    latest = rows.groupBy("date", "session_id").agg(
        F.max(F.struct("batch", "live", *values)).alias("v")
    )
    return latest.where(F.col("v.live")).select(*["session_id" if c == "session_id" else f"v.{c}" for c in schema.fieldNames()])
