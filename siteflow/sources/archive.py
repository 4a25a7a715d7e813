"""The raw-event archive: one row per event id, partitioned by UTC day, only ever added to.

Each call reduces its input to one row per id (the earliest time) and looks those ids up in the archive. The
ids of a micro-batch are few, so they are sent to the tasks that read the archive's id column and no stored id
is shuffled; whole rows are read only for the ids found, on their days. New ids are appended. When an incoming
copy comes before the archived one in `copy_order`, it is appended too, and the old one is listed in a table of
replaced copies that readers leave out.

Nothing is overwritten or deleted, so a crash at any point loses no row, and a call repeated after one adds only
what is still missing. What a call touches is written down before the archive changes, so the repeated call
still knows the days and sessions that rows have left.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from siteflow.operators.tables import dedupe_events
from siteflow.schema import ARCHIVE_SCHEMA, EVENT_SCHEMA, LOG_COLUMNS
from siteflow.sources.workspace import new_work_dir, path_exists

TOUCHED_SCHEMA = StructType([StructField("date", DateType()), StructField("session_id", StringType())])


# Copies that an earlier one has replaced, with all their fields beside the id in `copy_order`.
REPLACED_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("date", DateType()),
        StructField("copy", StructType([EVENT_SCHEMA["event_time"], *[f for f in EVENT_SCHEMA if f.name not in ("event_id", "event_time")]])),
    ]
)


def copy_order(rows: DataFrame | None = None) -> Column:
    """Order among copies of one event id: earliest time first, then the other fields (nulls
    first), the same order batch dedupe takes its minimum in, so the archive ends with the same
    copy whatever order copies arrive in."""
    names = ["event_time", *[c for c in LOG_COLUMNS if c not in ("event_id", "event_time")]]
    return F.struct(*[F.col(c) if rows is None else rows[c] for c in names])


def _replaced(path: str) -> str:
    return f"{path.rstrip('/')}-replaced"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its fixed schema; an absent archive reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_SCHEMA.fieldNames())
    if not path_exists(spark, _replaced(path)):
        return rows
    gone = spark.read.schema(REPLACED_SCHEMA).parquet(_replaced(path))
    same = (rows["date"] == gone["date"]) & (rows["event_id"] == gone["event_id"]) & (copy_order(rows) == gone["copy"])
    return rows.join(gone, same, "left_anti")


def on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of a table partitioned by `date` that lie on `days`; only those partitions are read."""
    # The filter holds for every day; Spark prunes a scan by a join only when the other side has one.
    wanted = days.select("date").distinct().where(F.col("date") >= F.lit("0001-01-01").cast("date"))
    # Days are few: sent to every task, they spare the table a shuffle that would gather each day in one task.
    return rows.join(F.broadcast(wanted), "date", "left_semi")


def stored_days(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """`event_id` and `date` of archived rows with one of the cached `ids`.

    Once counted, the size of the ids is known, and Spark sends them to all tasks if they are few.
    """
    ids.count()
    return read_archive(spark, path).select("event_id", "date").join(ids, "event_id")


def archive_events(
    spark: SparkSession, ev: DataFrame, path: str, stage: str | None = None, touched_path: str | None = None
) -> DataFrame:
    """Add canonical events `ev` to the archive at `path`; return the (date, session_id) pairs touched.

    Touched pairs are those of every incoming row (even ids already archived) plus those an earlier copy
    moved out of. They are added to `touched_path` before the archive changes; give a repeated call the same
    folder, and it returns the pairs of every attempt. `stage` is a fresh folder in the shared file system for
    intermediate results. Both default to new folders.
    """
    stage = stage or new_work_dir(spark, "archive-stage")
    touched_path = touched_path or f"{stage}/touched"
    # The deduped input depends only on `ev`, never on the archive, so a lost cached block is
    # simply recomputed; what depends on the archive (`matches`) is written to the stage folder.
    fresh = dedupe_events(ev, keep_date=True).persist(StorageLevel.MEMORY_AND_DISK)
    fresh_ids = fresh.select("event_id").persist(StorageLevel.MEMORY_AND_DISK)
    stored_days(spark, path, fresh_ids).write.parquet(f"{stage}/found")
    found = spark.read.schema("event_id STRING, date DATE").parquet(f"{stage}/found")
    archived = on_days(read_archive(spark, path), found).select(
        "event_id",
        copy_order().alias("old_key"),
        F.col("date").alias("old_date"),
        F.col("session_id").alias("old_session"),
    )
    matches = archived.join(fresh.select("event_id", copy_order().alias("new_key")), "event_id")
    matches.write.parquet(f"{stage}/matches")
    matches = spark.read.schema(matches.schema).parquet(f"{stage}/matches")

    # A call that died after adding a better copy leaves two, so an id is compared with its best one.
    best = matches.groupBy("event_id").agg(F.min("old_key").alias("best_key"))
    to_add = (
        fresh.join(best, "event_id", "left")
        .where(F.col("best_key").isNull() | (copy_order() < F.col("best_key")))
        .select(*ARCHIVE_SCHEMA.fieldNames())
    )
    replaced = matches.join(best, "event_id").where(F.col("old_key") > F.least("new_key", "best_key"))

    moved_out = replaced.select(F.col("old_date").alias("date"), F.col("old_session").alias("session_id"))
    fresh.select("date", "session_id").union(moved_out).distinct().write.mode("append").parquet(touched_path)

    # Rebalancing by day gives few files per day, and a large day still spreads over several tasks.
    to_add.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)
    if not replaced.isEmpty():
        gone = replaced.select("event_id", F.col("old_date").alias("date"), F.col("old_key").alias("copy"))
        gone.write.mode("append").parquet(_replaced(path))
    fresh_ids.unpersist()
    fresh.unpersist()
    return spark.read.schema(TOUCHED_SCHEMA).parquet(touched_path)
