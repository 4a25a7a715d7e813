"""Keep the daily tables, the sessions table and measured session metrics current from a stream.

Each micro-batch is archived first (one row per event id, replays add nothing), then only what the
batch touched is recomputed from the archive: the days of its events for daily tables, its
sessions for the sessions table, and those sessions' start days (before and after) for measured
session metrics. Late events of any age restate their own day; nothing else is rewritten.

A batch replayed after a crash at any write ends with the same tables: the days and sessions it touches are
written down, under its batch id, before the archive changes, and the sessions' earlier versions stay stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteflow.functions.time import utc_date
from siteflow.operators import metrics, sessions
from siteflow.sources.archive import archive_events, on_days, read_archive
from siteflow.sources.log import empty_events, to_events, unusable_time_rows
from siteflow.sources.workspace import new_work_dir, remove_own_dir
from siteflow.streaming.restate import (
    add_session_versions,
    merge_session_versions,
    read_daily,
    read_sessions,
    restate_daily,
    version_days,
)

DAILY = {
    "page_engagement": metrics.page_engagement,
    "session_metrics": metrics.session_metrics,
    "click_through_rates": metrics.click_through_rates,
}
SESSIONS = "sessions"
MEASURED = "session_metrics_measured"
ALL_OUTPUTS = (*DAILY, SESSIONS, MEASURED)


def table_path(root: str, name: str) -> str:
    """Folder of output `name` under a refresh root (`archive` and `quarantine` live there too)."""
    return f"{root.rstrip('/')}/{name}"


def refresh_batch(batch: DataFrame, batch_id: int, root: str, outputs: tuple[str, ...] = ALL_OUTPUTS) -> None:
    """Archive one micro-batch of raw log rows and restate what it touched."""
    spark = batch.sparkSession
    stage = new_work_dir(spark, f"refresh-batch-{batch_id}")
    raw = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unusable_time_rows(raw).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(table_path(root, "quarantine"))
        touched = archive_events(
            spark,
            to_events(raw),
            table_path(root, "archive"),
            stage=f"{stage}/archive",
            touched_path=f"{table_path(root, 'touched')}/batch={batch_id}",
        )
        daily = [name for name in outputs if name in DAILY]
        if daily:
            days = touched.select("date").distinct()
            rows = on_days(read_archive(spark, table_path(root, "archive")), days)
            for name in daily:
                restate_daily(DAILY[name](rows), days, table_path(root, name))
        if SESSIONS in outputs or MEASURED in outputs:
            _restate_sessions(spark, touched, batch_id, root, stage, MEASURED in outputs)
    finally:
        raw.unpersist()
    remove_own_dir(spark, stage)


def sessions_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The sessions table of events `rows`, limited to the session ids in the cached `keys`.

    Choosing sessions after they are summed up lets tasks combine a session's events before the shuffle. Once
    counted, the size of the ids is known, and if they are few, Spark sends them to all tasks and chooses first.
    """
    keys.count()
    return sessions.sessions_table(rows).join(keys, "session_id", "left_semi")


def _restate_sessions(spark: SparkSession, touched: DataFrame, batch_id: int, root: str, stage: str, measured: bool) -> None:
    table, schema = table_path(root, SESSIONS), output_schema(spark, SESSIONS)
    merge_session_versions(spark, table, schema, batch_id)
    keys = touched.where(F.col("session_id").isNotNull()).select("session_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    stored = read_sessions(spark, table, schema, keys=keys, before_batch=batch_id)
    stored.select("session_id", utc_date("started_at").alias("date"), utc_date("ended_at").alias("last_date")).write.parquet(
        f"{stage}/before"
    )
    before = spark.read.schema("session_id STRING, date DATE, last_date DATE").parquet(f"{stage}/before")
    # All events of the touched sessions lie on the batch's days or within the sessions' stored spans.
    spans = before.select("date", "last_date").distinct().select(F.explode(F.sequence("date", "last_date")).alias("date"))
    days = touched.select("date").union(spans).distinct()
    rows = on_days(read_archive(spark, table_path(root, "archive")), days)
    add_session_versions(sessions_of(rows, keys), before, batch_id, table)
    keys.unpersist()
    if measured:
        start_days = version_days(spark, table, schema, batch_id)
        starting = read_sessions(spark, table, schema, days=start_days)
        restate_daily(sessions.session_metrics_measured(starting), start_days, table_path(root, MEASURED))


def stream_metrics(
    log_stream: DataFrame,
    root: str,
    checkpoint: str,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the incremental refresh over a stream of raw log rows (`trigger` as in `stream_to_log`).

    `root` and `checkpoint` belong together: a new checkpoint needs a new root.
    """
    writer = log_stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(df, bid, root, outputs)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_output(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """An output table of the refresh, as its readers see it."""
    read = read_sessions if name == SESSIONS else read_daily
    return read(spark, table_path(root, name), schema)


def output_schema(spark: SparkSession, name: str):
    """Schema of output `name`, taken from the operator's plan over an empty input."""
    ev = empty_events(spark)
    if name in DAILY:
        return DAILY[name](ev).schema
    if name == SESSIONS:
        return sessions.sessions_table(ev).schema
    return sessions.session_metrics_measured(sessions.sessions_table(ev)).schema
