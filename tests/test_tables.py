"""Warehouse merges, archive, log round trip, constraints and cascades."""

from __future__ import annotations

import datetime as dt
import os
import json

from pyspark.sql import functions as F

from siteflow.operators import metrics, sessions, tables
from siteflow.schema import LOG_COLUMNS
from siteflow.sources import archive, warehouse
from siteflow.sources.log import read_log, read_log_or_empty, to_events, write_log

NOW = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc)


def _stored_ctr(spark):
    # Stale rows: a null-key repeat (two rows for one key), a key that gets fresh values, an untouched day.
    return spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 1), None, None, 9, 9, 100.0, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)),
            (2, dt.date(2024, 1, 1), None, None, 8, 8, 100.0, dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 2)),
            (3, dt.date(2024, 1, 1), "/pricing", "buy", 1, 1, 100.0, dt.datetime(2023, 1, 3), dt.datetime(2023, 1, 3)),
            (4, dt.date(2023, 12, 1), "/old", "x", 5, 1, 20.0, dt.datetime(2023, 1, 4), dt.datetime(2023, 1, 4)),
        ],
        warehouse.CLICK_THROUGH_RATES.schema,
    )


def test_click_rate_merge_is_null_safe_and_idempotent(spark, golden_log, scratch):
    path = f"{scratch}/ctr"
    warehouse.create_table(_stored_ctr(spark), warehouse.CLICK_THROUGH_RATES, path)
    fresh = metrics.click_through_rates(to_events(golden_log))
    warehouse.merge_into(spark, fresh, warehouse.CLICK_THROUGH_RATES, path, NOW)
    once = warehouse.read_table(spark, warehouse.CLICK_THROUGH_RATES, path)
    rows = {(r.date, r.page_path, r.button_id): r for r in once.collect()}
    assert once.count() == len(rows) == 6
    null_key = rows[(dt.date(2024, 1, 1), None, None)]
    assert (null_key.id, null_key.clicks, null_key.created_at) == (1, 1, dt.datetime(2023, 1, 1))
    assert null_key.updated_at == dt.datetime(2024, 6, 1)
    assert rows[(dt.date(2024, 1, 1), "/pricing", "buy")].id == 3
    untouched = rows[(dt.date(2023, 12, 1), "/old", "x")]
    assert (untouched.id, untouched.updated_at) == (4, dt.datetime(2023, 1, 4))
    assert once.select("id").distinct().count() == 6
    before = _without_updated(once)
    warehouse.merge_into(spark, fresh, warehouse.CLICK_THROUGH_RATES, path, LATER)
    twice = warehouse.read_table(spark, warehouse.CLICK_THROUGH_RATES, path)
    assert _without_updated(twice) == before


def _without_updated(df):
    return sorted(tuple(r) for r in df.drop("updated_at").collect())


def test_entity_merges_keep_created_at(spark, golden_log, scratch):
    ev = to_events(golden_log)
    path = f"{scratch}/users"
    stored = spark.createDataFrame(
        [("u1", None, None, 7, dt.datetime(2023, 5, 5)), ("gone", None, None, 1, dt.datetime(2023, 5, 6))],
        warehouse.USERS.schema,
    )
    warehouse.create_table(stored, warehouse.USERS, path)
    warehouse.merge_into(spark, sessions.users_table(ev), warehouse.USERS, path, NOW)
    got = {r.user_id: r for r in warehouse.read_table(spark, warehouse.USERS, path).collect()}
    assert set(got) == {"u1", "u2", "u3", "gone"}
    assert (got["u1"].total_sessions, got["u1"].created_at) == (2, dt.datetime(2023, 5, 5))
    assert got["u2"].created_at == dt.datetime(2024, 6, 1)
    assert got["gone"].total_sessions == 1


def test_archive_keeps_earliest_copy_and_reruns_add_nothing(spark, golden_log, scratch):
    path = f"{scratch}/archive"
    ev = to_events(golden_log)
    archive.archive_events(spark, ev.where("event_id <= 'e11'"), path)
    # A later copy of e03 moved to another day, then the rest, then everything again.
    moved = ev.where("event_id = 'e03'").withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 2 DAYS"))
    archive.archive_events(spark, moved, path)
    archive.archive_events(spark, ev, path)
    archive.archive_events(spark, ev, path)
    got = archive.read_archive(spark, path)
    assert got.count() == 22 and got.select("event_id").distinct().count() == 22
    # An earlier copy of an archived id replaces it, even across days.
    early = ev.where("event_id = 'e22'").withColumn("event_time", F.lit(dt.datetime(2023, 12, 31, 9)).cast("timestamp")).withColumn("date", F.lit(dt.date(2023, 12, 31)))
    touched = {(r.date, r.session_id) for r in archive.archive_events(spark, early, path).collect()}
    assert touched == {(dt.date(2023, 12, 31), "s3"), (dt.date(2024, 1, 2), "s3")}
    e22 = archive.read_archive(spark, path).where("event_id = 'e22'").collect()
    assert [r.date for r in e22] == [dt.date(2023, 12, 31)]
    assert archive.read_archive(spark, path).count() == 22


def test_archive_recovers_from_a_crash_between_its_writes(spark, golden_log, scratch):
    path = f"{scratch}/archive"
    ev = to_events(golden_log)
    archive.archive_events(spark, ev, path)
    before = sorted(os.listdir(f"{path}/date=2024-01-02"))
    early = ev.where("event_id IN ('e22', 'e01')").withColumn("event_time", F.col("event_time") - F.expr("INTERVAL 1 HOUR"))
    early = early.withColumn("date", F.to_date("event_time"))
    # The earlier copy of e22 was added on its new day, but the call died before the old one was listed as replaced.
    early.where("event_id = 'e22'").write.mode("append").partitionBy("date").parquet(path)
    assert archive.read_archive(spark, path).count() == 23
    touched = archive.archive_events(spark, early, path)
    got = {r.event_id: r.event_time for r in archive.read_archive(spark, path).collect()}
    want = {r.event_id: r.event_time for r in ev.collect()} | {r.event_id: r.event_time for r in early.collect()}
    assert got == want and archive.read_archive(spark, path).count() == 22
    assert {r.date for r in touched.collect()} == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    # No stored file was rewritten.
    assert sorted(os.listdir(f"{path}/date=2024-01-02")) == before


def test_log_round_trip(spark, golden_log, scratch):
    path = f"{scratch}/log"
    write_log(golden_log, path)
    back = read_log(spark, path)
    assert back.count() == 22
    assert {r.route: r[1] for r in back.groupBy("route").count().collect()} == {"events": 18, "sessions": 4}
    want = sorted(tuple(r) for r in golden_log.select(*LOG_COLUMNS).collect())
    got = sorted(tuple(r) for r in back.select(*LOG_COLUMNS).collect())
    assert [g[:7] for g in got] == [w[:7] for w in want]
    assert all(json.loads(g[7]) == {} for g in got)
    assert read_log_or_empty(spark, f"{scratch}/missing").count() == 0


def test_constraints_report(spark, golden_log):
    log = golden_log.union(golden_log.limit(1)).withColumn(
        "page_path", F.when(F.col("event_id") == "e02", F.lit("/" + "x" * 500)).otherwise(F.col("page_path"))
    )
    got = {(r.rule, r.column): r.violations for r in tables.check_constraints(log).collect()}
    assert len(got) == 10
    assert got[("primary_key", "event_id")] == 1
    assert got[("max_length", "page_path")] == 1
    assert got[("not_null", "event_time")] == 0


def test_delete_users_cascades(spark):
    users = spark.createDataFrame([("a",), ("b",)], "user_id STRING")
    sess = spark.createDataFrame([("s1", "a"), ("s2", "b"), ("s3", None), ("s4", "zz")], "session_id STRING, user_id STRING")
    ids = spark.createDataFrame([("a",)], "user_id STRING")
    kept_users, kept_sessions = tables.delete_users(users, sess, ids)
    assert sorted(r.user_id for r in kept_users.collect()) == ["b"]
    assert sorted(r.session_id for r in kept_sessions.collect()) == ["s2", "s3", "s4"]
    assert [r.session_id for r in tables.orphan_sessions(sess, users).collect()] == ["s4"]
