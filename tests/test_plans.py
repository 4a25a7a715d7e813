"""Physical plans: pruning and pushdown reach the scan, batch plans stay on the JVM, hot groups
are limited or combined before shuffles."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from siteflow.operators import tables
from siteflow.plans import jobs
from siteflow.plans.tables import events
from siteflow.sources import archive

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["page_engagement", "session_metrics", "click_through_rates", "page_dwell", "sessions_table", "users_table",
     "journey_mix", "weekly_active_users", "ctr_details", "decode_topic_records", "dedupe_events", "summary_cards"],
)
def test_batch_plans_run_no_python(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(jobs.click_through_rates(spark, folder))
    assert "ReadSchema: struct<event_time:string,event_type:string,page_path:string,button_id:string>" in text
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_journey_mix_limits_each_session_before_the_shuffle(spark, folder):
    text = plan(jobs.journey_mix(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_lookup_prunes_archive_days(spark, folder, scratch):
    path = f"{scratch}/archive"
    archive.archive_events(spark, events(spark, folder), path)
    start, end = dt.datetime(2024, 5, 10, tzinfo=dt.timezone.utc), dt.datetime(2024, 5, 12, tzinfo=dt.timezone.utc)
    text = plan(tables.find_events(archive.read_archive(spark, path), start, end, user_id="user_uptime_probe"))
    assert "PartitionFilters: [isnotnull(date" in text and "date#" in text
    assert "EqualTo(user_id,user_uptime_probe)" in text


def test_aggregations_are_partial_before_exchange(spark, folder):
    text = plan(jobs.sessions_table(spark, folder))
    assert "partial_min_by" in text or "partial_min" in text


def test_touched_days_prune_the_archive(spark, folder, scratch):
    path = f"{scratch}/archive"
    archive.archive_events(spark, events(spark, folder), path)
    days = spark.createDataFrame([(dt.date(2024, 5, 10),)], "date DATE")
    assert "dynamicpruning" in plan(archive.on_days(archive.read_archive(spark, path), days))


def test_archiving_does_not_shuffle_stored_ids(spark, folder, scratch):
    path = f"{scratch}/archive"
    archive.archive_events(spark, events(spark, folder), path)
    ids = events(spark, folder).limit(50).select("event_id").persist()
    text = plan(archive.stored_days(spark, path, ids))
    assert "BroadcastHashJoin" in text and "hashpartitioning(event_id" not in text.split("BroadcastHashJoin", 1)[1].split("InMemoryTableScan", 1)[0]
    ids.unpersist()


def test_funnel_reads_the_log_once(spark, folder):
    # The result reads only the staged visits; the one pass over the log has run by then.
    assert "event_log" not in plan(jobs.session_funnel(spark, folder))
