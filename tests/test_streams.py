"""Streaming jobs equal their batch counterparts under splits, late events, replays and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from siteflow.operators import metrics, sessions, topic
from siteflow.operators.tables import dedupe_events
from siteflow.schema import LOG_SCHEMA, TOPIC_SCHEMA
from siteflow.sources.archive import on_days
from siteflow.sources.log import to_events
from siteflow.sources.topic import topic_file_stream
from siteflow.streaming import log_stream, metric_stream, monitors, restate


def _feed(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _refresh(spark, landing, root, checkpoint, outputs=metric_stream.ALL_OUTPUTS):
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
    q = metric_stream.stream_metrics(stream, root, checkpoint, outputs, trigger={"availableNow": True})
    q.awaitTermination()


def _output(spark, root, name):
    return metric_stream.read_output(spark, root, name, metric_stream.output_schema(spark, name))


def _key(row):
    return [(v is None, str(v)) for v in row]


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=_key) == sorted(map(tuple, b.select(*a.columns).collect()), key=_key)


def test_split_batches_equal_batch_results(spark, golden_log, scratch):
    landing, root, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _feed(golden_log.where("event_id <= 'e11'"), landing)
    _feed(golden_log.where("event_id > 'e11'"), landing)
    _refresh(spark, landing, root, ck)
    ev = to_events(golden_log)
    _same(_output(spark, root, "page_engagement"), metrics.page_engagement(ev))
    _same(_output(spark, root, "session_metrics"), metrics.session_metrics(ev))
    _same(_output(spark, root, "click_through_rates"), metrics.click_through_rates(ev))
    _same(_output(spark, root, "sessions"), sessions.sessions_table(ev))
    _same(_output(spark, root, "session_metrics_measured"), sessions.session_metrics_measured(sessions.sessions_table(ev)))


def test_late_event_restates_only_its_day_and_redelivery_counts_once(spark, golden_log, scratch):
    landing, root, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _feed(golden_log.where("event_id <> 'e03'"), landing)
    _refresh(spark, landing, root, ck, ("click_through_rates",))
    day2 = f"{root}/click_through_rates/date=2024-01-02"
    before = sorted(os.listdir(day2))
    _feed(golden_log.where("event_id IN ('e03', 'e06')"), landing)
    _refresh(spark, landing, root, ck, ("click_through_rates",))
    assert sorted(os.listdir(day2)) == before
    got = {(r.page_path, r.button_id): r.clicks for r in _output(spark, root, "click_through_rates").where("date = '2024-01-01'").collect()}
    assert got[("/home", "cta")] == 1
    assert got[("/pricing", "buy")] == 2


class Crash(Exception):
    """Stands for the loss of the job at a write."""


def _crash_at_write(monkeypatch, n):
    """Make the n-th Parquet write from now on fail (counting from 0)."""
    write, calls = DataFrameWriter.parquet, iter(range(1000))

    def failing(self, *args, **kwargs):
        if next(calls) == n:
            raise Crash
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)


def test_replay_after_a_crash_at_any_write_equals_the_batch_result(spark, golden_log, scratch, monkeypatch):
    outputs = ("page_engagement", "sessions", "session_metrics_measured")
    monkeypatch.setattr(restate, "MERGE_EVERY", 1)  # so that the second batch also merges session versions
    metric_stream.refresh_batch(golden_log, 0, f"{scratch}/base", outputs)
    # Earlier copies move the only events of a day and the start of a session to other days; one is new.
    moved = spark.createDataFrame(
        [
            ("e21", "2023-12-30T10:00:00+00:00", "page_visited", "u3", "s3", "/home", None, "{}"),
            ("e10", "2023-12-31T10:00:00+00:00", "page_visited", "u1", "s2", "/home", None, "{}"),
            ("e99", "2024-01-03T10:00:00+00:00", "page_visited", "u9", "s9", "/new", None, "{}"),
        ],
        LOG_SCHEMA,
    )
    everything = dedupe_events(to_events(golden_log.unionByName(moved)), keep_date=True).persist()
    table = sessions.sessions_table(everything)
    expected = {
        "page_engagement": metrics.page_engagement(everything),
        "sessions": table,
        "session_metrics_measured": sessions.session_metrics_measured(table),
    }
    crashes = 0
    for n in range(3, 20):
        root = f"{scratch}/crash-{n}"
        shutil.copytree(f"{scratch}/base", root)
        with monkeypatch.context() as patch:
            _crash_at_write(patch, n)
            try:
                metric_stream.refresh_batch(moved, 1, root, outputs)
            except Crash:
                crashes += 1
            else:
                break
        metric_stream.refresh_batch(moved, 1, root, outputs)
        for name in outputs:
            _same(_output(spark, root, name), expected[name])
    assert crashes >= 7


def test_untouched_sessions_are_not_rewritten(spark, golden_log, scratch):
    metric_stream.refresh_batch(golden_log, 0, scratch, ("sessions",))
    stored = sorted(glob.glob(f"{scratch}/sessions/**/*.parquet", recursive=True))
    late = spark.createDataFrame([("e98", "2024-01-01T10:00:30+00:00", "page_visited", "u1", "s1", "/x", None, "{}")], LOG_SCHEMA)
    metric_stream.refresh_batch(late, 1, scratch, ("sessions",))
    assert set(stored) <= set(glob.glob(f"{scratch}/sessions/**/*.parquet", recursive=True))
    new = spark.read.parquet(*glob.glob(f"{scratch}/sessions/*")).where("batch = 1")
    assert {r.session_id for r in new.collect()} == {"s1"}


def test_what_batches_read_does_not_grow_with_their_number(spark, golden_log, scratch, monkeypatch):
    monkeypatch.setattr(restate, "MERGE_EVERY", 3)
    schema, files, rows = metric_stream.output_schema(spark, "sessions"), [], golden_log.collect()
    for n in range(11):
        metric_stream.refresh_batch(spark.createDataFrame(rows[2 * n : 2 * n + 2], LOG_SCHEMA), n, scratch, ("sessions",))
        files.append(len(restate.read_sessions(spark, f"{scratch}/sessions", schema).inputFiles()))
    _same(_output(spark, scratch, "sessions"), sessions.sessions_table(to_events(golden_log)))
    assert max(files[6:]) <= max(files[:6]) + 2


def test_late_event_moves_session_start_day(spark, golden_log, scratch):
    landing, root, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _feed(golden_log, landing)
    _refresh(spark, landing, root, ck, ("sessions", "session_metrics_measured"))
    early = spark.createDataFrame(
        [("e00", "2023-12-31T23:00:00+00:00", "page_visited", "u1", "s1", "/home", None, "{}")], LOG_SCHEMA
    )
    _feed(early, landing)
    _refresh(spark, landing, root, ck, ("sessions", "session_metrics_measured"))
    everything = to_events(golden_log.unionByName(early))
    _same(_output(spark, root, "sessions"), sessions.sessions_table(everything))
    measured = _output(spark, root, "session_metrics_measured")
    _same(measured, sessions.session_metrics_measured(sessions.sessions_table(everything)))
    assert {r.date for r in measured.collect()} == {dt.date(2023, 12, 31), dt.date(2024, 1, 1)}


def test_choosing_days_of_a_table_does_not_shuffle_it(spark, golden_log, scratch):
    to_events(golden_log).write.partitionBy("date").parquet(f"{scratch}/events")
    rows = spark.read.parquet(f"{scratch}/events")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the size of the days were unknown
    try:
        chosen = on_days(rows, rows.where("event_id = 'e20'").select("date"))
        assert "SortMergeJoin" not in chosen._jdf.queryExecution().executedPlan().toString()
        assert {r.event_id for r in chosen.collect()} == {"e20", "e21", "e22"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_events_of_many_sessions_are_combined_before_they_are_shuffled(spark, scratch):
    made = {"event_id": "concat('e', id)", "event_time": "timestamp '2024-01-01 10:00:00'", "event_type": "'page_visited'"}
    made |= {"user_id": "'u'", "session_id": "concat('s', id % 4)"}
    events = spark.range(0, 1000, 1, 2).selectExpr(*[f"{value} AS {name}" for name, value in made.items()])
    events.write.parquet(f"{scratch}/events")
    keys = spark.createDataFrame([("s0",), ("s1",), ("s2",)], "session_id STRING").persist()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were too many to send to all tasks
    try:
        found = metric_stream.sessions_of(spark.read.parquet(f"{scratch}/events"), keys)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join LeftSemi") < plan.index("Aggregate")
        assert {(r.session_id, r.page_views) for r in found.collect()} == {("s0", 250), ("s1", 250), ("s2", 250)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        keys.unpersist()


def _records(spark, golden_log):
    encoded = topic.encode_topic_records(golden_log).withColumn("offset", F.monotonically_increasing_id())
    bad = spark.createDataFrame([(None, bytearray(b"\xff\xfe")), (None, bytearray(b'{"event_type": 5}'))], "key BINARY, value BINARY")
    rows = encoded.unionByName(bad.withColumn("offset", F.lit(1000) + F.monotonically_increasing_id()))
    return rows.select(
        "key", "value", F.lit("web_events").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit(dt.datetime(2024, 1, 2)).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*TOPIC_SCHEMA.fieldNames())


def test_topic_to_log_restart_loses_and_doubles_nothing(spark, golden_log, scratch):
    recs = _records(spark, golden_log).persist()
    paths = {k: f"{scratch}/{k}" for k in ("in", "log", "rejects", "counters", "ck")}
    for part in ("offset < 10", "offset >= 10"):
        _feed(recs.where(part), paths["in"])
        q = log_stream.stream_to_log(
            topic_file_stream(spark, paths["in"], 1), paths["log"], paths["rejects"], paths["counters"], paths["ck"],
            trigger={"availableNow": True},
        )
        q.awaitTermination()
    logged = log_stream.read_logged(spark, paths["log"])
    assert logged.count() == 22
    assert logged.select("offset").distinct().count() == 22
    assert {r.route: r[1] for r in logged.groupBy("route").count().collect()} == {"events": 18, "sessions": 4}
    assert tuple(log_stream.read_counters(spark, paths["counters"]).first()) == (22, 2)
    assert spark.read.parquet(paths["rejects"]).count() == 2


def test_type_counts_and_dedupe_stream(spark, golden_log, scratch):
    landing = f"{scratch}/in"
    _feed(golden_log, landing)
    _feed(golden_log.where("event_id = 'e06'"), landing)
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
    monitors.stream_type_counts(stream, f"{scratch}/counts", f"{scratch}/ck1", available_now=True).awaitTermination()
    counts = {r.event_type: r.events for r in monitors.read_type_counts(spark, f"{scratch}/counts").collect()}
    assert counts["button_clicked"] == 6 and sum(counts.values()) == 23
    deduped = monitors.dedupe_stream(to_events(spark.readStream.schema(LOG_SCHEMA).parquet(landing)))
    q = deduped.writeStream.format("parquet").option("path", f"{scratch}/dd").option("checkpointLocation", f"{scratch}/ck2").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/dd").count() == 22


def test_no_event_is_too_late_for_the_monitors(spark, scratch):
    """Rows come in an order of arrival in which some are days older than those before them."""
    arrivals = [
        [("a", "2024-05-10 12:00:00", "page_visited", "u1", "s1", "/a"), ("b", "2024-05-10 12:05:00", "page_visited", "u2", "s2", "/b")],
        [("c", "2024-05-01 08:00:00", "page_visited", "u3", "s3", "/c"), ("a", "2024-05-10 12:00:00", "page_visited", "u1", "s1", "/a")],
        [("d", "2024-05-10 11:50:00", "page_visited", "u1", "s1", "/old"), ("e", "2024-05-10 12:20:00", "session_ended", "u2", "s2", None)],
        [("f", "2024-05-10 12:06:00", "page_visited", "u2", "s2", "/late"), ("g", "2024-05-02 08:00:00", "page_visited", None, None, None)],
    ]
    for rows in arrivals:
        full = [(*r, None, "{}") for r in rows]
        _feed(spark.createDataFrame(full, LOG_SCHEMA), f"{scratch}/in")
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    ev = to_events(stream)
    deduped = monitors.dedupe_stream(ev).writeStream.format("parquet").option("path", f"{scratch}/dd")
    deduped.option("checkpointLocation", f"{scratch}/ck1").trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/dd").collect()) == list("abcdefg")

    monitors.live_sessions(ev, f"{scratch}/open", f"{scratch}/ck2", trigger={"availableNow": True}).awaitTermination()
    # s1: its latest page stays though an older one came later, and the redelivery is a visit again; s2 has
    # ended, and a late event doesn't open it again; s3 was silent for too long.
    got = [tuple(r) for r in monitors.read_live_sessions(spark, f"{scratch}/open").collect()]
    assert got == [("s1", "u1", "/a", 3, dt.datetime(2024, 5, 10, 12, 0))]
