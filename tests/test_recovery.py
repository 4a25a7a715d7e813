"""Auditing stored tables against the log, and rebuilding a lost log from its topic."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from siteflow.operators.audit import compare_tables, count_by_status
from siteflow.operators.metrics import click_through_rates, page_engagement, session_metrics
from siteflow.operators.tables import repeated_ids
from siteflow.plans import jobs
from siteflow.plans.rebuild import rebuild_from_topic
from siteflow.plans.tables import load, log_rows
from siteflow.schema import LOG_COLUMNS, LOG_SCHEMA
from siteflow.sources.log import read_log, to_events, write_log
from tests.plain import folders

NOW = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def test_compared_rows_have_one_status_each(spark):
    """Made-up rows: null keys, a key stored three times, tiny and real differences, a null measure."""
    fresh = [("d1", None, 5, 1.0), ("d1", "a", 7, 2.0), ("d1", "b", 1, 0.0), ("d2", "a", 1, 1.0), ("d3", None, 1, 1.0)]
    stored = [
        (1, "d1", None, 5, 1.0 + 1e-12), (2, "d1", None, 5, 1.001), (3, "d1", None, None, 1.0), (4, "d1", "a", 7, 2.0),
        (5, "d1", "b", 1, 0.0), (6, "d1", "c", 1, 0.0), (7, "d2", None, 1, 1.0),
    ]
    compared = compare_tables(
        spark.createDataFrame(stored, "id INT, date STRING, page STRING, n INT, rate DOUBLE"),
        spark.createDataFrame(fresh, "date STRING, page STRING, n BIGINT, rate DOUBLE"),
        ["date", "page"],
    )
    got = {tuple(r) for r in count_by_status(compared, ["date"]).collect()}
    assert got == {("d1", 3, 2, 1, 0), ("d2", 0, 0, 1, 1), ("d3", 0, 0, 0, 1)}
    assert compared.where("status = 'missing'").count() == 2


def test_audit_of_given_tables(spark, data_dir):
    for folder in folders(data_dir):
        ev = to_events(log_rows(spark, folder))
        want = {}
        for name, table, fresh, keys in [
            ("page_engagement", "stored_page_engagement", page_engagement(ev), ["date", "page_path"]),
            ("session_metrics", "stored_session_metrics", session_metrics(ev), ["date"]),
            ("click_through_rates", "stored_click_rates", click_through_rates(ev), ["date", "page_path", "button_id"]),
        ]:
            new = {tuple(r[k] for k in keys): r.asDict() for r in fresh.collect()}
            stored = load(spark, folder, table).collect()
            measures = [c for c in fresh.columns if c in stored[0].asDict() and c not in keys]
            same = lambda a, b: a is not None and abs(a - b) <= 1e-9 * max(abs(a), abs(b))
            for r in stored:
                counts, row = want.setdefault((name, r["date"]), [0] * 4), new.get(tuple(r[k] for k in keys))
                counts[2 if row is None else 0 if all(same(r[m], row[m]) for m in measures) else 1] += 1
            for key in set(new) - {tuple(r[k] for k in keys) for r in stored}:
                want.setdefault((name, key[0]), [0] * 4)[3] += 1
        assert {(r[0], r[1]): list(r[2:]) for r in jobs.audit_stored_metrics(spark, folder).collect()} == want


def test_rebuilt_log_does_not_depend_on_order_or_repeats(spark, data_dir, scratch):
    folder = folders(data_dir)[0]
    records = load(spark, folder, "topic_records")
    shuffled = records.union(records.where("offset % 3 = 0")).orderBy(F.xxhash64("offset", "value")).repartition(5)
    totals, logs, tables = [], [], []
    for n, received in enumerate([records, shuffled]):
        path = f"{scratch}/{n}"
        totals.append({r["date"]: tuple(r) for r in rebuild_from_topic(spark, received, path, NOW).collect()})
        logs.append(Counter(tuple(r) for r in read_log(spark, f"{path}/log").collect()))
        names = ["page_engagement", "session_metrics", "click_through_rates", "rejected"]
        tables.append([Counter(map(str, spark.read.parquet(f"{path}/{name}").collect())) for name in names])
    assert totals[0] == totals[1] and logs[0] == logs[1] and tables[0] == tables[1]

    decoded = {(r.partition, r.offset): r for r in jobs.decode_topic_records(spark, folder).collect()}
    accepted = [r for r in decoded.values() if r.accepted]
    assert sum(logs[0].values()) == len(accepted) and sum(tables[0][3].values()) == len(decoded) - len(accepted)
    log = spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in accepted], LOG_SCHEMA)
    ev = to_events(log)
    want = {r["date"]: [r["date"], r["count"], 0, 0, 0] for r in ev.groupBy("date").count().collect()}
    for place, fresh, column in [
        (2, page_engagement(ev), "total_visits"), (3, session_metrics(ev), "total_sessions"), (4, click_through_rates(ev), "clicks")
    ]:
        for r in fresh.collect():
            want[r["date"]][place] += r[column]
    assert totals[0] == {day: tuple(row) for day, row in want.items()}


def test_log_keeps_props_with_line_ends(spark, scratch):
    """Made-up props with line ends between and after their parts, which would end a log line."""
    props = ['{"a":\n1}', '{"a": 1}\n', '\r\n{"b":"x\\ny"}\r', "{}"]
    rows = [(f"e{n}", "2024-05-01T10:00:00Z", "scroll", "u", "s", None, None, p) for n, p in enumerate(props)]
    write_log(spark.createDataFrame(rows, LOG_SCHEMA), f"{scratch}/log")
    got = {r.event_id: r.props for r in read_log(spark, f"{scratch}/log").collect()}
    assert got == {"e0": '{"a": 1}', "e1": '{"a": 1}', "e2": '{"b":"x\\ny"}', "e3": "{}"}


def test_repeated_ids_leave_one_row_of_each(spark, data_dir):
    for folder in folders(data_dir):
        log = log_rows(spark, folder)
        rows = Counter(tuple(r) for r in log.where("event_id IS NOT NULL").collect())
        beyond = Counter({tuple(r[c] for c in LOG_COLUMNS): r["copies"] for r in repeated_ids(log).collect()})
        left = rows - beyond
        assert rows == left + beyond
        assert sorted(r[0] for r in left.elements()) == sorted({r[0] for r in rows})
