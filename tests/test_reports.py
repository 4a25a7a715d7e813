"""Reports that estimate, or that SQL states poorly, against plain Python over the same rows."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter, defaultdict

from siteflow.operators.reports import late_arrivals
from siteflow.plans import jobs
from siteflow.plans.tables import events, load, log_rows
from tests.plain import event_time, folders


def test_top_search_terms(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = Counter()
    for row in log_rows(spark, folder).where("event_type = 'search_performed'").collect():
        try:
            q = json.loads(row.props).get("q")
        except (TypeError, ValueError, AttributeError):
            continue
        if isinstance(q, str):
            counts[unicodedata.normalize("NFKC", q.strip()).casefold()] += 1
    counts.pop("", None)
    expected = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    assert expected
    assert [tuple(r) for r in jobs.top_search_terms(spark, folder).collect()] == expected


def test_approximate_daily_users_are_close(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    users, rows = defaultdict(set), Counter()
    for r in events(spark, folder).select("date", "user_id").collect():
        rows[r.date] += 1
        users[r.date] |= {r.user_id} - {None}
    got = {r.date: r for r in jobs.approx_daily_unique_users(spark, folder).collect()}
    assert {d: r.exact_rows for d, r in got.items()} == rows
    assert all(abs(r.approx_users - len(users[d])) <= max(1, 0.05 * len(users[d])) for d, r in got.items())


def test_late_arrivals(spark, data_dir):
    for folder in folders(data_dir):
        computed = {}
        for r in load(spark, folder, "stored_session_metrics").where("created_at IS NOT NULL").collect():
            computed[r.date] = min(r.created_at, computed.get(r.date, r.created_at))
        arrived = {(r.partition, r.offset): r.timestamp for r in load(spark, folder, "topic_records").collect()}
        records = {(r.partition, r.offset): r for r in jobs.decode_topic_records(spark, folder).collect() if r.accepted}
        total, late = Counter(), Counter()
        for place, record in records.items():
            time = event_time(record.event_time)
            if time is not None:
                total[time.date()] += 1
                late[time.date()] += time.date() in computed and arrived[place] > computed[time.date()]
        want = {(d, computed.get(d), n, late[d], late[d] / n * 100) for d, n in total.items()}
        assert {tuple(r) for r in jobs.late_arrival_report(spark, folder).collect()} == want


def test_events_are_late_after_the_first_computation(spark):
    received = spark.sql(
        "SELECT timestamp'2024-05-01 23:59:59Z' AS event_time, timestamp'2024-05-02 03:00:00Z' + make_interval(0,0,0,0,0,0,id) AS arrived_at "
        "FROM range(4) UNION ALL SELECT timestamp'2024-05-02 10:00:00Z', timestamp'2025-01-01 00:00:00Z'"
    )
    metrics = spark.sql(
        "SELECT date'2024-05-01' AS date, timestamp'2024-05-02 03:00:01Z' + make_interval(0,0,0,0,id) AS created_at FROM range(3) "
        "UNION ALL SELECT date'2024-05-01', NULL"
    )
    got = {r.date.day: (r.events, r.late_events, r.late_pct) for r in late_arrivals(received, metrics).collect()}
    assert got == {1: (4, 2, 50.0), 2: (1, 0, 0.0)}
