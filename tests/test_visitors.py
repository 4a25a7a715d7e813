"""Entry and exit pages and user cohorts equal plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from siteflow.operators.visitors import entry_exit_pages, user_retention
from siteflow.plans.tables import log_rows
from siteflow.schema import LOG_SCHEMA
from siteflow.sources.log import to_events
from tests.plain import event_time, folders, last

# Made-up visits: a bounce that was received twice, equal times and null ids.
ODD = [
    ("a", "2024-05-05T23:00:00Z", "page_visited", "", "s1", "/home", None, None),
    ("a", "2024-05-05T23:00:00+00:00", "page_visited", "", "s1", "/home", None, "{}"),
    (None, "2024-05-06T10:00:00Z", "page_visited", "u", "s2", "/b", None, None),
    (None, "2024-05-06T10:00:00Z", "page_visited", "u", "s2", "/a", None, None),
    ("z", "2024-05-06T10:00:00Z", "page_visited", None, "s2", "/home", None, None),
    ("y", "2024-05-20T10:00:00Z", "scroll", "u", None, None, None, None),
    ("x", "2024-05-30T10:00:00Z", "scroll", "", "s1", None, None, None),
]


@pytest.fixture(params=["given", "odd", "made up"])
def log(request, spark, data_dir):
    if request.param == "made up":
        return spark.createDataFrame(ODD, LOG_SCHEMA)
    return log_rows(spark, folders(data_dir)[0 if request.param == "given" else -1])


def test_entry_and_exit_pages(log):
    visits = defaultdict(set)
    for r in log.collect():
        if event_time(r.event_time) and r.event_type == "page_visited" and None not in (r.session_id, r.page_path):
            visits[r.session_id].add((event_time(r.event_time), r.event_id, r.page_path))
    views, entries, exits, bounces = Counter(), Counter(), Counter(), Counter()
    for found in visits.values():
        ordered = sorted(found, key=lambda v: (v[0], last(v[1]), v[2]))
        views.update(v[2] for v in ordered)
        entries[ordered[0][2]] += 1
        exits[ordered[-1][2]] += 1
        bounces[ordered[0][2]] += len(ordered) == 1
    want = {
        p: (n, entries[p], exits[p], bounces[p], bounces[p] / entries[p] * 100 if entries[p] else 0, exits[p] / n * 100)
        for p, n in views.items()
    }
    got = {r[0]: tuple(r[1:]) for r in entry_exit_pages(to_events(log)).collect()}
    assert got == want
    assert sum(r[1] for r in got.values()) == sum(r[2] for r in got.values()) == len(visits)


def test_user_retention(log):
    weeks = defaultdict(set)
    for r in log.collect():
        if event_time(r.event_time) and r.user_id is not None:
            day = event_time(r.event_time).date()
            weeks[r.user_id].add(day - dt.timedelta(days=day.weekday()))
    users, active = Counter(min(w) for w in weeks.values()), Counter()
    for found in weeks.values():
        active.update((min(found), (week - min(found)).days // 7) for week in found)
    want = {key: (users[key[0]], n, n / users[key[0]] * 100) for key, n in active.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in user_retention(to_events(log)).collect()} == want
