"""The journey funnel equals a direct in-order scan of each session's visits."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from siteflow.operators.sessions import daily_session_funnel, session_funnel
from siteflow.plans.tables import events, load, log_rows
from siteflow.schema import LOG_SCHEMA
from siteflow.sources.log import to_events
from tests.plain import event_time, folders, last


def _expected(visits_by_session, journeys):
    out = {}
    for name, pages in journeys.items():
        reached = [0] * len(pages)
        for visits in visits_by_session.values():
            pos, k = 0, 0
            while k < len(pages):
                try:
                    pos = visits.index(pages[k], pos) + 1
                except ValueError:
                    break
                reached[k] += 1
                k += 1
        for i, n in enumerate(reached):
            out[(name, i + 1)] = n
    return out


def test_funnel_matches_direct_scan(spark, data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, name)
        if not os.path.isdir(folder):
            folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
        ev = events(spark, folder)
        journeys_df = load(spark, folder, "journeys")
        got = {(r.journey, r.step): r.sessions for r in session_funnel(ev, journeys_df).collect()}
        rows = (
            ev.where("event_type = 'page_visited' AND page_path IS NOT NULL AND session_id IS NOT NULL")
            .select("session_id", "page_path", "event_time", "event_id")
            .collect()
        )
        rows.sort(key=lambda r: (r.session_id, r.event_time, r.event_id is None, r.event_id or ""))
        visits = {}
        for r in rows:
            visits.setdefault(r.session_id, []).append(r.page_path)
        journeys = {}
        for r in sorted(journeys_df.dropDuplicates(["journey", "step"]).collect(), key=lambda r: r.step):
            journeys.setdefault(r.journey, []).append(r.page_path)
        assert got == _expected(visits, journeys)


# A made-up session that starts before midnight and first visits a page after it, one that repeats its only
# visit, and one without visits.
MIDNIGHT = [
    ("a", "2024-05-01T23:59:00Z", "session_created", "u", "s1", None, None, None),
    ("c", "2024-05-02T00:01:00Z", "page_visited", "u", "s1", "/two", None, None),
    ("c", "2024-05-02T00:01:00Z", "page_visited", "u", "s1", "/one", None, None),
    ("d", "2024-05-02T09:00:00Z", "page_visited", "u", "s2", "/one", None, None),
    ("d", "2024-05-02T09:00:00+00:00", "page_visited", "u", "s2", "/one", None, None),
    ("e", "2024-05-03T09:00:00Z", "scroll", "u", "s3", None, None, None),
]


@pytest.mark.parametrize("kind", ["given", "odd", "made up"])
def test_daily_funnel(spark, data_dir, kind):
    if kind == "made up":
        log = spark.createDataFrame(MIDNIGHT, LOG_SCHEMA)
        steps = spark.createDataFrame([("j", 1, "/one"), ("j", 2, "/two"), ("k", 1, "/one"), ("k", 2, "/one")], "journey STRING, step INT, page_path STRING")
    else:
        folder = folders(data_dir)[0 if kind == "given" else -1]
        log, steps = log_rows(spark, folder), load(spark, folder, "journeys")
    sessions, visits = {}, {}
    for r in log.collect():
        time = event_time(r.event_time)
        if time is not None and r.session_id is not None:
            sessions[r.session_id] = min(time, sessions.get(r.session_id, time))
            if r.event_type == "page_visited" and r.page_path is not None:
                visits.setdefault(r.session_id, set()).add((time, r.event_id, r.page_path))
    pages = {}
    for r in sorted({tuple(r) for r in steps.select("journey", "step", "page_path").collect()}, key=lambda r: r[1]):
        pages.setdefault(r[0], []).append(r[2])
    reached = Counter()
    for session, start in sessions.items():
        path = [v[2] for v in sorted(visits.get(session, ()), key=lambda v: (v[0], last(v[1]), v[2]))]
        for journey, wanted in pages.items():
            left, step = iter(path), 0
            while step < len(wanted) and wanted[step] in left:
                step += 1
                reached[start.date(), journey, step] += 1
    want = {}
    for day in {start.date() for start in sessions.values()}:
        for journey, wanted in pages.items():
            for step in range(1, len(wanted) + 1):
                n, first, before = (reached[day, journey, s] for s in (step, 1, step - 1))
                lost = (before - n) / before * 100 if before and step > 1 else 0
                want[day, journey, step] = (n, n / first * 100 if first else 0, lost)
    assert {tuple(r[:3]): tuple(r[3:]) for r in daily_session_funnel(to_events(log), steps).collect()} == want


def test_daily_funnel_without_journeys(spark):
    steps = spark.createDataFrame([], "journey STRING, step INT, page_path STRING")
    assert daily_session_funnel(to_events(spark.createDataFrame(MIDNIGHT, LOG_SCHEMA)), steps).count() == 0
