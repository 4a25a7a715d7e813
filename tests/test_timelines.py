"""Session timelines equal a plain pass over each session, and lookups read only part of the stored table."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from siteflow.operators.timelines import session_timelines
from siteflow.plans.tables import log_rows
from siteflow.schema import LOG_SCHEMA
from siteflow.sources.timelines import find_timelines, write_timelines
from tests.plain import event_time, folders, last, many_ranges


def plain_timelines(rows) -> Counter:
    sessions = defaultdict(list)
    for r in {tuple(r) for r in rows}:
        event_id, time, event_type, user, session, page, button, _ = r
        if event_time(time) is not None and session is not None:
            sessions[session].append((event_time(time), event_id, event_type, user, page, button))
    out = Counter()
    for session, events in sessions.items():
        events.sort(key=lambda e: (e[0], *map(last, e[1:])))
        current, previous = None, None
        for position, (time, event_id, event_type, user, page, button) in enumerate(events, 1):
            current = page if event_type == "page_visited" and page is not None else current
            passed = None if previous is None else (time - previous) // dt.timedelta(seconds=1)
            out[session, position, events[0][0], event_id, time, event_type, user, page, button, current, passed] += 1
            previous = time
    return out


def found(timelines) -> Counter:
    utc = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    return Counter(tuple(map(utc, r)) for r in timelines.collect())


@pytest.mark.usefixtures("many_ranges")
def test_timelines_of_given_logs(spark, data_dir):
    for folder in folders(data_dir):
        log = log_rows(spark, folder)
        assert found(session_timelines(log)) == plain_timelines(log.collect())


@pytest.mark.usefixtures("many_ranges")
def test_one_session_over_many_ranges(spark):
    """A made-up session of 3,000 events, most of them without a page, with repeats and equal times."""
    rows = []
    for n in range(3000):
        visit = n % 700 == 5
        time = f"2024-05-01T00:{n // 60 % 60:02}:{n // 2 % 60:02}Z"
        rows.append((f"e{n}", time, "page_visited" if visit else "scroll", "u", "long", f"/{n}" if visit else None, None, "{}"))
    rows += rows[::10] + [("x", "2024-05-01 00:00:00", "page_visited", None, "short", "/a", None, None)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    assert found(session_timelines(log)) == plain_timelines(rows)


def test_lookups_read_part_of_the_table(spark, data_dir, scratch):
    log = log_rows(spark, folders(data_dir)[0])
    path = f"{scratch}/timelines"
    write_timelines(session_timelines(log), path)
    rows = find_timelines(spark, path)
    everything, files = found(rows), set(rows.inputFiles())
    assert everything == plain_timelines(log.collect())
    session = min(r[0] for r in everything)
    start, end = dt.datetime(2024, 5, 7, tzinfo=dt.timezone.utc), dt.datetime(2024, 5, 9, tzinfo=dt.timezone.utc)
    for wanted, keep in [
        ({"session_id": session}, lambda r: r[0] == session),
        ({"event_type": "page_closed"}, lambda r: r[5] == "page_closed"),
        ({"event_type": "video_play"}, lambda r: r[5] == "video_play"),
        ({"started_from": start, "started_before": end}, lambda r: start <= r[2] < end),
    ]:
        result = find_timelines(spark, path, **wanted)
        assert found(result) == Counter({r: n for r, n in everything.items() if keep(r)})
        scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.selectedPartitions().totalNumberOfFiles() < len(files)
