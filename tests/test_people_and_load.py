"""Linked users, open sessions and the property catalogue equal plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from siteflow.operators.capacity import peak_open_sessions
from siteflow.operators.people import link_users
from siteflow.operators.properties import props_catalog
from siteflow.plans.tables import log_rows
from siteflow.schema import LOG_SCHEMA
from siteflow.sources.log import to_events
from tests.plain import event_time, folders

DEEP = '{"a": {"b/c": {"~": [1, {"x": 2}]}, "n": null}, "k": 1, "k": "last", "t": true, "f": 1.5}'

# Made-up events: a chain of users, sessions that touch at one instant or stay open over days, nested properties.
MADE_UP = [
    ("1", "2024-05-01T10:00:00Z", "page_visited", "d", "s1", "/", None, DEEP),
    ("2", "2024-05-01T11:00:00Z", "page_visited", "c", "s1", "/", None, DEEP),
    ("3", "2024-05-01T11:00:00Z", "scroll", "c", "s2", "/", None, '{"k": {}}'),
    ("4", "2024-05-04T00:00:00Z", "scroll", "b", "s2", "/", None, "[1]"),
    ("5", "2024-05-02T23:59:59Z", None, "b", "s3", "/", None, '{"k": 12345678901234567890123}'),
    ("6", "2024-05-03T00:00:00Z", None, "a", "s3", "/", None, None),
    ("7", None, "scroll", "z", "", "/", None, '{"k": {}}'),
    ("8", "2024-05-04T00:00:00Z", "scroll", "y", "", "/", None, "not json"),
    ("9", "2024-05-02T12:00:00Z", "scroll", "", "s4", "/", None, "{}"),
    ("9", "2024-05-02T12:00:00Z", "scroll", None, None, "/", None, "{}"),
]


@pytest.fixture(params=["given", "odd", "made up"])
def log(request, spark, data_dir):
    if request.param == "made up":
        return spark.createDataFrame(MADE_UP, LOG_SCHEMA)
    return log_rows(spark, folders(data_dir)[0 if request.param == "given" else -1])


def test_users_of_one_person(log):
    users = {r.user_id for r in log.collect() if r.user_id}
    sessions = defaultdict(set)
    for r in log.collect():
        if r.user_id and r.session_id:
            sessions[r.session_id].add(r.user_id)
    person = {u: {u} for u in users}
    for found in sessions.values():
        merged = set().union(*[person[u] for u in found])
        person.update(dict.fromkeys(merged, merged))
    want = {u: (min(p), len(p)) for u, p in person.items()}
    got = link_users(log).collect()
    assert len(got) == len(want) and {r[0]: (r[1], r[2]) for r in got} == want


def test_most_sessions_open_at_once(log):
    times = defaultdict(list)
    for r in log.collect():
        if event_time(r.event_time) and r.session_id is not None:
            times[r.session_id].append(event_time(r.event_time))
    spans = [(min(t), max(t)) for t in times.values()]
    want = {}
    for day in {t.date() for found in times.values() for t in found}:
        midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        today = [(a, b) for a, b in spans if a < midnight + dt.timedelta(days=1) and b >= midnight]
        # Numbers only rise at a start, or are there at midnight.
        counts = {at: sum(a <= at <= b for a, b in today) for at in {max(a, midnight) for a, _ in today} | {midnight}}
        peak = max(counts.values())
        want[day] = (len(today), peak, min(at for at, n in counts.items() if n == peak).replace(tzinfo=None))
    assert {r[0]: (r[1], r[2], r[3]) for r in utc(peak_open_sessions(to_events(log)))} == want


def utc(df):
    """Rows with instants as naive UTC times, whatever the machine's time zone."""
    texts = [f"CAST({c} AS STRING) AS {c}" if t == "timestamp" else c for c, t in df.dtypes]
    rows = df.selectExpr(*texts).collect()
    times = [n for n, (_, t) in enumerate(df.dtypes) if t == "timestamp"]
    return [tuple(dt.datetime.fromisoformat(v) if n in times and v else v for n, v in enumerate(r)) for r in rows]


def properties(value: dict, path: str = ""):
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    for key, v in value.items():
        at = path + "/" + key.replace("~", "~0").replace("/", "~1")
        yield at, names[type(v)]
        if isinstance(v, dict):
            yield from properties(v, at)


def test_properties_of_each_type(log):
    rows, found, times = Counter(), Counter(), defaultdict(list)
    for r in log.collect():
        rows[r.event_type] += 1
        try:
            props = json.loads(r.props or "null")
        except ValueError:
            continue
        for at, kind in properties(props) if isinstance(props, dict) else []:
            key = r.event_type, at, kind
            found[key] += 1
            if event_time(r.event_time):
                times[key].append(event_time(r.event_time).replace(tzinfo=None))
    want = {k: (n, n / rows[k[0]] * 100, min(times[k], default=None), max(times[k], default=None)) for k, n in found.items()}
    got = {r[:3]: r[3:] for r in utc(props_catalog(log))}
    assert got.keys() == want.keys()
    for key, (n, pct, first, last) in want.items():
        assert got[key] == (n, pytest.approx(pct), first, last)
