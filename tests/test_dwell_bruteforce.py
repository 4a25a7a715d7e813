"""Measured time on page equals a direct sort-and-scan over made-up random visits and closes."""

from __future__ import annotations

import datetime as dt
import random

from siteflow.operators.sessions import page_dwell
from siteflow.schema import LOG_SCHEMA
from siteflow.sources.log import to_events


def _random_log(seed: int, n: int = 400):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 5, 1, 23, 50)
    rows = []
    for i in range(n):
        if rows and rnd.random() < 0.05:
            rows.append(rnd.choice(rows))  # an exact redelivery
            continue
        # Few sessions and pages, seconds to hours apart; null-id rows get their own microsecond so
        # no two rows tie on (time, id) with different content.
        t = start + dt.timedelta(seconds=rnd.choice([0, 1, 30, 59, 61, 3600]) * rnd.randint(0, 40))
        event_id = f"e{i:04d}" if rnd.random() < 0.9 else None
        if event_id is None:
            t += dt.timedelta(microseconds=i + 1)
        rows.append((
            event_id,
            t.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00"),
            rnd.choice(["page_visited", "page_closed", "page_closed", "button_clicked", "session_created"]),
            rnd.choice(["u1", "u2", None]),
            rnd.choice(["s1", "s2", None]),
            rnd.choice(["/a", "/b"]),
            None,
            "{}",
        ))
    return rows


def _expected(rows):
    page = [r for r in rows if r[2] in ("page_visited", "page_closed") and r[5] is not None]
    groups = {}
    for r in page:
        groups.setdefault((r[4], r[5]), []).append(r)
    out = []
    for items in groups.values():
        items.sort(key=lambda r: (r[1], r[0] is None, r[0] or ""))
        for i, r in enumerate(items):
            if r[2] != "page_visited":
                continue
            nxt = items[i + 1] if i + 1 < len(items) else None
            dwell = None
            if nxt is not None and nxt[2] == "page_closed":
                gap = dt.datetime.fromisoformat(nxt[1]) - dt.datetime.fromisoformat(r[1])
                dwell = gap.days * 86400 + gap.seconds
            out.append((r[0], r[4], r[5], r[1], dwell))
    return out


def _key(row):
    return [(v is None, str(v)) for v in row]


def test_dwell_matches_direct_scan(spark):
    for seed in range(3):
        rows = _random_log(seed)
        got = page_dwell(to_events(spark.createDataFrame(rows, LOG_SCHEMA))).collect()
        got = [
            (r.event_id, r.session_id, r.page_path, r.visited_at.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00"), r.dwell_seconds)
            for r in got
        ]
        assert sorted(got, key=_key) == sorted(_expected(rows), key=_key)
