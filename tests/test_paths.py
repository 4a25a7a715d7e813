"""Frequent page sequences equal plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from siteflow.operators.paths import frequent_paths
from siteflow.plans.tables import load, log_rows
from siteflow.sources.log import to_events
from tests.plain import event_time, folders, last, many_ranges


@pytest.mark.parametrize("which", [0, -1])
@pytest.mark.parametrize("least_pct", [1, 5])
def test_sequences_of_many_sessions(spark, data_dir, many_ranges, which, least_pct):
    folder = folders(data_dir)[which]
    log, journeys = log_rows(spark, folder), load(spark, folder, "journeys")
    visits = defaultdict(set)
    for r in log.collect():
        if event_time(r.event_time) and r.event_type == "page_visited" and None not in (r.session_id, r.page_path):
            visits[r.session_id].add((event_time(r.event_time), r.event_id, r.page_path))
    counts = Counter()
    for found in visits.values():
        path = [v[2] for v in sorted(found, key=lambda v: (v[0], last(v[1]), v[2]))]
        counts.update({tuple(path[a:b]) for a in range(len(path)) for b in range(a + 2, min(len(path), a + 30) + 1)})
    steps = defaultdict(list)
    for r in sorted(journeys.collect(), key=lambda r: r.step):
        steps[r.journey].append(r.page_path)
    known = {tuple(pages): name for name, pages in sorted(steps.items(), reverse=True)}
    want = {p: (n, n / len(visits) * 100, known.get(p)) for p, n in counts.items() if n >= 2 and 100 * n >= least_pct * len(visits)}
    got = frequent_paths(to_events(log), journeys, least_pct).collect()
    assert want and {tuple(r.pages): (r.sessions, r.pct, r.journey) for r in got} == want
    assert len(got) == len(want)
