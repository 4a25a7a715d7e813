"""Erased users leave no row behind; repeated posts of one event count once."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from siteflow.operators.erasure import without_users_in_json
from siteflow.operators.intake import check_payloads
from siteflow.operators.retries import merge_retries
from siteflow.plans.erasure import erase_users
from siteflow.plans.tables import load
from siteflow.sources.workspace import new_work_dir
from tests.plain import folders, many_ranges

USER = "user_uptime_probe"
MESSAGES = {"topic_records": "value", "api_requests": "body"}


def belongs(message: bytes | str | None) -> bool:
    data = message.encode() if isinstance(message, str) else bytes(message or b"")
    try:
        found = json.loads(data.decode())
    except ValueError:
        found = None
    return found.get("user_id") == USER if isinstance(found, dict) else USER.encode() in data


@pytest.mark.parametrize("which", [0, -1])
def test_no_table_keeps_an_erased_user(spark, data_dir, which):
    names = ["event_log", "topic_records", "api_requests", "stored_users", "stored_sessions"]
    tables = {name: load(spark, folders(data_dir)[which], name) for name in names}
    target = new_work_dir(spark, "erased")
    got = {r[0]: (r[1], r[2]) for r in erase_users(spark, tables, MESSAGES, [USER], target).collect()}
    for name, rows in tables.items():
        gone = [belongs(r[MESSAGES[name]]) if name in MESSAGES else r["user_id"] == USER for r in rows.collect()]
        assert got[name] == (sum(gone), len(gone) - sum(gone))
    assert got["event_log"][0] and got["topic_records"][0]
    written = {name: spark.read.parquet(f"{target}/{name}") for name in names}
    again = erase_users(spark, written, MESSAGES, [USER], new_work_dir(spark, "erased")).collect()
    assert {r[0]: (r[1], r[2]) for r in again} == {name: (0, kept) for name, (_, kept) in got.items()}


def test_ids_hidden_in_messages(spark):
    # Made-up messages: an escaped id, another user's text about the id, broken JSON and bytes that are no text.
    bodies = {
        b'{"user_id": "\\u0075ser_uptime_probe"}': True,
        b'{"user_id": "other", "page": "user_uptime_probe"}': False,
        b'{"props": {"user_id": "user_uptime_probe"}}': False,
        b'{"user_id": "user_uptime_probe"': True,
        b'["user_uptime_probe"]': True,
        b'\xff user_uptime_probe': True,
        b'\xff \\ other': False,
        b"": False,
    }
    rows = spark.createDataFrame([(bytearray(b),) for b in [*bodies]] + [(None,)], "value BINARY")
    kept = {None if r[0] is None else bytes(r[0]) for r in without_users_in_json(rows, "value", [USER]).collect()}
    assert kept == {b for b, erased in bodies.items() if not erased} | {None}


def attempts(rows) -> dict:
    """Number of attempts and first time by the request that began each event."""
    bodies = defaultdict(list)
    for r in rows:
        if r.accepted:
            bodies[r.body].append((r.received_at, r.request_id))
    found = {}
    for posts in bodies.values():
        last, first = None, None
        for at, request in sorted(posts):
            if first is None or at - last > timedelta(seconds=6) or found[first][0] == 3:
                first = request
                found[first] = (0, at)
            found[first], last = (found[first][0] + 1, found[first][1]), at
    return found


def test_retries_of_given_requests(spark, data_dir):
    checked = check_payloads(load(spark, folders(data_dir)[0], "api_requests"))
    want = attempts(checked.collect())
    got = merge_retries(checked).collect()
    assert {r.request_id: (r.attempts, r.event_time) for r in got} == want
    assert sum(r.attempts for r in got) == checked.where("accepted").count()


def test_retries_of_one_body_in_many_tasks(spark, many_ranges):
    """Made-up posts: one body makes up most rows, with pauses around the limit."""
    start, posts = datetime(2024, 5, 1), []
    at = start
    for n in range(3000):
        at += timedelta(seconds=(1, 6, 6.001, 2, 5, 30, 1)[n * n % 7])
        posts.append((n, at, '{"event_type": "a", "user_id": "u", "session_id": "s"}' if n % 9 else f'{{"event_type": "b{n % 2}", "user_id": "", "session_id": ""}}'))
    checked = check_payloads(spark.createDataFrame(posts, "request_id BIGINT, received_at TIMESTAMP, body STRING"))
    got = merge_retries(checked).collect()
    assert {r.request_id: (r.attempts, r.event_time) for r in got} == attempts(checked.collect())
    assert sum(r.attempts for r in got) == len(posts)
