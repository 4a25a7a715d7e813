"""Intake validation, normalisation, stamping and topic decoding, against hand cases and a
brute-force check with Python's json module over the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from siteflow.operators import intake, topic

BASE = {"event_type": "page_visited", "user_id": "u", "session_id": "s"}

# (change to the base payload or a whole body, accepted?)
CASES = [
    ({}, True),
    ({"props": None}, True),
    ({"props": {"a": [1, {"b": True}]}}, True),
    ({"user_id": ""}, True),
    ({"event_id": "x", "event_time": "y", "extra": 1}, True),
    ({"page_path": "/" + "p" * 500}, True),
    ({"page_path": None, "button_id": None}, True),
    ({"user_id": None}, False),
    ({"user_id": 5}, False),
    ({"page_path": 5}, False),
    ({"event_type": True}, False),
    ({"props": "x"}, False),
    ({"props": [1]}, False),
    ("[1]", False),
    ("{bad", False),
    ("", False),
    ('{"event_type": "a", "user_id": "u", "session_id": "s"} trailing', False),
]


def _body(change):
    if isinstance(change, str):
        return change
    return json.dumps({**BASE, **change})


def _requests(spark, bodies):
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 5, 1), b) for i, b in enumerate(bodies)],
        "request_id BIGINT, received_at TIMESTAMP, body STRING",
    )


def test_validation_cases(spark):
    bodies = [_body(c) for c, _ in CASES]
    got = {r.request_id: (r.accepted, r.reject_reason) for r in intake.validate_payloads(_requests(spark, bodies)).collect()}
    for i, (change, ok) in enumerate(CASES):
        assert got[i][0] == ok, (change, got[i])
        assert (got[i][1] is None) == ok
    checked = intake.check_payloads(_requests(spark, bodies))
    assert checked.where("accepted").count() + intake.quarantine(checked).count() == len(bodies)


def test_normalised_fields_and_defaults(spark):
    bodies = [_body({}), _body({"props": None}), _body({"props": {"a": [1, {"b": True}]}, "x": 1})]
    got = {r.request_id: r for r in intake.normalize_payloads(intake.check_payloads(_requests(spark, bodies))).collect()}
    assert got[0].page_path is None and got[0].button_id is None and got[0].props == "{}"
    assert got[1].props is None
    assert json.loads(got[2].props) == {"a": [1, {"b": True}]}


def test_stamped_ids_are_uuid4_unique_and_stable(spark):
    reqs = intake.check_payloads(_requests(spark, [_body({})] * 50))
    first = intake.accepted_events(reqs, "salt-a")
    ids = [r.event_id for r in first.collect()]
    assert len(set(ids)) == 50
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
    assert sorted(ids) == sorted(r.event_id for r in intake.accepted_events(reqs, "salt-a").collect())
    assert not set(ids) & {r.event_id for r in intake.accepted_events(reqs, "salt-b").collect()}
    receipts = intake.ingest_receipts(first).collect()
    assert {(r.status, r.message) for r in receipts} == {("queued", "Event successfully queued to web_events")}


def _py_validate(body):
    try:
        o = json.loads(body)
    except ValueError:
        return False
    if not isinstance(o, dict):
        return False
    if not all(isinstance(o.get(c), str) for c in ("event_type", "user_id", "session_id")):
        return False
    if any(c in o and o[c] is not None and not isinstance(o[c], str) for c in ("page_path", "button_id")):
        return False
    return "props" not in o or o["props"] is None or isinstance(o["props"], dict)


def _odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder")
    return path


def test_validation_agrees_with_python_json(spark, data_dir):
    folder = _odd(data_dir)
    reqs = spark.read.parquet(f"{folder}/api_requests.parquet")
    got = {r.request_id: r.accepted for r in intake.validate_payloads(reqs).collect()}
    want = pd.read_parquet(f"{folder}/api_requests.parquet").set_index("request_id")["body"].map(_py_validate)
    assert got == want.to_dict()


def _py_decode(value):
    if value is None:
        return None
    try:
        o = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(o, dict) or ("event_type" in o and not isinstance(o["event_type"], str)):
        return None
    return o


def test_decoding_agrees_with_python_json(spark, data_dir):
    folder = _odd(data_dir)
    decoded = topic.decode_topic_records(spark.read.parquet(f"{folder}/topic_records.parquet")).toPandas()
    records = pd.read_parquet(f"{folder}/topic_records.parquet")
    assert len(decoded) == len(records)
    want = {}
    for r in records.itertuples():
        o = _py_decode(r.value)
        want.setdefault((r.partition, r.offset), o)
    for r in decoded.itertuples():
        o = want[(r.partition, r.offset)]
        assert r.accepted == (o is not None)
        if o is None:
            continue
        for c in ("event_id", "event_time", "event_type", "user_id", "session_id", "page_path", "button_id"):
            v = o.get(c)
            assert getattr(r, c) == (None if v is None else v if isinstance(v, str) else json.dumps(v))
        assert (None if r.props is None else json.loads(r.props)) == o.get("props")


def test_encoded_records_round_trip(spark, golden_log):
    recs = topic.encode_topic_records(golden_log).collect()
    assert len(recs) == 22
    for r in recs:
        value = json.loads(bytes(r.value).decode("utf-8"))
        assert set(value) == {"event_id", "event_time", "event_type", "user_id", "session_id", "page_path", "button_id", "props"}
        assert value["props"] == {}
        assert bytes(r.key).decode("utf-8") == value["session_id"]


# Made-up payloads for the property test: every field takes a string, null, number, boolean,
# list or object, or is left out, plus a stray extra key.
_VALUES = [None, "", "x", "page_visited", 5, 1.5, True, [1], {"a": 1}, "Ü日本"]


def test_random_payloads_agree_with_python_json(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    fields = ["event_type", "user_id", "session_id", "page_path", "button_id", "props", "extra"]
    payload = st.dictionaries(st.sampled_from(fields), st.sampled_from(_VALUES), max_size=len(fields))
    collected = []

    @settings(max_examples=300, database=None, deadline=None)
    @given(payload)
    def gather(p):
        collected.append(json.dumps(p))

    gather()
    got = {r.request_id: r.accepted for r in intake.validate_payloads(_requests(spark, collected)).collect()}
    assert got == {i: _py_validate(b) for i, b in enumerate(collected)}


def test_exactly_one_object_without_size_limits(spark):
    """Bodies made up for the test: trailing text, repeated keys, deep nesting, long strings and integers."""
    start = '{"event_type":"t","user_id":"u","session_id":"s","props":'
    long_number = "123456789012345678901234567890123456789012345"
    cases = {
        start + '{}}{"x":1}': None,
        start + "{}} oops }": None,
        start + '{}},"w":{"b":2}': None,
        start + '{"k":1,"k":2}}': '{"k":1,"k":2}',
        start + '{"n":' + long_number + "}}": '{"n":' + long_number + "}",
        start + '{"a":' * 1100 + "1" + "}" * 1101: '{"a":' * 1100 + "1" + "}" * 1100,
    }
    rows = spark.createDataFrame([(body,) for body in cases], "body STRING")
    got = {r["body"]: r["props"] for r in intake.check_payloads(rows).collect()}
    assert got == cases
    long_text = F.concat(F.lit(start + '{"s":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}}'))
    checked = intake.check_payloads(spark.range(1).select(long_text.alias("body")))
    assert checked.select("accepted", F.length("props").alias("n")).first() == (True, 21_000_008)


def test_decoded_numbers_keep_their_digits(spark):
    """Made-up records with numbers where text belongs, and text after the object."""
    long = "123456789012345678901234567890123456789012345"
    values = [
        f'{{"event_type": "a", "event_id": 1.0, "user_id": {long}, "session_id": 1e2, "page_path": true}}',
        '{"event_type": "a"}, {}',
        '{"event_type": "a"}], [{}',
    ]
    records = spark.createDataFrame([(0, n, v.encode()) for n, v in enumerate(values)], "partition INT, offset BIGINT, value BINARY")
    got = {r.offset: r for r in topic.decode_topic_records(records).collect()}
    assert (got[0].event_id, got[0].user_id, got[0].page_path) == ("1.0", long, "true")
    assert got[0].session_id == "1e2"
    assert [got[n].accepted for n in range(3)] == [True, False, False]


@pytest.mark.parametrize("number", ["1e2", "-0.10", "1E+400", "0.12345678901234567890123", "-7", "1.0"])
def test_decoded_numbers_are_written_as_sent(spark, number):
    # Made up: numbers and quotes inside strings around the number that is looked for.
    text = f'{{"x\\\\\\" 5": {{"user_id": 3.0}}, "event_type": "a 1.50 \\" 2.5", "page_path": "2.0", "user_id":{number}, "props": {{"n": 1e2}}}}'
    assert json.loads(text)["page_path"] == "2.0"
    rows = spark.createDataFrame([(0, 1, bytearray(text.encode()))], "partition INT, offset BIGINT, value BINARY")
    got = topic.decode_topic_records(rows).first()
    assert (got.user_id, got.event_type, got.page_path) == (number, 'a 1.50 " 2.5', "2.0")
    assert json.loads(got.props) == {"n": 100.0}
