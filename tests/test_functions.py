"""Small expressions and helpers: time text, props access, ids, shares, counts, unions, conforming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from siteflow.functions import iso_utc, prop, seconds_between, utc_date
from siteflow.operators.reports import row_counts, share_of_total
from siteflow.operators.tables import conform_table
from siteflow.schema import PAGE_ENGAGEMENT_SCHEMA
from siteflow.sources.log import union_logs


def test_iso_utc_and_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 3, 23, 59, 59, 500000), dt.datetime(2024, 5, 4, 0, 0, 1))], "a TIMESTAMP, b TIMESTAMP")
    row = df.select(iso_utc("a").alias("s"), seconds_between("a", "b").alias("d"), utc_date("a").alias("day")).first()
    assert row.s == "2024-05-03T23:59:59.500000+00:00"
    assert row.d == 1 and row.day == dt.date(2024, 5, 3)


def test_prop_reads_typed_values(spark):
    df = spark.createDataFrame([('{"q": " Fern ", "n": 3, "o": {"k": [1, 2]}}',), ("not json",), (None,)], "props STRING")
    rows = df.select(prop("props", "$.q").alias("q"), prop("props", "$.n", "int").alias("n"), prop("props", "$.o.k[1]", "int").alias("k")).collect()
    assert tuple(rows[0]) == (" Fern ", 3, 2)
    assert tuple(rows[1]) == (None, None, None) and tuple(rows[2]) == (None, None, None)


def test_share_and_row_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k STRING, n BIGINT")
    assert {r.k: r.pct for r in share_of_total(df, "n").collect()} == {"a": 25.0, "b": 75.0}
    empty = df.where("n > 10")
    assert share_of_total(empty, "n").count() == 0
    assert sorted(tuple(r) for r in row_counts({"all": df, "none": empty}).collect()) == [("all", 2), ("none", 0)]


def test_union_logs_merges_by_name(spark):
    a = spark.createDataFrame([("e1", "x")], "event_id STRING, event_type STRING")
    b = spark.createDataFrame([("y", "e2", "extra")], "event_type STRING, event_id STRING, note STRING")
    rows = sorted(tuple(r) for r in union_logs(a, b, a).collect())
    assert rows == [("e1", "x", None), ("e1", "x", None), ("e2", "y", "extra")]


def test_conform_table_fills_layout(spark):
    fresh = spark.createDataFrame([(dt.date(2024, 5, 1), "/a", 3, None)], "date DATE, page_path STRING, total_visits BIGINT, unique_users BIGINT")
    now = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    out = conform_table(fresh, PAGE_ENGAGEMENT_SCHEMA, ["date", "page_path"], now)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in PAGE_ENGAGEMENT_SCHEMA]
    row = out.first()
    assert (row.total_visits, row.unique_users, row.unique_sessions, row.total_time_seconds) == (3, 0, 0, 0)
    assert row.created_at == row.updated_at == dt.datetime(2024, 6, 1)
    assert isinstance(row.id, int)
