"""Hand-worked results of every metric over the small hand-made log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from siteflow.operators import metrics, reports, routing, sessions
from siteflow.sources.log import to_events

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(df, order=None):
    out = [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]
    return out


def test_routes_split_the_log(golden_log):
    routed = routing.route_events(golden_log)
    sessions_route = {r.event_id for r in routed.where("route = 'sessions'").collect()}
    assert sessions_route == {"e01", "e09", "e15", "e18"}
    assert routed.where("route = 'events'").count() == 18


def test_page_engagement(golden_log):
    got = rows(metrics.page_engagement(to_events(golden_log)), ["date", "page_path"])
    assert got == [
        (D1, "/blog", 1, 1, 1, 30, 30.0),
        (D1, "/home", 3, 2, 2, 90, 30.0),
        (D1, "/pricing", 1, 1, 1, 30, 30.0),
        (D2, "/home", 1, 1, 1, 30, 30.0),
    ]


def test_session_metrics_double_counts_users(golden_log):
    got = rows(metrics.session_metrics(to_events(golden_log)), ["date"])
    assert got == [(D1, 3, 2.0, 2.0, 4, 180.0), (D2, 1, 1.0, 1.0, 1, 180.0)]


def test_click_through_rates(golden_log):
    got = {(r.date, r.page_path, r.button_id): (r.clicks, r.views, r.ctr) for r in metrics.click_through_rates(to_events(golden_log)).collect()}
    assert got == {
        (D1, "/about", "cta"): (1, 0, 0.0),
        (D1, "/home", "cta"): (1, 3, 33.33333333333333),
        (D1, "/pricing", "buy"): (2, 1, 200.0),
        (D1, None, None): (1, 0, 0.0),
        (D2, "/home", None): (1, 1, 100.0),
    }


def test_page_dwell(golden_log):
    got = {r.event_id: r.dwell_seconds for r in sessions.page_dwell(to_events(golden_log)).collect()}
    assert got == {"e02": 10, "e05": 40, "e10": None, "e11": 20, "e19": 25, "e21": None}


def test_page_engagement_measured(golden_log):
    got = rows(sessions.page_engagement_measured(to_events(golden_log)), ["date", "page_path"])
    assert got == [
        (D1, "/blog", 1, 1, 1, 25, 25.0),
        (D1, "/home", 3, 2, 2, 30, 15.0),
        (D1, "/pricing", 1, 1, 1, 40, 40.0),
        (D2, "/home", 1, 1, 1, 0, 0.0),
    ]


def test_sessions_and_users_tables(golden_log):
    ev = to_events(golden_log)
    got = rows(sessions.sessions_table(ev), ["session_id"])
    assert got == [
        ("s1", "u1", ts("2024-01-01 10:00:00"), ts("2024-01-01 10:01:00"), 60, 2, 3),
        ("s2", "u1", ts("2024-01-01 12:00:00"), ts("2024-01-01 12:00:40"), 40, 3, 3),
        ("s3", "u3", ts("2024-01-01 23:59:40"), ts("2024-01-02 00:00:30"), 50, 2, 1),
    ]
    users = rows(sessions.users_table(ev), ["user_id"])
    assert users == [
        ("u1", ts("2024-01-01 10:00:00"), ts("2024-01-01 12:00:00"), 2),
        ("u2", ts("2024-01-01 12:00:10"), ts("2024-01-01 12:00:40"), 1),
        ("u3", ts("2024-01-01 23:59:40"), ts("2024-01-02 00:00:30"), 1),
    ]
    measured = rows(sessions.session_metrics_measured(sessions.sessions_table(ev)))
    assert measured == [(D1, 3, 7 / 3, 7 / 3, 2, 50.0)]


def test_active_users_and_status(golden_log):
    ev = to_events(golden_log)
    assert rows(sessions.active_users(ev, 1), ["date"]) == [(D1, 3), (D2, 1)]
    assert rows(sessions.active_users(ev, 7), ["date"]) == [(D1, 3), (D2, 3)]
    assert rows(sessions.session_status_counts(golden_log)) == [(1, 1)]


def test_lifecycle_audit(golden_log):
    got = rows(sessions.session_lifecycle_audit(to_events(golden_log)), ["session_id"])
    assert got == [("s1", True, True, 0, True), ("s2", False, False, 1, False), ("s3", True, False, 1, False)]


def test_breakdown_and_throughput(golden_log):
    got = [(r.event_type, r.events) for r in reports.event_type_breakdown(golden_log).collect()]
    assert got == [
        ("Button_Clicked", 1), ("Session_click", 1), ("button_clicked", 5), ("link_click", 1),
        ("page_closed", 4), ("page_visited", 7), ("session_created", 2), ("session_ended", 1),
    ]
    assert rows(reports.event_throughput(to_events(golden_log))) == [(22, 50430, 22 / 50430)]


def test_dashboard_reports(golden_log):
    ev = to_events(golden_log)
    as_of = reports.latest_day(ev)
    sm, pe, ctr = metrics.session_metrics(ev), metrics.page_engagement(ev), metrics.click_through_rates(ev)
    assert rows(reports.summary_cards(sm, pe, as_of, 7)) == [(4, 5, 180.0, 6)]
    assert rows(reports.top_pages(pe, as_of, 7, 10)) == [("/home", 4), ("/blog", 1), ("/pricing", 1)]
    assert rows(reports.top_buttons(ctr, as_of, 7, 10)) == [("buy", 2), ("cta", 2)]
    details = [(r.page_path, r.button_id, r.clicks, r.views) for r in reports.ctr_details(ctr, as_of, 7).collect()]
    assert details == [("/pricing", "buy", 2, 1), ("/about", "cta", 1, 0), ("/home", "cta", 1, 3), ("/home", None, 1, 1), (None, None, 1, 0)]
    assert [r.date for r in reports.session_trends(sm, as_of, 30).collect()] == [D1, D2]


def test_journey_mix(spark, golden_log):
    journeys = spark.createDataFrame(
        [("home_then_pricing", 0.5, 1, "/home"), ("home_then_pricing", 0.5, 2, "/pricing"), ("just_home", 0.5, 1, "/home")],
        "journey STRING, weight DOUBLE, step INT, page_path STRING",
    )
    got = {r.journey: (r.sessions, r.pct) for r in sessions.journey_mix(to_events(golden_log), journeys).collect()}
    # s1 visits /home then /pricing (the longer journey wins); s2 starts at /home; s3 starts at /blog.
    third = 1 / 3 * 100
    assert got == {"home_then_pricing": (1, third), "just_home": (1, third), "other": (1, third)}


def test_time_rule_reads_offsets_and_skips_bad_times(spark):
    raw = spark.createDataFrame(
        [
            ("a", "2024-05-03T23:30:00+02:00"), ("b", "2024-05-03T23:30:00Z"), ("c", "2024-05-03 23:30:00.5"),
            ("d", "not-a-time"), ("e", ""), ("f", None), ("g", "2024-05-03"),
        ],
        "event_id STRING, event_time STRING",
    )
    for c in ("event_type", "user_id", "session_id", "page_path", "button_id", "props"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    got = {r.event_id: (r.event_time, r.date) for r in to_events(raw).collect()}
    assert got == {
        "a": (ts("2024-05-03 21:30:00"), dt.date(2024, 5, 3)),
        "b": (ts("2024-05-03 23:30:00"), dt.date(2024, 5, 3)),
        "c": (ts("2024-05-03 23:30:00.5"), dt.date(2024, 5, 3)),
    }
