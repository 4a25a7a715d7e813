"""Shared fixtures: one local Spark session, the test-data folder, and a small hand-made log."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from siteflow.schema import LOG_SCHEMA


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="siteflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("siteflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", folder)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-")


# A small hand-made log covering the tricky cases: a well-formed session, two users sharing a
# session, a never-closed visit, mixed-case and custom types, a click without page or button,
# and a session crossing midnight. Times are UTC.
GOLDEN = [
    ("e01", "2024-01-01 10:00:00", "session_created", "u1", "s1", None, None),
    ("e02", "2024-01-01 10:00:01", "page_visited", "u1", "s1", "/home", None),
    ("e03", "2024-01-01 10:00:05", "button_clicked", "u1", "s1", "/home", "cta"),
    ("e04", "2024-01-01 10:00:11", "page_closed", "u1", "s1", "/home", None),
    ("e05", "2024-01-01 10:00:12", "page_visited", "u1", "s1", "/pricing", None),
    ("e06", "2024-01-01 10:00:20", "button_clicked", "u1", "s1", "/pricing", "buy"),
    ("e07", "2024-01-01 10:00:25", "button_clicked", "u1", "s1", "/pricing", "buy"),
    ("e08", "2024-01-01 10:00:52", "page_closed", "u1", "s1", "/pricing", None),
    ("e09", "2024-01-01 10:01:00", "session_ended", "u1", "s1", None, None),
    ("e10", "2024-01-01 12:00:00", "page_visited", "u1", "s2", "/home", None),
    ("e11", "2024-01-01 12:00:10", "page_visited", "u2", "s2", "/home", None),
    ("e12", "2024-01-01 12:00:15", "page_visited", "u2", "s2", None, None),
    ("e13", "2024-01-01 12:00:20", "link_click", "u2", "s2", None, None),
    ("e14", "2024-01-01 12:00:25", "Button_Clicked", "u2", "s2", "/home", "cta"),
    ("e15", "2024-01-01 12:00:28", "Session_click", "u2", "s2", "/home", "cta"),
    ("e16", "2024-01-01 12:00:30", "page_closed", "u2", "s2", "/home", None),
    ("e17", "2024-01-01 12:00:40", "button_clicked", "u2", "s2", "/about", "cta"),
    ("e18", "2024-01-01 23:59:40", "session_created", "u3", "s3", None, None),
    ("e19", "2024-01-01 23:59:50", "page_visited", "u3", "s3", "/blog", None),
    ("e20", "2024-01-02 00:00:15", "page_closed", "u3", "s3", "/blog", None),
    ("e21", "2024-01-02 00:00:21", "page_visited", "u3", "s3", "/home", None),
    ("e22", "2024-01-02 00:00:30", "button_clicked", "u3", "s3", "/home", None),
]


def golden_rows() -> list[tuple]:
    return [(*r, "{}") for r in GOLDEN]


@pytest.fixture()
def golden_log(spark):
    """The hand-made log as raw log rows."""
    return spark.createDataFrame(golden_rows(), LOG_SCHEMA)
