"""Plain Python counterparts of what the operators read, to compare their results with."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def event_time(text: str | None) -> dt.datetime | None:
    """The UTC time that a log row's text names, or None."""
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        time = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return time.replace(tzinfo=time.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc)


def last(value) -> tuple:
    """Sort key that puts None after everything else."""
    return value is None, value or ""


def folders(data_dir: str) -> list[str]:
    """The smallest data folder, and the one with odd rows where there is one."""
    odd = [os.path.join(root, "odd") for root in (data_dir, os.path.dirname(data_dir.rstrip("/")))]
    return [os.path.join(data_dir, "sf0.001"), *[path for path in odd if os.path.isdir(path)][:1]]


@pytest.fixture()
def many_ranges(spark):
    """Keeps small tables spread over all shuffle partitions, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)
