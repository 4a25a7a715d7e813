"""The periodic batch refresh: read the log once, compute the three daily tables, merge them into
the stored tables, and report how many fresh rows each got."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siteflow.operators import metrics
from siteflow.sources.log import to_events
from siteflow.sources.warehouse import CLICK_THROUGH_RATES, PAGE_ENGAGEMENT, SESSION_METRICS, TableSpec, merge_into
from siteflow.sources.workspace import stage


def fresh_tables(spark: SparkSession, log: DataFrame) -> list[tuple[TableSpec, DataFrame]]:
    """The three daily tables computed from raw log rows, each with the layout of its stored table.

    The log is scanned and parsed once; the columns that the metrics need are written to the shared folder,
    and each metric reads its own from there.
    """
    columns = ["date", "event_type", "user_id", "session_id", "page_path", "button_id"]
    ev = stage(spark, to_events(log).select(*columns), "refresh-events")
    return [
        (PAGE_ENGAGEMENT, metrics.page_engagement(ev)),
        (SESSION_METRICS, metrics.session_metrics(ev)),
        (CLICK_THROUGH_RATES, metrics.click_through_rates(ev)),
    ]


def refresh_metrics(spark: SparkSession, log: DataFrame, tables: dict[str, str], now: datetime) -> DataFrame:
    """Compute page engagement, session metrics and click-through rates from raw log rows and upsert
    each into its stored table (`tables` maps table name to path). Returns (table_name, row_count).

    A failed merge raises and fails the run.
    """
    plan = fresh_tables(spark, log)
    counts = [(spec.name, merge_into(spark, fresh, spec, tables[spec.name], now)) for spec, fresh in plan]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


# Reference SQL (DuckDB): fresh row counts of the three daily tables over the raw log.
REFRESH_METRICS_SQL = (
    "WITH "
    + metrics.DAILY_TABLES_SQL
    + """
SELECT 'page_engagement' AS table_name, count(*) AS row_count FROM page_engagement
UNION ALL SELECT 'session_metrics', count(*) FROM session_metrics
UNION ALL SELECT 'click_through_rates', count(*) FROM click_through_rates
"""
)
