"""Comparing the stored daily tables with the log, to find days that a failed or late refresh left stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.operators.audit import compare_tables, count_by_status
from siteflow.plans.refresh import fresh_tables
from siteflow.sources.workspace import stage


def audit_stored_metrics(spark: SparkSession, log: DataFrame, stored: dict[str, DataFrame], repairs_path: str) -> DataFrame:
    """Counts of matching, stale, orphaned and missing rows per daily table and date.

    `stored` maps the name of each daily table to its rows. The keys of all rows that need repair are written
    to a new table at `repairs_path` (table_name, date, page_path, button_id, status); a key that is stored
    several times is listed as often.
    """
    checked = None
    for spec, fresh in fresh_tables(spark, log):
        fresh = stage(spark, fresh, f"fresh-{spec.name}")
        compared = compare_tables(stored[spec.name], fresh, spec.keys).withColumn("table_name", F.lit(spec.name))
        checked = compared if checked is None else checked.unionByName(compared, allowMissingColumns=True)
    checked = stage(spark, checked, "audit")
    repairs = checked.where("status <> 'matching'")
    repairs.select("table_name", "date", "page_path", "button_id", "status").write.parquet(repairs_path)
    return count_by_status(checked, ["table_name", "date"])
