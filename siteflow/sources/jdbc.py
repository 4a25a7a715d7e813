"""SQL databases over JDBC: append a result table, or replace the rows of the days it covers.

Spark's JDBC writer commits one transaction per task, so a plain append is not idempotent; the
replace path stages the rows in a side table and swaps them in with one statement pair run on
the driver's connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Write `df` to `table` at `url` (errors raise)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def replace_days_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace every row of `table` whose `date` appears in `df` with the rows of `df`.

    The rows go to `<table>_staging` first; then one transaction deletes the covered days from the
    target and copies the staged rows in, so running it twice leaves the same table.
    """
    props = properties or {}
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        cols = ", ".join(df.columns)
        stmt.executeUpdate(f"DELETE FROM {table} WHERE date IN (SELECT DISTINCT date FROM {staging})")
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
