"""Where jobs keep state and intermediate tables: the shared folder the cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir` or the context's checkpoint dir).

    Every executor must reach it, so jobs never fall back to a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder for one run of job `name`."""
    return f"{shared_dir(spark)}/siteflow/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never a path from an argument)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under `path`, in order; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted(status.getPath().getName() for status in found)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared folder and return it read back.

    This cuts the lineage: later filters cannot be pushed back into costly expressions that
    produced the rows, and a lost executor does not force recomputing them.
    """
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
