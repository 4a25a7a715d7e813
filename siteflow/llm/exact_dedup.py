"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. New documents are reduced to one
row per digest, compared with the index by a sort-merge anti-join that reads the index without a
shuffle, and the digests it lacks are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.rows import carried, restored
from siteflow.sources.workspace import new_work_dir, stage

#: Digests that one bucket holds, on average, in an index sized for its first batch.
DIGESTS_PER_BUCKET = 1_000_000


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 64) -> str:
    """Registers the digest index stored at `path` (made if it is new) as `table` and returns that name.

    A session without a lasting catalogue must open the index again with the same number of buckets.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING PARQUET "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return table


def _buckets(spark: SparkSession, table: str) -> int:
    described = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'")
    return int(described.first()["data_type"])


def _digests(spark: SparkSession, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest")
    return stage(spark, docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), digest), "digests")


def _append_new(spark: SparkSession, groups: DataFrame, table: str) -> None:
    """Stores those of `groups` (`digest`, `last_id`) whose digest the index lacks."""
    known = spark.table(table)
    fresh = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"))
    fresh.repartition(_buckets(spark, table), "digest").write.insertInto(table)


def add_to_index(spark: SparkSession, docs: DataFrame, table: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Adds the texts of `docs` that the index lacks, each with the largest id that has it. Null counts as empty."""
    digests = _digests(spark, docs, doc_id, text)
    _append_new(spark, digests.groupBy("digest").agg(F.max("doc_id").alias("last_id")), table)


def dedup_against_index(
    spark: SparkSession, docs: DataFrame, table: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Adds `docs` to the digest index and says for each of its rows which document of that text stays.

    Returns `doc_id`, `text_sha256` (lower-case hex), `keep_id`, `group_size` (rows of `docs` with that
    text) and `kept`. Texts are equal when they are identical; null counts as empty. Of a text that the
    index lacks, the row with the largest id stays; a text it has keeps the document it was stored with.
    Adding the same batch again changes nothing, so a job that failed half way can simply be repeated.
    Rows repeated with the same id and text are marked alike. A null id stays only without other copies.
    """
    digests = _digests(spark, docs, doc_id, text)
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size"))
    _append_new(spark, groups, table)
    resolved = groups.join(spark.table(table).hint("merge"), "digest").drop("last_id")
    # Written out, so that a text with very many copies can be split between tasks in the join.
    return digests.join(stage(spark, resolved, "digest-groups"), "digest").select(
        "doc_id",
        F.lower(F.hex("digest")).alias("text_sha256"),
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def new_index(spark: SparkSession, n_rows: int) -> str:
    """An empty digest index in a fresh folder, with buckets for a first batch of `n_rows` documents."""
    path = new_work_dir(spark, "digest-index")
    return open_index(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, 8 + n_rows // DIGESTS_PER_BUCKET)


def drop_copies(
    spark: SparkSession, docs: DataFrame, table: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of `docs` whose text the index keeps for them; of rows with one id and text, one stays."""
    verdicts = dedup_against_index(spark, docs, table, doc_id, text)
    keyed = carried(docs, id=F.col(doc_id).cast("bigint"), key=F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    gone = verdicts.where("NOT kept").select(F.col("doc_id").alias("gone_id"), "text_sha256")
    kept = keyed.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("text_sha256")), "left_anti")
    repeated = verdicts.where("kept AND group_size > 1").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if repeated.isEmpty():
        return restored(kept, docs)
    return restored(kept.dropDuplicates(["id", "key"]), docs)
