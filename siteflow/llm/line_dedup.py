"""Line deduplication: lines that recur across documents are dropped from all of them.

Line hashes are range-partitioned and sorted by hash, document and position; one pass over the sorted
rows finds each line's first occurrence in every document. What comes back for a document is a
compressed keep bitmap (runs of kept lines), not its text, so texts are never shuffled by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.llm.rows import carried, restored
from siteflow.llm.text import ascii_lower, strip_white_space
from siteflow.sources.workspace import stage


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _kept_runs(n_lines: Column, dropped: Column) -> Column:
    """Runs of line numbers between the (sorted) dropped ones, as (first, length)."""
    before, after = F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(n_lines))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("length")))
    return F.filter(runs, lambda r: r["length"] > 0)


def line_bitmaps(
    spark: SparkSession,
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: `doc`, `text_key`, `n_dropped`, `kept`.

    Lines are split at newlines and compared without white space at their ends and with A-Z in lower
    case. A line of at least `min_chars` characters that occurs in at least `min_docs` documents is
    dropped everywhere; with `keep_first`, its first occurrence by (document, position) stays.
    `kept` holds the runs of kept lines as (first, length), `first` counted from 0.

    Rows that share an id count as one document (a null id, too), with one bitmap for each text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = docs.select(F.col(doc_id).alias("doc"), _text_key(whole).alias("text_key"), ascii_lower(whole).alias("whole"))
    lines = lines.select("doc", "text_key", F.split("whole", "\n").alias("lines")).select(
        "doc", "text_key", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line")
    )
    lines = lines.withColumn("line", strip_white_space(F.col("line"))).where(F.length("line") >= min_chars)
    hashed = stage(spark, lines.withColumn("hash", F.unhex(F.md5("line"))).drop("line"), "line-hashes")
    # Ranges of (hash, doc): a line that fills several ranges is spread over several tasks.
    ranged = hashed.repartitionByRange("hash", "doc").sortWithinPartitions("hash", "doc", "pos")
    in_doc = Window.partitionBy("hash", "doc").orderBy("pos")
    firsts = ranged.withColumn("nth", F.row_number().over(in_doc)).where("nth = 1")
    common = (
        firsts.groupBy("hash")
        .agg(F.count("*").alias("n_docs"), F.min(F.struct("doc", "pos")).alias("first"))
        .where(F.col("n_docs") >= min_docs)
    )
    # Written out, so that a line that very many documents share can be split between tasks in the join.
    dropped = hashed.join(stage(spark, common, "common-lines"), "hash")
    if keep_first:
        dropped = dropped.where(~F.struct("doc", "pos").eqNullSafe(F.col("first")))
    return (
        dropped.groupBy("doc", "text_key", "n_lines")
        .agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
        .select(
            "doc",
            "text_key",
            F.size("dropped").alias("n_dropped"),
            _kept_runs(F.col("n_lines"), F.col("dropped")).alias("kept"),
        )
    )


def dedup_lines(
    spark: SparkSession,
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """`docs` without the lines that `line_bitmaps` drops, plus `n_lines` and `n_dropped` (bigint).

    Kept lines are joined by newlines again. A null text counts as one empty line and comes back empty.
    All other columns are unchanged; columns named like the two new ones are replaced.
    """
    bitmaps = line_bitmaps(spark, docs, min_docs, min_chars, keep_first, doc_id, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = carried(docs, id=F.col(doc_id), key=_text_key(whole))
    joined = keyed.join(bitmaps, F.col("id").eqNullSafe(F.col("doc")) & (F.col("key") == F.col("text_key")), "left")
    whole = F.coalesce(F.col("row").getField(text), F.lit(""))
    lines = F.split(whole, "\n")
    kept = F.flatten(F.transform("kept", lambda r: F.slice(lines, r["first"] + 1, r["length"])))
    return restored(
        joined,
        docs,
        **{text: F.when(F.col("kept").isNull(), whole).otherwise(F.array_join(kept, "\n"))},
        n_lines=F.size(lines).cast("bigint"),
        n_dropped=F.coalesce(F.col("n_dropped"), F.lit(0)).cast("bigint"),
    )
