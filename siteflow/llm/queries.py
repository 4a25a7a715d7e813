"""The training-data operators applied to the `documents` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm import exact_dedup as exact
from siteflow.llm import filter_audit, fingerprints, maxscore, mixing, ngram_join, packing, sharding, suffix_tree, vector_codes
from siteflow.llm import line_dedup as lines
from siteflow.llm import quality as classifier
from siteflow.llm import token_counts as counts
from siteflow.sources.workspace import stage


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and a digest of what stays."""
    kept = lines.dedup_lines(spark, _documents(spark, base), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents dealt into eight shards of near-equal bytes."""
    dealt = sharding.assign_shards(spark, _documents(spark, base), n_shards=8)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_dedup(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one of the same text that stays.

    The newer half of the documents is indexed first, so that older copies give way to what is stored.
    """
    docs = _documents(spark, base)
    n_rows, middle = docs.agg(F.count("*"), F.avg("doc_id")).first()
    index = exact.new_index(spark, n_rows)
    exact.add_to_index(spark, docs.where(F.col("doc_id") > F.lit(middle)), index)
    verdicts = exact.dedup_against_index(spark, docs, index)
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of the sources by weights 5, 2, 1 takes from each document."""
    docs, pieces = mixing.mix_sources(spark, _documents(spark, base), weights=(5, 2, 1), share=1.5, most=2.0)
    taken = pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return docs.join(taken, "row_id", "left").select(
        "doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of sequences of up to 4096 tokens, with checksums of the pieces' ids."""
    docs = _documents(spark, base)
    pieces = packing.pack_documents(spark, docs, _tokenizer("word_bpe_49k.json"), end_id=2, capacity=4096)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def winnowing(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_edits(spark, _documents(spark, base))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and how much of it fits into 1024 of them."""
    counted = counts.count_tokens(_documents(spark, base), _tokenizer("byte_bpe_50k.json"), budget=1024)
    return counted.select("doc_id", "n_bytes", "n_tokens", (counted.n_tokens > 1024).alias("over_limit"), "fitting_chars")


def _remainder(parts: int) -> Column:
    """CRC-32 of the document id, as text, modulo `parts`: fixes which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def suffix_tree_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them is held out from training."""
    return suffix_tree.score_documents(spark, _documents(spark, base), held_out=_remainder(10) == 0)


def quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document by a classifier trained on labelled ones; a fifth is held out from training."""
    docs = _documents(spark, base)
    labels = spark.read.parquet(f"{base.rstrip('/')}/labels.parquet").where(_remainder(5) != 0)
    scores = classifier.score_quality(spark, docs, classifier.fit_quality(spark, docs, labels))
    return scores.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents: the smallest document id in each one's group."""
    return ngram_join.near_duplicates(spark, _documents(spark, base))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters remove from each source, at every step of every order of applying them."""
    labels = spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")
    return filter_audit.filter_interactions(filter_audit.failed_filters(spark, _documents(spark, base)), labels)


def _embeddings(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 vectors with the highest inner products, for each vector whose id is divisible by 20."""
    return maxscore.top_k(spark, _embeddings(spark, base), "vec_id % 20 = 0", k=20, scale=64)


def vector_codes_and_errors(spark: SparkSession, base: str) -> DataFrame:
    """All vectors as 16-byte codes, with the error of each and of all vectors of its label."""
    codes, codebooks = vector_codes.compress_vectors(spark, _embeddings(spark, base), n_parts=16, n_entries=64, rounds=2)
    codes = stage(spark, codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(stage(spark, by_label, "label-errors"), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"),
    )
