"""The whole corpus pipeline, from made-up documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from siteflow.sources.workspace import new_work_dir

LABELS = "doc_id BIGINT, quality INT, toxic INT"


def packed(spark, docs, labels) -> dict[int, int]:
    """Runs the pipeline on the tables; the tokens that it packed by document."""
    base = new_work_dir(spark, "pipeline-test")
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{base}/labels.parquet")
    pieces = corpus_pipeline.run(spark, base)
    return {r["doc_id"]: r["tokens"] for r in pieces.groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "tokens").collect()}


def test_copies_go_and_other_documents_stay(spark, docs, texts):
    # All labelled documents are good, so the classifier has no reason to reject any.
    found = packed(spark, docs, [(n, 1, 0) for n in texts])
    assert found and set(found) <= set(texts)
    read = [texts[n] for n in found]
    assert len(read) == len(set(read))
    edited = [text for text in read if "Edit" in text]
    assert len(edited) <= 1


def test_tables_without_rows(spark, none):
    assert packed(spark, none, []) == {}


def test_rows_that_repeat_ids_or_have_none(spark):
    rows = [(1, "a b c d e f g", None), (1, "h i j k l m n", "s"), (None, "o p q r s t u", "s"), (None, None, None), (4, "", "s")]
    made_up = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    assert set(packed(spark, made_up, [(1, 1, 0), (None, None, None)])) <= {1, None, 4}
