"""How document filters interact: what each one removes, in every order of applying them.

Five filters are judged once per document:

- A: it has too few words
- B: too few of its words are distinct
- C: too many of its characters are capitals A-Z
- D: it holds a symbol that prose lacks
- E: a document with a smaller id has the same text

Documents that fail the same filters behave alike in every order, so they are counted by source and failed
filters first, and the orders are worked out on those counts.
"""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.term_matrix import term_matrix
from siteflow.sources.workspace import stage

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def failed_filters(
    spark: SparkSession,
    docs: DataFrame,
    least_words: int = 200,
    least_distinct: int = 50,
    most_capitals: int = 2,
    symbols: str = "#$%&*|",
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """`doc_id`, `part` (the source, '' for null) and `fails`, the letters of the filters that each document fails.

    `least_distinct` and `most_capitals` are percentages, of words and of characters. Null counts as an
    empty text. A null id is never larger or smaller than another. Rows that repeat an id are judged one by one.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    row = F.struct(
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.when(100 * capitals > most_capitals * F.length(whole), "C").otherwise("").alias("c"),
        F.when(whole.rlike("[" + re.escape(symbols) + "]"), "D").otherwise("").alias("d"),
    )
    matrix, _ = term_matrix(spark, docs.select(row.alias("row"), whole.alias("text")))
    n_words, n_distinct = F.aggregate("times", F.lit(0).cast("bigint"), lambda total, n: total + n), F.size("terms")
    judged = stage(
        spark,
        matrix.select(
            "row.*",
            F.when(n_words < least_words, "A").otherwise("").alias("a"),
            F.when(100 * n_distinct < least_distinct * n_words, "B").otherwise("").alias("b"),
        ),
        "judged",
    )
    # Written out, so that a text with very many copies can be split between tasks in the join.
    copied = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copied = stage(spark, copied, "copied")
    copy = F.when(F.col("doc_id") > F.col("first_id"), "E").otherwise("")
    return judged.join(copied, "digest", "left").select("doc_id", "part", F.concat("a", "b", "c", "d", copy).alias("fails"))


def _count(condition: Column, n: Column) -> Column:
    return F.sum(F.when(condition, n).otherwise(0))


def filter_interactions(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part, from what `failed_filters` returns.

    Returns `part`, `filter_order`, `step` (from 1; its filter is the letter there) and counts of documents:
    `kept` after the step, `removed` by it, `redundant` (fail its filter, but are gone already),
    `unique_fails` (fail its filter alone), `good_lost` and `toxic_lost` (removed ones with `quality` or
    `toxic` 1 in `labels`) and `shapley` (removed by its filter, over all orders). Every part has all orders
    and steps. A document that `labels` repeats is good or toxic if one of its rows says so.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cases = (
        judged.join(marks, F.col("doc_id") == F.col("labelled"), "left")
        .groupBy("part", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
        .agg(F.count("*").alias("n"))
    )
    places = F.transform(F.filter(F.split("fails", ""), lambda f: f != ""), lambda f: F.position(f, F.col("filter_order")))
    ordered = cases.withColumn("filter_order", F.explode(F.array(*map(F.lit, ORDERS)))).withColumn(
        "gone_at", F.coalesce(F.array_min(places), F.lit(len(FILTERS) + 1))
    )
    steps = ordered.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails, removed, n = F.contains("fails", letter), F.col("gone_at") == F.col("step"), F.col("n")
    # Of the filters that a document fails, each comes first in equally many orders.
    share = (n * len(ORDERS) / F.length("fails")).cast("bigint")
    return steps.groupBy("part", "filter_order", "step").agg(
        _count(F.col("gone_at") > F.col("step"), n).alias("kept"),
        _count(removed, n).alias("removed"),
        _count(fails & (F.col("gone_at") < F.col("step")), n).alias("redundant"),
        _count(F.col("fails") == letter, n).alias("unique_fails"),
        _count(removed & (F.col("good") == 1), n).alias("good_lost"),
        _count(removed & (F.col("toxic") == 1), n).alias("toxic_lost"),
        _count(fails, share).alias("shapley"),
    )
